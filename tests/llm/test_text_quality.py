import re
from collections import Counter

import pytest

from harvestframe.llm import quality

CLEAN = """The river rises in the northern hills, where snow lies until May.
Old mills stand along its upper course; two of them still grind flour.
Below the bridge it slows down and widens into a shallow lake.
Herons nest there every spring, together with geese and a few swans.
In dry years farmers draw water for their orchards from the last bend.
The harbour at its mouth was built by merchants four centuries ago.
"""


def plain_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    return len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})


@pytest.mark.parametrize("text", [
    "", "one", "a b", "a b c", "a a a a", "x y z x y z", "a b c d a b c e b c d",
    "the cat sat on the mat and the cat sat on the sofa", "b a n a n a n a"])
def test_repeated_words_match_the_plain_count(text):
    assert quality.repeated_words(text.split()) == plain_repeats(text.split())


def test_measures_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t\n"), (4, CLEAN), (4, CLEAN), (5, "word " * 80),
            (6, "Home | News | Sport | About | Contact | Login | Help | Jobs\n" + CLEAN),
            (7, "\n".join(f"Home | News {i} | Sport {i} | About | More {i}" for i in range(30))),
            (8, "a b #*$%&|<> " + "zoë\n" + "x" * 100_000)]
    table = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id int, text string, kept string")
    out = quality.measures(table).collect()
    assert [r.kept for r in out] == ["mine"] * len(rows)
    by_id = {r.doc_id: r.quality for r in out}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert by_id[doc_id].n_words == len(words)
        assert by_id[doc_id].word_chars == sum(map(len, words))
        assert by_id[doc_id].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert by_id[doc_id].n_repeat_words == plain_repeats(words)
    assert {i for i, q in by_id.items() if q.kept} == {4, 6}
    assert by_id[8].n_dup_lines == 0


def test_repeated_lines_are_counted_from_the_second():
    assert quality.measure("a b\n\na b\n a b\na b\n\n")[3] == 2


def test_kept_documents_lose_only_failed_lines(documents):
    out = quality.keep_good(documents((1, CLEAN + "Home | News | Sport\n"), (2, "short."))).collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in out] == [(1, CLEAN, len(CLEAN))]


def test_empty_table(documents):
    assert quality.keep_good(documents()).count() == 0
