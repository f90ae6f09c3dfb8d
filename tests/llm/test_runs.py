import random

import pytest

from harvestframe.llm.runs import without_runs


def plain_runs(words):
    """(start, period, length) of each run, by comparing words one period apart for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                if i > start and length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic_text(draw, alphabet, pieces, longest):
    words = []
    for _ in range(pieces):
        words += draw.choices(alphabet, k=draw.randint(0, 6))
        period = draw.choices(alphabet, k=draw.randint(1, longest))
        words += (period * 9)[:draw.randint(0, 9 * len(period))]
    return " ".join(words)


@pytest.mark.parametrize("alphabet, longest", [("ab", 9), ("abcdefghijklmnopqrst", 40), ("xyz", 400)])
def test_matches_brute_force(spark, documents, alphabet, longest):
    draw = random.Random(longest)
    texts = [periodic_text(draw, alphabet, draw.randint(1, 5), longest) for _ in range(60)]
    out = without_runs(documents(*enumerate(texts)).repartition(3)).toPandas()
    assert len(out) == 60
    for row in out.itertuples():
        words = texts[row.doc_id].split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == plain_collapse(words, runs)


def test_odd_texts(spark, documents):
    long_run = "\t".join(["one two three"] * 20_000)
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a a a a a"), (5, "a a a a a a"), (6, long_run),
            (5, "a a a a a a"), (None, "b c b c b c b c"), (None, "c c"), (7, "ä ö " * 8)]
    df = documents(*rows).selectExpr("*", "1 runs", "2 collapsed", "3 start", "4 text_hash")
    out = {(r.doc_id, r.text): r for r in without_runs(df).collect()}
    assert without_runs(df).count() == 10
    assert [out[i, t].collapsed for i, t in rows[:4]] == ["", "", "", "a a a a a"]
    assert [tuple(r) for r in out[rows[5]].runs] == [(0, 3, 60_000)]
    assert out[rows[5]].collapsed == "one two three" and out[rows[5]].start == 3
    assert [tuple(r) for r in out[rows[4]].runs] == [(0, 1, 6)] and out[rows[4]].collapsed == "a"
    assert out[rows[7]].collapsed == "b c" and out[rows[8]].collapsed == "c c"
    assert out[rows[9]].collapsed == "ä ö"
    assert without_runs(documents()).count() == 0
