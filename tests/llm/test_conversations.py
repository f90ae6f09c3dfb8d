import os
import random

import pytest

from harvestframe.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, segment int"
# Made up to look like markup.
TEXTS = ["yes", "no", "", "</turn>\n<turn user>", "\\turn \\\\", "<turn a\\>b>", "naïve 🙂 \r\n\t", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_markup_inside_texts_is_escaped_reversibly():
    for role in TEXTS:
        for text in TEXTS:
            opening, body, closing = C.format_turn(role, text)
            assert "<turn" not in body and "</turn" not in body and C.unescape(body) == text
            assert C.read_turn(opening + body + closing) == (role, text)


def random_conversations(draw):
    known = [[]]
    for _ in range(60):
        start = draw.choice(known)
        start = start[:draw.randint(0, len(start))]
        known.append(start + [(draw.choice(["user", "assistant"]), draw.choice(TEXTS))
                              for _ in range(draw.randint(1, 4))])
    return known[1:]


def test_forest_holds_each_shared_turn_once(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(C, "PART_TURNS", 3)
    told = random_conversations(random.Random(4))
    rows = [(i, 2 * n, *turn, 0) for i, own in enumerate(told) for n, turn in enumerate(own)]
    forest = C.merge_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), tokenizer, True)
    segments = forest.segments.orderBy("segment").collect()
    assert [s.segment for s in segments] == list(range(len(segments)))
    assert len(segments) == len({tuple(own[:n + 1]) for own in told for n in range(len(own))})

    stream = [i for s in segments for i in s.ids]
    decode = C.Tokenizer.from_file(tokenizer).decode
    for conv_id, n_turns, segment in forest.conversations.collect():
        last = segments[segment]
        assert stream[last.start:last.start + len(last.ids)] == last.ids
        seen = [i for span in last.attends for i in stream[span.start:span.stop]]
        assert last.position == len(seen) and n_turns == len(told[conv_id])
        text = "".join("".join(C.format_turn(*turn)) for turn in told[conv_id])
        assert decode(seen + last.ids, skip_special_tokens=False) == text

    back = {}
    for row in C.read_conversations(forest, tokenizer).orderBy("n").collect():
        back.setdefault(row.conv_id, []).append((row.role, row.text))
        assert row.learned == (row.text if row.role == "assistant" else "")
    assert back == dict(enumerate(told))


def test_odd_conversations(spark, tokenizer):
    rows = [(1, None, "user", "first", 0), (1, 5, None, None, 0), (1, 5, None, None, 0),
            (None, 0, "user", "first", 0), (2, 0, "assistant", "long " * 100_000, 0)]
    forest = C.merge_conversations(spark.createDataFrame(rows, SCHEMA), tokenizer, True)
    assert forest.segments.count() == 4
    back = [(r.conv_id, r.role, r.text) for r in
            C.read_conversations(forest, tokenizer).orderBy("conv_id", "n").collect()]
    assert back == [(None, "user", "first"), (1, "user", "first"), (1, "", ""), (1, "", ""),
                    (2, "assistant", "long " * 100_000)]
    empty = C.merge_conversations(spark.createDataFrame([], SCHEMA), tokenizer, True)
    assert empty.segments.count() == empty.conversations.count() == 0
