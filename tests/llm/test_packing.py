import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from harvestframe.llm import packing, tokens
from harvestframe.llm.tokens import encoder

TEXTS = ["", "Hello, world", "  two  blanks\n\n\nand lines \t tabs\r\n", "don't we'll I'M ÉTÉ naïve ß",
         "a b c　d  e", "12345 6.7e8 #hash @x <|endoftext|> </w>", "ends in blank ",
         " \n ", "Été, Ñandú. ß! Ünder; ÿ? ÀÖØöøÿ: Don't. THE, ª º µ a.b x.. y,z º.", "a. B, ", "日本語 text 🙂🙂 é", "Straße ΣΑΣ ΟΔΟΣ x" * 50, "\x1c\x1d \x85 y"]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_those_of_whole_texts(name, keeps_space):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    encode = encoder(path, keeps_space)
    for texts in (TEXTS, TEXTS[::-1]):
        ids = [np.frombuffer(x, "<u4").tolist() for x in encode(texts)]
        assert ids == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert encode([None]) == [b""]


def test_best_fit_leaves_no_overlap_and_few_bins():
    draw = np.random.default_rng(4)
    lengths = draw.integers(1, 101, 3000)
    bins, offsets = packing.best_fit(lengths, 100)
    for b in range(bins.max() + 1):
        own = sorted(zip(offsets[bins == b], lengths[bins == b], strict=True))
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) <= 100
    assert bins.max() + 1 <= 1.02 * lengths.sum() / 100 + 1


def check_layout(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_rounds_merge_what_groups_leave_open(spark):
    draw = random.Random(9)
    rows = [(i, 0, 0, draw.randrange(1, 101), i) for i in range(4000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    out = packing.pack(pieces, capacity=100, group_items=300).collect()
    assert sorted(r.doc_id for r in out) == list(range(4000))
    assert check_layout(out, 100) <= 1.03 * sum(r[3] for r in rows) / 100 + 1


def test_documents_are_cut_only_when_too_long(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(50, None), (None, "x"), (7, "again"), (7, "again"),
                                                   (2**60 + 1, "word " * 5000)]
    out = packing.pack_documents(documents(*rows), path, capacity=256).collect()
    check_layout(out, 256)
    assert sum(r.doc_id == 7 for r in out) == 3
    for doc_id, text in rows:
        if doc_id in (7, None):
            continue
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0] if doc_id != 5 else None
        own = sorted((r for r in out if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 256 for r in own[1:])
        if ids:
            for r in own:
                part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
                assert zlib.crc32(part) == r.ids_crc32
            assert sum(r.length for r in own) == len(ids)


def test_empty_table(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack_documents(documents(), path).count() == 0


def test_more_pieces_than_a_worker_remembers(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 10)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(tokens, "worker_state", lambda key, make: make())
    whole = Tokenizer.from_file(path)
    texts = [f"many different words {i} and {i * 7} in text {i % 5}" for i in range(2000)]
    ids = [np.frombuffer(x, "<u4").tolist() for x in tokens.encoder(path, True)(texts)]
    assert ids == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
