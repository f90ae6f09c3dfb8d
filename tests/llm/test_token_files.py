import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from harvestframe.llm import token_files


def test_round_trip(spark, documents, tmp_path):
    rows = [(i * 7 % 101, f"Document {i} has {'many ' * (i % 9)}words, É!") for i in range(101)]
    rows += [(200, None), (201, ""), (202, "long " * 30_000), (203, "last"), (203, "last")]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(*rows), path, tokenizer, keeps_space=False)
    rows_read = token_files.read_token_checksums(spark, path)
    out = token_files.with_starts(rows_read).collect()
    index = token_files.read_token_index(spark, path)
    assert {tuple(r) for r in index.collect()} == {(r.file, r.row, r.doc_id, r.n_tokens, r.start) for r in out}
    whole, at = Tokenizer.from_file(tokenizer), 0
    out.sort(key=lambda r: (r.file, r.row))
    assert [r.doc_id for r in out] == sorted(r[0] for r in rows)
    texts = dict(rows)
    for r in out:
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (at, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    chosen = token_files.read_tokens(spark, path, [7, 200])
    assert {r.doc_id: r.ids for r in chosen.collect()} == {
        i: whole.encode(texts[i] or "", add_special_tokens=False).ids + [2] for i in (7, 200)}
    assert "PushedFilters: [In(doc_id, " in chosen._jdf.queryExecution().toString()


def test_columns_are_dictionary_or_delta_encoded(documents, tmp_path):
    import pyarrow.parquet as pq

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = tmp_path / "tokens"
    token_files.write_token_files(documents(*[(i, "some words " * 50) for i in range(300)]), str(path),
                                  tokenizer, keeps_space=False)
    group = pq.ParquetFile(max(path.glob("*.parquet"), key=os.path.getsize)).metadata.row_group(0)
    encodings = {group.column(i).path_in_schema.split(".")[0]: group.column(i).encodings for i in range(3)}
    assert "DELTA_BINARY_PACKED" in encodings["doc_id"]
    assert any("DICTIONARY" in e for e in encodings["ids"])
    assert all(group.column(i).has_column_index for i in range(2))


def test_empty_table(spark, documents, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents(), str(tmp_path / "t"), tokenizer, keeps_space=False)
    assert token_files.read_token_index(spark, str(tmp_path / "t")).count() == 0
