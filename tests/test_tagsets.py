"""Ranking, batching and request-file bodies."""

import os

import pyarrow as pa
import pytest

from harvestframe.operators import tagsets as G
from harvestframe.sources.tagset_files import _writer, write_bodies

VAR_SCHEMA = "rnum string, qname string, category string, title string, year string"


def varnames(spark, rnums):
    return spark.createDataFrame([(r, "q", "c", None, None) for r in rnums], VAR_SCHEMA)


def test_sort_comes_before_stripping_periods(spark):
    rows = G.ordered_tags(varnames(spark, ["A10.0", "A1.9", "A1.9"])).orderBy("rank").collect()
    assert [(r.rank, r.tag) for r in rows] == [(0, "A19"), (1, "A19"), (2, "A100")]


@pytest.mark.parametrize("n,expected", [(0, {}), (5000, {0: 5000}), (5001, {0: 5000, 1: 1}),
                                         (12, {0: 5, 1: 5, 2: 2})])
def test_batches(spark, n, expected):
    size = 5 if n == 12 else 5000
    rnums = [f"B{i:05d}.{i % 100:02d}" for i in range(n)]
    batches = G.assign_batches(G.ordered_tags(varnames(spark, rnums)), size)
    counts = {r.batch: r["count"] for r in batches.groupBy("batch").count().collect()}
    assert counts == expected
    if n:
        tags = [r.tag for r in batches.orderBy("batch", "pos").collect()]
        assert tags == [t.replace(".", "") for t in sorted(rnums)]


def test_rank_is_exact_under_many_partitions_and_repeats(spark):
    rnums = [f"C{(i * 7919) % 1000:04d}.{i % 3}" for i in range(3000)] + ["HOT.1"] * 1000
    ranked = G.global_rank(varnames(spark, rnums).repartition(13), "rnum",
                           tiebreak=["qname", "category"], n_partitions=11)
    rows = ranked.select("rank", "rnum").collect()
    assert sorted(r.rank for r in rows) == list(range(4000))
    by_rank = [r.rnum for r in sorted(rows, key=lambda r: r.rank)]
    assert by_rank == sorted(rnums)


def test_null_rnum_fails(spark):
    with pytest.raises(Exception, match="null rnum"):
        G.ordered_tags(varnames(spark, ["A1.0", None])).collect()


def test_bodies_have_no_trailing_newline_and_files_match(spark, tmp_path):
    bodies = G.tagset_bodies(G.assign_batches(G.ordered_tags(varnames(spark, ["A2.0", "A1.0"]))))
    row = bodies.first()
    assert (row.file_name, row.n_tags, row.body) == ("tagset-0.SVY24", 2, "A10\nA20")
    manifest = write_bodies(bodies, str(tmp_path)).collect()
    assert [m.n_bytes for m in manifest] == [7]
    with open(os.path.join(tmp_path, "tagset-0.SVY24"), "rb") as f:
        assert f.read() == b"A10\nA20"


def test_bodies_are_written_straight_from_a_batch(tmp_path):
    batch = pa.record_batch({"file_name": ["a", "b"], "body": ["A10\nÉ", None]})
    manifest, = _writer(str(tmp_path))(iter([batch]))
    assert manifest.column("n_bytes").to_pylist() == [6, 0]
    assert (tmp_path / "a").read_bytes() == "A10\nÉ".encode() and (tmp_path / "b").read_bytes() == b""


def test_read_and_audit_tagset_files(spark):
    import datetime as dt

    files = spark.createDataFrame(
        [("a.SVY24", "A1\r\n A2 \r\n\r\nA1\r\nZZ\r\n", dt.datetime(2014, 1, 1)),
         ("b.SVY24", "A1\nA2", dt.datetime(2014, 1, 1))],
        "path string, body string, written_at timestamp_ntz")
    read = sorted((r.path, r.pos, r.tag) for r in G.read_tagsets(files).collect())
    assert read == [("a.SVY24", 0, "A1"), ("a.SVY24", 1, "A2"), ("a.SVY24", 2, "A1"),
                    ("a.SVY24", 3, "ZZ"), ("b.SVY24", 0, "A1"), ("b.SVY24", 1, "A2")]
    audit = {r.path: tuple(r)[1:] for r in
             G.audit_tagset_files(files, varnames(spark, ["A1", "A2"])).collect()}
    assert audit == {"a.SVY24": (4, 1, 1, 1, 1, True), "b.SVY24": (2, 0, 0, 0, 0, False)}
