"""Token ids in Parquet files that can be read in part.

Documents lie in ascending doc_id order. Ids are a list column, whose dictionary stores each id in
the few bits that a vocabulary needs; doc_id and n_tokens are delta encoded. Small row groups and
pages, with page indexes, let a reader fetch some documents' ids, or only the metadata columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestframe.llm.tokens import encoder

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1_000


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, keeps_space: bool,
                      end_id: int = END_ID) -> None:
    """Encode every text and write doc_id, n_tokens and ids below ``path``, which must be new.

    Each document ends with ``end_id``; a null or empty text has no other id. Rows with equal
    doc_id are ordered by a hash of their text, nulls come first. Other columns are not written.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer_path, keeps_space)
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part = batch.slice(at, 1_000)
                ids = [x + end for x in ids_of(part.column("text").to_pylist())]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), lists], ["doc_id", "n_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", "text_hash"]
    (documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids array<int>")
     .write.options(**{
         "compression": "zstd", "parquet.writer.version": "PARQUET_2_0",
         "parquet.enable.dictionary": "true", "parquet.enable.dictionary#doc_id": "false",
         "parquet.enable.dictionary#n_tokens": "false", "parquet.block.size": ROW_GROUP_BYTES,
         "parquet.page.size": PAGE_BYTES, "parquet.page.row.count.limit": PAGE_ROWS}).parquet(path))


def _place() -> list[Column]:
    """The number of a row's file, and the row's in it."""
    return [F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("file"),
            F.col("_metadata.row_index").alias("row")]


def with_starts(rows: DataFrame) -> DataFrame:
    """``rows`` of token files with ``start``: the ids of all documents before each."""
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        F.col("file").alias("_file"),
        (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return rows.withColumn("earlier", earlier).join(files, F.col("file") == F.col("_file")) \
        .withColumn("start", F.col("before") + F.col("earlier")).select(*rows.columns, "start")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the stream of all ids, from the metadata columns alone:
    file, row (its number in the file), doc_id, n_tokens and start."""
    return with_starts(spark.read.parquet(path).select(*_place(), "doc_id", "n_tokens"))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of chosen documents. As files, row groups and pages are ordered by doc_id and
    know their ranges, the others' ids are skipped unread."""
    return spark.read.parquet(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """file, row, doc_id, n_tokens and the CRC-32 of each document's ids as little-endian unsigned 32-bit
    integers, ``ids_crc32``, in one pass over the files."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            stops = ids.offsets.to_numpy()
            raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(stops, stops[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("file", "row", "doc_id", "n_tokens")), pa.array(sums, pa.int64())],
                ["file", "row", "doc_id", "n_tokens", "ids_crc32"])

    rows = spark.read.parquet(path)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select(*_place(), "doc_id", "n_tokens", "ids").mapInArrow(
        check, f"file int, row long, doc_id {kind}, n_tokens long, ids_crc32 long")
