"""The text jobs over the stored tables: each takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestframe.llm import (
    html_text,
    language,
    lines,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
)
from harvestframe.llm import token_files as files
from harvestframe.llm.common import read_table, stored
from harvestframe.session import scratch_path


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_groups(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"),
                                  _tokenizer("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Each document's text measures and whether the line-first rules keep it."""
    return quality.measures(read_table(spark, base, "documents").select("doc_id", "text")) \
        .select("doc_id", "quality.*")


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return lines.drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's place in 16 shards of equal row counts and equal mixture of sources."""
    placed = sharding.interleave(read_table(spark, base, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Each document's place and checksum in token files that this job writes and reads back."""
    path = scratch_path(spark, "token-files")
    files.write_token_files(read_table(spark, base, "documents"), path,
                            _tokenizer("word_bpe_49k.json"), keeps_space=False)
    rows = stored(files.read_token_checksums(spark, path), "token-rows")
    return files.with_starts(rows).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's predicted language, and whether it was held out from learning."""
    return language.identify_languages(read_table(spark, base, "documents"),
                                       _tokenizer("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), every=20)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_text(read_table(spark, base, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
