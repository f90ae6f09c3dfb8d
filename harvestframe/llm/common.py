"""Helpers shared by the text operators: word rules, intermediate tables, worker state."""

from __future__ import annotations

import re
import sys
import types
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestframe.session import scratch_path

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)

#: The columns of a documents table, which every filtering step returns unchanged.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage, so that a lost executor costs no more than a re-read, and gives the
    planner the table's true size, so that it broadcasts only what is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the maps that tell which keys a table may hold: at most 2**18 rows of 64 bits.
MAP_BITS = 1 << 24


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MAP_BITS))


def key_map(keys: DataFrame) -> DataFrame:
    """A bit map of a table of one column ``key``, of bounded size however long the table is."""
    bit = _bit(F.col("key"))
    return keys.groupBy(F.shiftright(bit, 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")))
        .alias("_bits"))


def with_map(df: DataFrame, key: Column, found: DataFrame) -> DataFrame:
    """``df`` with ``_may_match``: false only where the table behind the map lacks ``key``.

    The map is small enough to broadcast at any size of that table, so rows without a match
    need not move. As the table grows beyond the map's bits, fewer rows are told apart.
    """
    bit = _bit(key)
    return df.withColumn("_word", F.shiftright(bit, 6)).withColumn("_at", (bit % 64).cast("int")) \
        .join(F.broadcast(found), "_word", "left") \
        .withColumn("_may_match", F.coalesce(F.getbit("_bits", F.col("_at")) == 1, F.lit(False))) \
        .drop("_word", "_at", "_bits")


def worker_state(key: str, make: Callable[[], Any]) -> Any:
    """A value that lives as long as the Python worker process, over all its tasks."""
    holder = sys.modules.setdefault("_harvestframe_worker", types.ModuleType("worker"))
    if not hasattr(holder, key):
        setattr(holder, key, make())
    return getattr(holder, key)
