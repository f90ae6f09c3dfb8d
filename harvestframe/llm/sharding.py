"""Shards that each hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash within their source. A row's rank there, as a fraction of the
source, is its place in the whole order, so the sources interleave in proportion, and equal cuts
of that order are shards of equal size and equal mixture.

No step sorts all rows or a whole source in one place: ranks are counted from the sizes of hashed
parts and a row's rank in its own part. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestframe.llm.common import stored

SHARDS = 16
SEED = 29
#: Rows that one task ranks, on average.
PART_ROWS = 20_000


def interleave(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Each document's shard and slot: doc_id, size, text_crc32, shard, slot.

    The shards' row counts differ by one at most, and so do each source's counts, but for rows
    that share a place in the order. ``size`` is the text's UTF-8 bytes plus one; a null text has
    none. Slots run from 0 without gaps. Repeated rows each get a slot; a null source is a source
    of its own; an empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    rows = stored(rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")),
                  "shard-rows")
    total = rows.count()
    n_parts = -(-total // PART_ROWS) or 1
    rows = rows.withColumn("part", F.pmod("draw", F.lit(n_parts)))

    within = Window.partitionBy("source").orderBy("part")
    parts = rows.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"),
        (F.sum("n").over(within) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("source")).alias("of"))
    own = F.row_number().over(Window.partitionBy("source", "part")
                              .orderBy("draw", "doc_id", "text_crc32", "size"))
    placed = rows.join(parts, F.col("source").eqNullSafe(F.col("_source"))
                       & (F.col("part") == F.col("_part"))) \
        .withColumn("place", (F.col("before") + own - 0.5) / F.col("of"))
    placed = stored(placed.select(
        "doc_id", "source", "size", "text_crc32", "draw", "place",
        F.floor(F.col("place") * n_parts).alias("stretch")), "shard-places")

    stretches = placed.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("stretch").alias("_stretch"),
        (F.sum("n").over(Window.orderBy("stretch")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("stretch").orderBy(
        "place", F.xxhash64("place", "source"), "source", "draw", "doc_id", "text_crc32", "size"))
    at = placed.join(stretches, F.col("stretch") == F.col("_stretch")) \
        .withColumn("at", F.col("before") + own - 1)
    shard = F.expr(f"at * {shards} div {max(total, 1)}")
    return at.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("at") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).alias("slot"))
