"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestframe.llm.common import stored


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for each node with an edge.

    ``edges`` has two long columns. Each round hangs every node's larger neighbours below its
    smallest one, then joins the smaller ones to their minimum, until each component is a star.
    All steps are joins and aggregations; a node with very many edges is reduced before the
    shuffle, and adaptive execution splits it in the join.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u != v").distinct(), "edges")
    before = _checksum(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select(
            F.col("u").alias("at"), F.least("u", "m").alias("m"))
        large = stored(edges.select(F.col("v").alias("at"), F.col("u").alias("w"))
                       .join(lowest, "at").select(F.col("w").alias("u"), F.col("m").alias("v"))
                       .where("u != v").distinct(), "edges")
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(large.join(smallest, "u").select(
            F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct(), "edges")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select("v", "v").distinct())
