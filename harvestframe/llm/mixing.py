"""Mixing sources to target weights, to the word where the documents allow it.

A source's target is so many whole passes over it plus a rest. The rest is a subset-sum problem
over its documents' lengths, so documents are counted by exact length: each length first gives its
even share, and a bounded-knapsack table over the small remainder then settles which lengths give
one or a few documents more. Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestframe.llm.common import WORD, stored

#: Weights of the sources in order of their names, repeated over all of them.
WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
SEED = 17
#: The documents of one source and length are ranked within so many parts.
PARTS = 256
#: Words of a source's budget that the table of reachable sums settles, besides rounding.
SETTLED = 1 << 17


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """source, source_size and target, from one row per source with its size.

    All sizes together are shared out by weight. No target exceeds ``max_passes`` times its
    source's size; what that leaves is shared among the other sources in turn.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    index = (F.row_number().over(order) - 1) % len(weights)
    rows = stored(sizes.select("source", "source_size", F.get(
        F.array(*[F.lit(float(w)) for w in weights]), index).alias("weight")), "sources")
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    most = F.col("source_size") * float(max_passes)
    level, n_full = 0.0, -1
    while True:
        full = most <= F.col("weight") * level
        n, taken, weight = rows.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if n == n_full or not weight:
            break
        n_full, level = n, (total - taken) / weight
    return rows.select("source", "source_size",
                       F.least(most, F.col("weight") * level).alias("target"))


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    ``lengths`` are distinct and positive. All but ``SETTLED`` words of the budget are shared out
    evenly over the lengths, from the longest down, each making up for the rounding before it.
    For the rest, a table of the sums that the remaining documents can reach finds the best. It
    ends at twice the rest, as taking nothing more is nearer than any sum beyond. Of two sums
    equally near, the smaller is taken.
    """
    order = np.argsort(-lengths)
    n, c = lengths[order].tolist(), counts[order].tolist()
    total = sum(length * count for length, count in zip(n, c, strict=True))
    if budget >= total:
        return counts.copy()
    even = max(0, budget - SETTLED)
    take, ideal, used = [0] * len(n), 0, 0
    for i, (length, count) in enumerate(zip(n, c, strict=True)):
        ideal += length * count * even
        take[i] = min(count, max(0, (ideal // total - used) // length))
        used += take[i] * length
    rest = budget - used
    most = 2 * rest
    step_of = np.full(most + 1, -1)
    step_of[0] = 0
    steps = [(0, 0)]
    for i, length in enumerate(n):
        free, power = min(c[i] - take[i], most // length), 1
        while free > 0 and step_of[rest] < 0:
            k = min(power, free)
            new = (step_of[:-k * length] >= 0) & (step_of[k * length:] < 0)
            step_of[k * length:][new] = len(steps)
            steps.append((i, k))
            free, power = free - k, power * 2
    sums = np.flatnonzero(step_of >= 0)
    at = int(sums[np.abs(sums - rest).argmin()])
    while at:
        i, k = steps[step_of[at]]
        take[i] += k
        at -= k * n[i]
    out = np.zeros(len(n), np.int64)
    out[order] = take
    return out


def plan_lengths(lengths: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source and size: whole ``passes`` and the documents taken ``once_more``."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        passes = int(target // size)
        some = fit_counts(rows["size"].to_numpy(), rows["n"].to_numpy(),
                          round(target - passes * size))
        return rows.assign(passes=passes, once_more=some)[
            ["source", "size", "passes", "once_more"]]

    joined = lengths.join(targets.withColumnRenamed("source", "_of"),
                          F.col("source").eqNullSafe(F.col("_of"))).where("size > 0")
    return joined.select("source", "size", "n", "source_size", "target").groupBy("source") \
        .applyInPandas(fit, "source string, size long, passes int, once_more long")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
        seed: int = SEED) -> DataFrame:
    """Each document's part in the mix: doc_id, text_hash, size, source_size, target, copies.

    ``copies`` is how often the mix repeats the document, from 0 to ``max_passes``. Documents
    without words (null texts too) have size 0 and 0 copies. Rows that repeat doc_id, text and
    source are interchangeable, so their copies may differ. A null source is a source of its own,
    the last. Reruns agree. An empty table gives an empty mix; other columns are ignored.
    """
    rows = stored(documents.select(
        "doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
        .withColumn("part", F.pmod("draw", F.lit(PARTS)).cast("int")), "sizes")
    parts = stored(rows.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n")),
                   "counts")
    lengths = stored(parts.groupBy("source", "size").agg(F.sum("n").alias("n")), "lengths")
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_passes), "targets")
    plan = plan_lengths(lengths, targets).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), "passes", "once_more")

    # A part lies before the cut, behind it, or holds it; only there do single ranks decide.
    earlier = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("n")
    cuts = stored(parts.withColumn("earlier", earlier).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
        .select("_source", "_size", F.col("part").alias("_part"), "passes",
                (F.col("once_more") - F.col("earlier")).alias("open"), "n"), "cuts")
    found = rows.join(cuts, F.col("source").eqNullSafe(F.col("_source"))
                      & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part")),
                      "left")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part")
                               .orderBy("draw", "doc_id", "text_hash"))
    copies = F.coalesce(F.col("passes") + (rank <= F.col("open")).cast("int"), F.lit(0))
    found = found.select("doc_id", "source", "size", "text_hash", copies.alias("copies"))
    return found.join(targets.withColumnRenamed("source", "_of"),
                      F.col("source").eqNullSafe(F.col("_of"))) \
        .select("doc_id", "text_hash", "size", "source_size", "target", "copies")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, in the input's columns.

    Rows that repeat a doc_id and its text share the copies that the mix takes of them all. Null texts
    and documents without words never get into the mix, and an empty table gives an empty one.
    """
    copies = mix(documents).groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")) \
        .agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    own = documents.withColumn("_text_hash", F.xxhash64("text"))
    found = own.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_doc"))
                     & (F.col("_text_hash") == F.col("_hash")))
    single = found.where("_rows = 1").select(*documents.columns, F.col("_copies").alias("_times"))
    # Equal rows are counted, not numbered, so that very many of them are no burden.
    of_text = Window.partitionBy("_doc", "_hash").orderBy(*documents.columns)
    equal = found.where("_rows > 1").groupBy(*documents.columns, "_doc", "_hash", "_copies", "_rows") \
        .agg(F.count(F.lit(1)).alias("_n")).withColumn("_upto", F.sum("_n").over(of_text))
    upto = [F.expr(f"{place} * _copies div _rows") for place in ("_upto", "(_upto - _n)")]
    repeated = equal.select(*documents.columns, (upto[0] - upto[1]).alias("_times"))
    return single.union(repeated).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times").cast("int")))).select(*documents.columns)
