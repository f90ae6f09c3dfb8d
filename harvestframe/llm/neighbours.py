"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by the cells that a few random Gaussian projections fall in. Near vectors
often fall in neighbouring cells, so a query visits, beside its own bucket, those whose cells are
off by one, in the order in which they are expected to hold its neighbours. What all tables give is
ranked by its exact inner product.

Vectors are dealt into blocks by a hash of their id, each with its own tables, and every block of
queries meets every block of vectors. So a bucket that holds a large part of all vectors is spread
over all blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestframe.llm.common import stored

NEIGHBOURS = 20
TABLES = 3
PROJECTIONS = 6
#: Width of a cell, for vectors scaled to a largest length of 1.
CELL = 2.0
#: Buckets that a query visits in each table.
PROBES = 150
SEED = 41
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000


def probe_order(projections: int, probes: int) -> np.ndarray:
    """The most promising sets of cells to step aside, for boundaries sorted by distance.

    A query has two boundaries for each projection. Boundary ``j`` of the sorted ones has a known
    expected squared distance; a set of steps scores their sum, lower being likelier to hold
    neighbours. Returns one row per set, true where it crosses the boundary; the first is empty.
    """
    k, n = projections, 2 * projections
    j = np.arange(1, n + 1)
    back = n + 1 - j
    scale = 4 * (k + 1) * (k + 2)
    cost = np.where(j <= k, j * (j + 1) / scale, 1 - back / (k + 1) + back * (back + 1) / scale)
    found: list[list[int]] = [[]]
    heap = [(cost[0], [0])]
    while heap and len(found) < probes:
        _, steps = heapq.heappop(heap)
        # The two sides of one projection stand at mirrored places; no set can cross both.
        if len({min(s, n - 1 - s) for s in steps}) == len(steps):
            found.append(steps)
        last = steps[-1] + 1
        if last < n:
            for more in (steps[:-1] + [last], steps + [last]):
                heapq.heappush(heap, (float(cost[more].sum()), more))
    out = np.zeros((len(found), n), bool)
    for row, steps in enumerate(found):
        out[row, steps] = True
    return out


class Table:
    """One hash table over a block's vectors."""

    def __init__(self, vectors: np.ndarray, draw: np.random.Generator, projections: int,
                 cell: float) -> None:
        self.axes = draw.normal(size=(vectors.shape[1], projections)) / cell
        self.shift = draw.uniform(size=projections)
        self.mix = draw.integers(1, 2**62, projections) | 1
        cells = np.floor(vectors @ self.axes + self.shift).astype(np.int64)
        self.keys, self.bucket = np.unique(cells @ self.mix, return_inverse=True)

    def probe(self, query: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Which vectors lie in the buckets that the query visits."""
        at = query @ self.axes + self.shift
        cell = np.floor(at)
        below = at - cell
        boundaries = np.argsort(np.concatenate([below, 1 - below]), kind="stable")
        step = np.concatenate([-self.mix, self.mix])[boundaries]
        wanted = cell.astype(np.int64) @ self.mix + order @ step
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        visited = np.zeros(len(self.keys), bool)
        visited[place[self.keys[place] == wanted]] = True
        return visited[self.bucket]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 longest: float, k: int = NEIGHBOURS, tables: int = TABLES,
                 projections: int = PROJECTIONS, cell: float = CELL,
                 probes: int = PROBES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best candidates among ``vectors``: its id, their ids and products.

    With a last component that brings every vector to the same length, the largest inner product
    is the smallest distance, which is what the tables hash. Where they give fewer than ``k``
    candidates, all vectors are candidates.
    """
    unit = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(1)))
    unit = np.column_stack([unit, rest])
    draw = np.random.default_rng(SEED)
    own = [Table(unit, draw, projections, cell) for _ in range(tables)]
    order = probe_order(projections, probes).astype(np.int64)
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        lifted = np.append(query / np.linalg.norm(query), 0.0)
        near = np.zeros(len(ids), bool)
        for table in own:
            near |= table.probe(lifted, order)
        other = ids != query_id
        found = np.flatnonzero(near & other)
        if len(found) < k:
            found = np.flatnonzero(other)
        scores = vectors[found] @ query
        if len(found) > k:
            least = np.partition(scores, len(found) - k)[len(found) - k]
            found, scores = found[scores >= least], scores[scores >= least]
        best = np.lexsort((ids[found], -scores))[:k]
        yield query_id, ids[found][best], scores[best]


def nearest(vectors: DataFrame, every: int, k: int = NEIGHBOURS) -> DataFrame:
    """For each row whose vec_id is divisible by ``every``, the ``k`` other rows with the largest
    inner product that the tables find: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id. Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do rows without a vec_id. Vectors are compared with those of their
    own dimension. If a vec_id repeats, its smallest vector stands for it. Other columns are
    ignored, and an empty table gives no rows.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stored(vectors.select("vec_id", value.alias("v"))
                  .where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
                  .groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    total, length = rows.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    shards = -(-total // BLOCK_VECTORS) or 1
    blocks = -(-total // every // BLOCK_QUERIES) or 1
    draw = F.xxhash64("vec_id")
    base = rows.select(F.size("v").alias("dim"), F.pmod(draw, F.lit(shards)).alias("shard"),
                       F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                       "vec_id", "v")
    queries = rows.where(F.col("vec_id") % every == 0).select(
        F.size("v").alias("dim"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
        .alias("shard"), F.pmod(draw.bitwiseXOR(F.lit(SEED)), F.lit(blocks)).cast("int")
        .alias("block"), "vec_id", "v")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = table["v"].combine_chunks()
        return table["vec_id"].to_numpy(), lists.flatten().to_numpy().reshape(len(lists), -1)

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if len(own) and len(asked):
            for query_id, ids, scores in search_block(*matrix(own), *matrix(asked), length, k):
                out.append((np.full(len(ids), query_id), ids, scores))
        columns = map(np.concatenate, zip(*out, strict=True))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["dim", "shard", "block"]
    found = base.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
