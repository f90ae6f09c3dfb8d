"""Near-duplicate documents by SimHash fingerprints, joined through vantage-point trees.

Fingerprints are points in a metric space under the Hamming distance. A vantage point splits
them at a median distance. By the triangle inequality, two points within the radius differ by no
more than the radius in their distance to the vantage point, so a pair that a split separates
lies in the band around the median. The top of the tree deals fingerprints into shards; a
fingerprint also visits each further shard that its ball overlaps. Inside a shard the same rule
drives the join down to small blocks, which are compared in full. The pairs found are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestframe.llm.common import stored
from harvestframe.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Fingerprints at home in a shard, on average; more fingerprints make more shards.
SHARD_SIZE = 200_000
#: Fingerprints sampled to place the vantage points. They decide the balance, not the result.
SAMPLE_SIZE = 8_192
#: Blocks of at most this many points a side are compared in full.
BLOCK = 512


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        spans = zip(starts[i:i + 65_536], ends[len(words) - n:][i:i + 65_536].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(F.col(text))


class Links:
    """Connected groups of the points 0 to n-1, built from batches of linked pairs."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, one: np.ndarray, two: np.ndarray) -> None:
        self.waiting.append((one, two))
        self.n_waiting += len(one)
        if self.n_waiting > max(100_000, len(self.root)):
            self.settle()

    def settle(self) -> np.ndarray:
        if self.waiting:
            one, two = (np.concatenate(x) for x in zip(*self.waiting, strict=True))
            self.waiting, self.n_waiting = [], 0
            while len(one):
                a, b = self.root[one], self.root[two]
                open_ = a != b
                one, two, a, b = one[open_], two[open_], a[open_], b[open_]
                np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
                while (self.root != (up := self.root[self.root])).any():
                    self.root = up
        return self.root


def link_near(points: np.ndarray, n_home: int, max_bits: int = MAX_BITS) -> np.ndarray:
    """Group ``points`` (distinct uint64) by links of at most ``max_bits`` differing bits.

    Home points come first. Links between two later points (visitors) are left to the shard
    where one of them is at home. Returns for each point the smallest position of its group.
    """
    links = Links(len(points))
    away = lambda where, v: np.bitwise_count(points[where] ^ points[v]).astype(np.int16)
    work = [(np.arange(n_home), None), (np.arange(n_home), np.arange(n_home, len(points)))]
    while work:
        a, b = work.pop()
        if not len(a) or b is not None and not len(b):
            continue
        both = a if b is None else np.concatenate([a, b])
        if len(both) > 2 * BLOCK:
            if (links.root[both] == links.root[both[0]]).all():
                continue
            v = both[len(both) * 5 // 13]
            d = away(both, v)
            ball = both[d <= max_bits]
            if v < n_home:
                links.add(ball, np.full(len(ball), v))
            mid = int(np.median(d))
            mid -= mid == d.max()
            if d.min() <= mid:
                da, db = d[:len(a)], d[len(a):]
                near, far = a[da <= mid], a[da > mid]
                edge = a[(da <= mid) & (da > mid - max_bits)]
                rim = a[(da > mid) & (da <= mid + max_bits)]
                if b is None:
                    work += [(near, None), (far, None), (edge, rim)]
                else:
                    work += [(near, b[db <= mid]), (far, b[db > mid]),
                             (edge, b[(db > mid) & (db <= mid + max_bits)]),
                             (rim, b[(db <= mid) & (db > mid - max_bits)])]
                continue
        b = a if b is None else b
        for i in range(0, len(a), BLOCK):
            for j in range(0, len(b), BLOCK):
                x, y = a[i:i + BLOCK], b[j:j + BLOCK]
                close = np.bitwise_count(points[x][:, None] ^ points[y][None, :]) <= max_bits
                one, two = np.divmod(np.flatnonzero(close), len(y))
                links.add(x[one], y[two])
    return links.settle()


def plan_shards(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """The top of the tree in heap order: each node's vantage point and median distance."""
    nodes: list[tuple[int, int]] = []
    parts = [sample]
    for level in range(depth):
        below = []
        for part in parts:
            part = part if len(part) else sample
            v = part[(level * 7 + 3) % len(part)] if len(part) else np.uint64(0)
            d = np.bitwise_count(part ^ v)
            mid = int(np.median(d)) if len(d) else 32
            nodes.append((int(v), mid))
            below += [part[d <= mid], part[d > mid]]
        parts = below
    return nodes


def deal(points: np.ndarray, nodes: list[tuple[int, int]], depth: int,
         max_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard with points: its number, their positions, and which are at home there."""
    work = [(0, np.arange(len(points)), np.ones(len(points), bool))]
    while work:
        at, where, home = work.pop()
        if not len(where):
            continue
        if at >= 2 ** depth - 1:
            yield at - (2 ** depth - 1), where, home
            continue
        v, mid = nodes[at]
        d = np.bitwise_count(points[where] ^ np.uint64(v)).astype(np.int16)
        # Of a pair that the split separates at home, the nearer point visits the farther side.
        near = np.where(home, d <= mid, d <= mid + max_bits)
        far = d > mid - max_bits
        work += [(2 * at + 1, where[near], home[near]),
                 (2 * at + 2, where[far], (home & (d > mid))[far])]


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS,
                      shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits``: columns ``a`` and ``b``.

    ``fingerprints`` has one long column of distinct values. The result spans each group
    without listing all its pairs.
    """
    (name,) = fingerprints.columns
    sample = fingerprints.orderBy(F.xxhash64(name)).limit(SAMPLE_SIZE).toPandas()[name]
    depth = max(3, int(np.ceil(np.log2(max(1, fingerprints.count() / shard_size)))))
    nodes = plan_shards(sample.to_numpy("int64").view(np.uint64), depth)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[name].to_numpy("int64")
            for shard, where, home in deal(values.view(np.uint64), nodes, depth, max_bits):
                yield pd.DataFrame({"shard": shard, "value": values[where], "home": home})

    def join(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["home", "value"], ascending=[False, True])
        values = shard["value"].to_numpy("int64")
        root = link_near(values.view(np.uint64), int(shard["home"].sum()), max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    return (fingerprints.mapInPandas(spread, "shard int, value long, home boolean")
            .groupBy("shard").applyInPandas(join, "a long, b long"))


def near_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group: doc_id, text_hash, fingerprint, root, component_id.

    ``root`` is a fingerprint of the group and tells it from all others, even where unlike texts
    share a doc_id.
    ``component_id`` is the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits, its own included. Texts without words, null ones too, share the
    fingerprint 0 and are linked like any others. Repeated rows each get a row. A null doc_id
    never names a group unless the group has no other. Other columns are ignored.
    """
    prints = stored(documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        fingerprint_column("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")),
                      "distinct-fingerprints")
    links = near_fingerprints(distinct.select("fingerprint"), max_bits)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = stored(distinct.join(roots, "fingerprint"), "linked-fingerprints")
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "root", "component_id")
    alone = distinct.join(rooted.select("fingerprint"), "fingerprint", "left_anti") \
        .select("fingerprint", F.col("fingerprint").alias("root"), "first_doc")
    return prints.join(groups.union(alone), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates: the one that names the group."""
    groups = near_groups(documents, shingle_words, max_bits)
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .groupBy("root").agg(F.min(own).alias("own")).select(F.col("own.doc_id").alias("_doc"),
                                                    F.col("own.text_hash").alias("_hash"))
    text_hash = F.xxhash64("text")
    kept = documents.withColumn("_text_hash", text_hash).join(
        stored(chosen, "kept-documents"), F.col("doc_id").eqNullSafe(F.col("_doc"))
        & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(*documents.columns)
