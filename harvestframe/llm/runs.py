"""Periodic runs of words: stretches that repeat one sequence at least four times over.

Periods are searched by octave, from a power of two to below the next. A run with a period of an
octave is so long that it covers one of the boundaries placed at every second period length, and
still goes on for a period. So a text is cut into overlapping tiles for each octave, and each tile is
solved without the others: Z-functions at its boundaries tell, for every period at once, how far words
equal those one period later, to the right and to the left. A tile sees only a part of a long run;
the parts are brought together by document and period and stitched where they touch.

Tiles without a boundary after which a few words recur at a period's distance hold no run. They are
left out before anything moves, so that only suspicious stretches are dealt over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestframe.llm.common import WORDS, key_map, stored, with_map

MIN_WORDS = 6
MIN_REPEATS = 4
#: Words that must recur after a boundary, or a whole period of a shorter one.
SEED_WORDS = 8
#: Least stretch of boundaries in one tile, in words.
TILE_WORDS = 1_024
TEXTS = 500


def z_function(s: list[int], stop: int) -> list[int]:
    """For each place below ``stop``, how far ``s`` from there equals ``s`` from its start."""
    n = len(s)
    z = [0] * min(n, stop)
    left = right = 0
    for i in range(1, len(z)):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def boundary_matches(words: list[int], at: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and stop of the places around ``at`` that equal those a period later.

    They start at most two octaves before ``at`` and end at most three after it, so that those of
    neighbouring boundaries overlap. Ones that end within an octave are left out: the boundary before
    tells them too.
    """
    reach = 2 * octave
    low = max(0, at - reach)
    after = z_function(words[at:at + 5 * octave], reach)
    periods = [p for p in range(octave, len(after)) if after[p] >= octave]
    if not periods:
        return
    # Read backwards from the boundary, and from the places one period after it.
    back = words[low:at][::-1]
    before = z_function([*back, -1, *words[low:at + reach][::-1]], len(back) + 1 + reach)
    whole = len(back) + 1 + min(reach, len(words) - at)
    for period in periods:
        yield period, at - min(before[whole - period], at - low), at + min(after[period], 3 * octave)


def solve_tile(words: list[int], boundaries: list[int], octave: int) -> list[tuple[int, int, int]]:
    """Period, start and stop of the tile's stretches of equal places, joined where they touch."""
    joined: dict[int, list[list[int]]] = {}
    for at in boundaries:
        for period, start, stop in boundary_matches(words, at, octave):
            own = joined.setdefault(period, [])
            if own and start <= own[-1][1]:
                own[-1][1] = max(own[-1][1], stop)
                own[-1][0] = min(own[-1][0], start)
            else:
                own.append([start, stop])
    return [(period, *span) for period, spans in joined.items() for span in spans]


def suspicious_tiles(words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple]:
    """Tiles that may hold a run: text, octave, first word's place, words and boundaries.

    ``words`` are the codes of several texts, one after the other; ``text_of`` tells them apart.
    """
    starts = np.searchsorted(text_of, np.arange(text_of.max(initial=-1) + 2))
    place = np.arange(len(words)) - starts[text_of]
    names, octave = words, 1
    keys = by_name = words
    while octave * MIN_REPEATS <= np.diff(starts).max(initial=0):
        if octave <= SEED_WORDS:
            if octave > 1:  # names of stretches twice as long, from pairs of names
                half = octave // 2
                later = np.append(names[half:], np.full(min(half, len(names)), -1))
                names = np.unique(names * (len(words) + 1) + later, return_inverse=True)[1]
            by_name = np.argsort(names, kind="stable")
            keys = names[by_name] * len(words) + by_name
        at = np.flatnonzero(place % (2 * octave) == 0)
        # The next place with the same name, at least one octave on.
        next_ = np.searchsorted(keys, names[at] * len(words) + at + octave)
        found = by_name[np.minimum(next_, len(words) - 1)]
        good = ((next_ < len(words)) & (names[found] == names[at]) & (found < at + 2 * octave)
                & (found >= at + octave) & (text_of[found] == text_of[at]))
        at = at[good]
        span = max(TILE_WORDS, 2 * octave)
        tile = text_of[at] * (len(words) + 1) + place[at] // span
        for own in np.split(at, np.flatnonzero(np.diff(tile)) + 1) if len(at) else ():
            text = text_of[own[0]]
            low = max(starts[text], own[0] - 2 * octave)
            high = min(starts[text + 1], own[-1] + 5 * octave)
            yield text, octave, low - starts[text], words[low:high], own - low
        octave *= 2


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of each text that has any: ``doc_id``, ``text_hash``, ``start``, ``length``, ``period``.

    A run's words equal those one ``period`` on, which is the smallest such number; it has at least
    ``MIN_WORDS`` words and ``MIN_REPEATS`` periods, and no word beside it goes on with the period.
    Places and lengths count words. Null and empty texts have no runs. Rows that repeat a doc_id and
    its text give their runs once; different texts under one doc_id, or under a null one, are told
    apart by ``text_hash``. Other columns are ignored, and texts may have any length.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                part = batch.slice(i, TEXTS)
                found = [WORDS.findall(t) if t else [] for t in part.column("text").to_pylist()]
                flat = pa.array([w for own in found for w in own], pa.string())
                words = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
                text_of = np.repeat(np.arange(len(found)), [len(own) for own in found])
                for tiles in _in_batches(suspicious_tiles(words, text_of)):
                    text, octave, first, own, boundaries = zip(*tiles, strict=True)
                    rows = pa.array(np.array(text))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(rows), part.column("text_hash").take(rows),
                         pa.array(octave, pa.int32()), pa.array(np.array(first), pa.int64()),
                         pa.array(own, pa.list_(pa.int32())), pa.array(boundaries, pa.list_(pa.int32()))],
                        ["doc_id", "text_hash", "octave", "first", "words", "boundaries"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = [], []
            for i, (octave, first, words, boundaries) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("octave", "first", "words", "boundaries")),
                    strict=True)):
                for period, start, stop in solve_tile(words, boundaries, octave):
                    rows.append(i)
                    spans.append((period, first + start, first + stop))
            columns = np.array(spans, np.int64).reshape(-1, 3).T
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("text_hash").take(at),
                 *map(pa.array, columns)], ["doc_id", "text_hash", "period", "start", "stop"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {kind}, text_hash long"
    tiles = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        cut, f"{key}, octave int, first long, words array<int>, boundaries array<int>")
    spans = tiles.repartition("doc_id", "text_hash", "octave", "first").mapInArrow(
        solve, f"{key}, period long, start long, stop long")

    own = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "stop")
    reached = F.max("stop").over(own.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(own)
    whole = spans.withColumn("reached", reached).withColumn("number", number) \
        .groupBy("doc_id", "text_hash", "period", "number") \
        .agg(F.min("start").alias("start"), (F.max("stop") + F.col("period")).alias("stop"))
    length = F.col("stop") - F.col("start")
    # A multiple of a run's period gives the same run again.
    return whole.where((length >= MIN_WORDS) & (length >= MIN_REPEATS * F.col("period"))) \
        .groupBy("doc_id", "text_hash", "start", length.alias("length")).agg(F.min("period").alias("period"))


def _in_batches(items: Iterator[tuple], size: int = 1_000) -> Iterator[list[tuple]]:
    own: list[tuple] = []
    for item in items:
        own.append(item)
        if len(own) == size:
            yield own
            own = []
    if own:
        yield own


def without_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with their runs, and with what is left when each run is said only once.

    Adds ``runs``, an array of (start, period, length) in this order, and ``collapsed``, the
    text's words joined by one blank without those that lie in a run after its first period. A null
    text has no words and an empty ``collapsed``. Every row comes back, repeated ones too, with all
    its columns; earlier columns named ``runs`` and ``collapsed`` are replaced.
    """
    run = F.struct("start", "period", "length")
    found = stored(periodic_runs(documents).groupBy(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
        .agg(F.sort_array(F.collect_list(run)).alias("_runs")), "periodic-runs")
    own = documents.select(*[c for c in documents.columns if c not in ("runs", "collapsed")])

    @F.pandas_udf("string")
    def collapse(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, all_runs in batches:
            out = []
            for text, runs in zip(texts, all_runs, strict=True):
                words = WORDS.findall(text) if text else []
                if runs is not None and len(runs):
                    keep = np.ones(len(words), bool)
                    for r in runs:
                        keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                out.append(" ".join(words))
            yield pd.Series(out, dtype=object)

    # Only texts that may have runs are brought together with them.
    marked = with_map(own, F.xxhash64("text"), key_map(found.select(F.col("_hash").alias("key"))))
    with_runs = marked.where("_may_match").join(
        found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left")
    every = with_runs.unionByName(marked.where("not _may_match"), allowMissingColumns=True)
    none = F.array().cast(found.schema["_runs"].dataType)
    return every.select(*own.columns, F.coalesce("_runs", none).alias("runs"),
                        collapse("text", "_runs").alias("collapsed"))
