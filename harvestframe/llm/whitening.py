"""Whitening of vectors from exact integer variances.

Entries are counted in whole steps, so that every sum is an integer and comes out the same in any
order. One pass sums the squares of the centred entries, and of the sum of every two of them. The
variance of a sum is that of its parts plus twice their covariance, so differences of variances give
the whole covariance matrix without a product of two columns. Its eigenvectors turn and scale each
vector to components that are uncorrelated and have variance one.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestframe.llm.common import stored

COMPONENTS = 32
#: Entries of so many steps or more count as not finite.
LARGEST = 2**40
#: Components below this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-11
SLICE = 1_000


class Whitening(NamedTuple):
    """What whitens the vectors of one length. The centre is ``floor + rest / n``."""

    n: int
    floor: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.floor) - self.rest / self.n) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distances from the centre times ``n`` squared; null beyond a long."""
        off = x - self.floor
        widest = (int(np.abs(off).max(initial=0)) + 1) * self.n
        if widest**2 * x.shape[1] >= 2**63:
            off = off.astype(object)
        squares = ((off * self.n - self.rest)**2).sum(1).tolist()
        return [s if s < 2**63 else None for s in squares]


def matrices(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of each length as one matrix: the length, their places, and the matrix."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        for i in range(0, len(places), SLICE):
            at = places[i:i + SLICE]
            yield length, at, vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), length)


def pair_squares(x: np.ndarray) -> Iterator[np.ndarray]:
    """For each dimension ``i``: its sum of squares, then those of ``i`` plus each later one."""
    if 4 * int(np.abs(x).max(initial=0))**2 * len(x) >= 2**63:
        x = x.astype(object)
    for i in range(x.shape[1]):
        both = x[:, i:] + x[:, i:i + 1]
        both[:, 0] = x[:, i]
        yield (both * both).sum(0)


def covariance(n: int, rest: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from the squares summed around ``floor``, rounded only at the end."""
    size = len(rest)
    own = [n * squares[i, i] - rest[i]**2 for i in range(size)]
    out = np.zeros((size, size))
    for i in range(size):
        out[i, i] = own[i] / n**2
        for j in range(i + 1, size):
            both = n * squares[i, j] - (rest[i] + rest[j])**2
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return out


def fit(rows: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of each vector length in ``rows``, whose column ``x`` holds arrays of longs.

    The driver receives one number per pair of dimensions, whatever the number of rows.
    """
    sums: dict[int, dict[int, tuple[int, int]]] = {}
    for length, i, n, total in rows.select(F.size("x").alias("length"), F.posexplode("x")) \
            .groupBy("length", "pos").agg(
                F.count(F.lit(1)), F.sum(F.col("col").cast("decimal(20,0)"))).collect():
        sums.setdefault(length, {})[i] = (n, int(total))
    floors = {length: np.array([s[i][1] // s[i][0] for i in range(length)])
              for length, s in sums.items()}

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for length, _, x in matrices(batch.column("x")):
                own = found.setdefault(length, [np.zeros(length - i, object) for i in range(length)])
                for total, more in zip(own, pair_squares(x - floors[length]), strict=True):
                    total += more
        for length, totals in found.items():
            for i, row in enumerate(totals):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([length] * len(row), pa.int32()), pa.array([i] * len(row), pa.int32()),
                     pa.array(range(i, length), pa.int32()),
                     pa.array([Decimal(int(v)) for v in row], pa.decimal128(38, 0))],
                    ["length", "i", "j", "squares"])

    pairs: dict[int, dict[tuple[int, int], int]] = {}
    for length, i, j, total in rows.select("x").mapInArrow(
            squares, "length int, i int, j int, squares decimal(38,0)") \
            .groupBy("length", "i", "j").agg(F.sum("squares")).collect():
        pairs.setdefault(length, {})[i, j] = int(total)

    out = {}
    for length, own in sums.items():
        n = own[0][0]
        rest = [own[i][1] % n for i in range(length)]
        matrix = covariance(n, rest, pairs[length])
        variances, axes = np.linalg.eigh(matrix)
        order = np.argsort(-variances, kind="stable")[:components]
        order = order[variances[order] > LEAST_VARIANCE * variances.max()]
        out[length] = Whitening(n, floors[length], np.array(rest), axes[:, order],
                                variances[order], float(np.trace(matrix)))
    return out


def identity_errors(whitened: DataFrame) -> dict[int, float]:
    """How far the covariance matrix of the whitened vectors is from the identity, by length."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for size, at, w in matrices(batch.column("whitened")):
                for length in np.unique(lengths[at]).tolist():
                    own = w[lengths[at] == length]
                    own = np.column_stack([own, np.ones(len(own))])
                    found[length, size] = found.get((length, size), 0) + own.T @ own
        for (length, size), total in found.items():
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * len(i), pa.int32()), pa.array([size] * len(i), pa.int32()),
                 pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())],
                ["length", "size", "i", "j", "total"])

    totals: dict[int, np.ndarray] = {}
    for length, size, i, j, total in whitened.select("length", "whitened").mapInArrow(
            products, "length int, size int, i int, j int, total double") \
            .groupBy("length", "size", "i", "j").agg(F.sum("total")).collect():
        totals.setdefault(length, np.zeros((size + 1, size + 1)))[i, j] = total
    out = {}
    for length, total in totals.items():
        mean = total[-1, :-1] / total[-1, -1]
        off = total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean) - np.eye(len(mean))
        out[length] = float(np.abs(off).max(initial=0))
    return out


def whiten(vectors: DataFrame, steps: int, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened components, one row per vec_id and component.

    ``embedding`` entries are rounded down to multiples of ``1 / steps``. Columns: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (vectors fitted on), ``deviation`` (squared
    distance from the centre, in steps, times ``n`` squared; exact, null beyond a long), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (the largest error
    of the covariance matrix of all whitened vectors, as measured on them).

    Vectors that are null, empty, or hold a null, non-finite or too large entry take no part.
    Repeated rows count each time, also under a null vec_id. Vectors of another length are whitened
    on their own. Components without variance can't be scaled and are left out, so equal vectors,
    like an empty table, give no rows. Other columns are ignored.
    """
    value = F.transform("embedding", lambda c: c.cast("double") * steps)
    usable = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size("v") > 0)
    rows = stored(vectors.select("vec_id", value.alias("v")).where(usable).select(
        "vec_id", F.transform("v", lambda c: F.floor(c)).alias("x")), "fixed-point-vectors")
    models = fit(rows, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, x in matrices(batch.column("x")):
                model = models[length]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(at)),
                     pa.array(np.full(len(at), length), pa.int32()),
                     pa.array(model.deviations(x), pa.int64()),
                     pa.array(model.project(x).tolist(), pa.list_(pa.float64()))],
                    ["vec_id", "length", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    whitened = stored(rows.mapInArrow(
        project, f"vec_id {kind}, length int, deviation long, whitened array<double>"), "whitened")
    errors = identity_errors(whitened)
    facts = vectors.sparkSession.createDataFrame(
        [(length, m.n, [float(v / m.total_variance) for v in m.variances], errors[length])
         for length, m in models.items()],
        "length int, n long, shares array<double>, identity_error double")
    return whitened.join(F.broadcast(facts), "length").select(
        "vec_id", "n", "deviation", "shares", "identity_error",
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("shares", F.col("at")).alias("explained"), "identity_error")
