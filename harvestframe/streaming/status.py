"""Structured Streaming over status polls as they land.

Polls arrive in landing (``arrived_at``) order in micro-batches. Each job uses
``applyInPandasWithState``: the state lives in the query's checkpoint, so a restart neither
repeats nor drops output, and the within-batch order (first arrival, then the smaller poll
time) is decided by the state function, which makes the final result independent of where
batch boundaries fall. State is keyed finely enough that no key holds one job's whole history:
deduplication keys on (job, hour of the poll), finish tracking sees only terminal polls.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from harvestframe.functions.shipping import ship_by_value
from harvestframe.sources import responses as R

ship_by_value(__name__)

STATUS_SCHEMA = ("job string, polled_at timestamp_ntz, name string, state string, "
                 "message string, arrived_at timestamp_ntz")
FINISHED_SCHEMA = "job string, name string, finished_at timestamp_ntz, arrived_at timestamp_ntz"
DELTA_SCHEMA = "job string, window_start timestamp_ntz, delta bigint"
QUARANTINE_SCHEMA = "job string, polled_at timestamp_ntz, arrived_at timestamp_ntz, body string"


def _micros(s: pd.Series) -> pd.Series:
    return s.astype("datetime64[us]").astype("int64")


def readable(polls: DataFrame) -> DataFrame:
    """Readable polls flattened: job, polled_at, arrived_at, name, state, message, body."""
    return (R.with_status(polls).where("s.readable")
            .select("job", "polled_at", "arrived_at", F.col("s.name").alias("name"),
                    F.col("s.state").alias("state"), F.col("s.message").alias("message"), "body"))


def unreadable(polls: DataFrame) -> DataFrame:
    """Quarantine: polls whose body is not a readable status."""
    return (R.with_status(polls).where(~F.col("s.readable"))
            .select("job", "polled_at", "arrived_at", "body"))


def _first_terminal(key: tuple, pdfs: Iterator[pd.DataFrame],
                    state: GroupState) -> Iterator[pd.DataFrame]:
    frames = list(pdfs)
    if state.exists or not frames:
        return
    pdf = pd.concat(frames).sort_values(["arrived_at", "polled_at"], kind="stable")
    first = pdf.iloc[:1]
    state.update((True,))
    yield pd.DataFrame({"job": [key[0]], "name": first["name"].tolist(),
                        "finished_at": first["polled_at"].tolist(),
                        "arrived_at": first["arrived_at"].tolist()})


def finished_jobs(polls: DataFrame, terminal: str = "S") -> DataFrame:
    """Each job once, when its first ``terminal`` poll arrives (streaming or batch input)."""
    counting = readable(polls).where(F.col("state") == terminal).select(
        "job", "name", "polled_at", "arrived_at")
    return counting.groupBy("job").applyInPandasWithState(
        _first_terminal, FINISHED_SCHEMA, "emitted boolean", "append",
        GroupStateTimeout.NoTimeout)


def _new_polls(key: tuple, pdfs: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
    frames = list(pdfs)
    if not frames:
        return
    seen = set(state.get[0]) if state.exists else set()
    pdf = pd.concat(frames).sort_values(["arrived_at", "body"], kind="stable")
    pdf = pdf.drop_duplicates(["polled_at"], keep="first")
    micros = _micros(pdf["polled_at"])
    fresh = ~micros.isin(seen)
    if fresh.any():
        state.update((sorted(seen.union(micros[fresh].tolist())),))
        yield pdf.loc[fresh.values, ["job", "polled_at", "name", "state", "message",
                                     "arrived_at"]]


def job_status(polls: DataFrame) -> DataFrame:
    """One row per (job, polled_at) of readable polls, kept from its first arrival (ties: the smaller body)."""
    rows = readable(polls).withColumn("hour", F.date_trunc("hour", "polled_at"))
    return rows.groupBy("job", "hour").applyInPandasWithState(
        _new_polls, STATUS_SCHEMA, "seen array<bigint>", "append", GroupStateTimeout.NoTimeout)


def _hour(micros: int) -> pd.Timestamp:
    return pd.Timestamp(micros - micros % 3_600_000_000, unit="us")


def _finish_moves(key: tuple, pdfs: Iterator[pd.DataFrame],
                  state: GroupState) -> Iterator[pd.DataFrame]:
    frames = list(pdfs)
    if not frames:
        return
    low = int(min(_micros(f["polled_at"]).min() for f in frames))
    out = []
    if not state.exists:
        out.append((_hour(low), 1))
        state.update((low,))
    else:
        current = int(state.get[0])
        if low < current:
            if _hour(low) != _hour(current):
                out.append((_hour(current), -1))
                out.append((_hour(low), 1))
            state.update((low,))
    if out:
        yield pd.DataFrame({"job": [key[0]] * len(out),
                            "window_start": [w for w, _ in out],
                            "delta": [d for _, d in out]})


def finish_hour_deltas(polls: DataFrame, terminal: str = "S") -> DataFrame:
    """Changes to per-hour finished-job counts as finish times are found or move earlier."""
    counting = readable(polls).where(F.col("state") == terminal).select("job", "polled_at")
    return counting.groupBy("job").applyInPandasWithState(
        _finish_moves, DELTA_SCHEMA, "finish bigint", "append", GroupStateTimeout.NoTimeout)


def hourly_counts(deltas: DataFrame) -> DataFrame:
    """Jobs finishing per hour, folded from the delta table."""
    return (deltas.groupBy("window_start").agg(F.sum("delta").alias("n_jobs"))
            .where(F.col("n_jobs") > 0)
            .select("window_start", F.col("n_jobs").cast("bigint").alias("n_jobs")))


def start_parquet(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Append a streaming DataFrame to a Parquet folder with exactly-once file commits."""
    w = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
