"""Spans of time per job from streams: unbroken polling, and from submission to finish.

Late rows can change what was already reported: a poll may join two sessions, and an earlier finish may
turn up. So the streams append changes, and a fold over the appended table gives the current result at
any time. State lives in the query's checkpoint, so a restart neither repeats nor loses a change.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from harvestframe.functions import columns as C
from harvestframe.functions.shipping import ship_by_value
from harvestframe.streaming.status import readable

ship_by_value(__name__)

GAP_SECONDS = 60
LATENESS_SECONDS = 2 * 24 * 3600
LATE_SCHEMA = "job string, polled_at timestamp_ntz, arrived_at timestamp_ntz"
SESSION_CHANGES_SCHEMA = ("job string, started_at timestamp_ntz, ended_at timestamp_ntz, n_polls bigint, "
                          "change int")
TURNAROUND_SCHEMA = "job string, submitted_at timestamp_ntz, finished_at timestamp_ntz"

Session = tuple[int, int, int]


def _delay() -> F.Column:
    return C.epoch_micros("arrived_at") - C.epoch_micros("polled_at")


def late_polls(polls: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Polls that landed more than ``lateness`` seconds after their time; they join no session."""
    return polls.where(_delay() > lateness * 1_000_000).select("job", "polled_at", "arrived_at")


def merge_sessions(known: list[Session], times: list[int], gap: int) -> list[Session]:
    """Sessions (first time, last time, polls) after adding new, distinct poll times."""
    out: list[Session] = []
    for start, end, n in sorted([*known, *((t, t, 1) for t in times)]):
        if out and start - out[-1][1] <= gap:
            out[-1] = (out[-1][0], max(out[-1][1], end), out[-1][2] + n)
        else:
            out.append((start, end, n))
    return out


def session_changes(polls: DataFrame, gap: int = GAP_SECONDS,
                    lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Sessions that begin (``change`` 1) or end to exist (-1) as polls land.

    Each poll time counts once, however often it is delivered. Once the watermark has passed a session by
    more than the gap, no poll can join it any more, and both it and its poll times are forgotten.
    """
    gap_micros = gap * 1_000_000

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = list(zip(*state.get, strict=True)) if state.exists else []
        now = before
        for frame in frames:
            now = merge_sessions(now, frame["micros"].tolist(), gap_micros)
        changes = [(*s, 1) for s in now if s not in before] + [(*s, -1) for s in before if s not in now]
        watermark = state.getCurrentWatermarkMs()
        live = [s for s in now if s[1] + gap_micros >= watermark * 1000]
        if live:
            state.update(tuple(map(list, zip(*live, strict=True))))
            next_ = (min(s[1] for s in live) + gap_micros) // 1000 + 1
            state.setTimeoutTimestamp(max(next_, watermark + 1))
        elif state.exists:
            state.remove()
        if changes:
            start, end, n, change = zip(*changes, strict=True)
            yield pd.DataFrame({"job": key[0], "started_at": pd.to_datetime(start, unit="us"),
                                "ended_at": pd.to_datetime(end, unit="us"), "n_polls": n, "change": change})

    # A watermark needs a timestamp with a zone; only differences matter here.
    micros = C.epoch_micros("polled_at")
    times = polls.where(_delay() <= lateness * 1_000_000).select(
        "job", micros.alias("micros"), F.timestamp_micros(micros).alias("at"))
    once = times.withWatermark("at", f"{lateness} seconds").dropDuplicatesWithinWatermark(["job", "micros"])
    return once.groupBy("job").applyInPandasWithState(
        update, SESSION_CHANGES_SCHEMA, "starts array<bigint>, ends array<bigint>, counts array<bigint>",
        "append", GroupStateTimeout.EventTimeTimeout)


def sessions(changes: DataFrame) -> DataFrame:
    """The sessions that all ``changes`` so far leave."""
    return changes.groupBy("job", "started_at", "ended_at", "n_polls").agg(F.sum("change").alias("n")) \
        .where("n > 0").drop("n")


def turnaround_changes(receipts: DataFrame, polls: DataFrame, terminal: str = "S") -> DataFrame:
    """Each job's submission and finish as soon as both are known, and again if either moves earlier.

    Both streams meet in one state per job, however far apart they run. Only accepted receipts and
    ``terminal`` polls get there.
    """
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get if state.exists else (None, None)
        now = before
        for frame in frames:
            lows = [frame[c].min() for c in ("submitted", "finished")]
            now = tuple(int(new) if old is None and pd.notna(new) else old if pd.isna(new) else min(old, int(new))
                        for old, new in zip(now, lows, strict=True))
        if now != before:
            state.update(now)
            if None not in now:
                yield pd.DataFrame({"job": [key[0]], "submitted_at": [pd.Timestamp(now[0], unit="us")],
                                    "finished_at": [pd.Timestamp(now[1], unit="us")]})

    none = F.lit(None).cast("bigint")
    submitted = receipts.select(C.job_id("body").alias("job"), C.epoch_micros("submitted_at").alias("submitted"),
                                none.alias("finished")).where("job is not null")
    finished = readable(polls).where(F.col("state") == terminal).select(
        "job", none.alias("submitted"), C.epoch_micros("polled_at").alias("finished"))
    return submitted.union(finished).groupBy("job").applyInPandasWithState(
        update, TURNAROUND_SCHEMA, "submitted bigint, finished bigint", "append", GroupStateTimeout.NoTimeout)


def turnaround(changes: DataFrame) -> DataFrame:
    """Each job's submission, finish and the seconds between, after all ``changes`` so far."""
    found = changes.groupBy("job").agg(F.min("submitted_at").alias("submitted_at"),
                                       F.min("finished_at").alias("finished_at"))
    micros = C.epoch_micros("finished_at") - C.epoch_micros("submitted_at")
    return found.withColumn("seconds", micros / F.lit(1e6))
