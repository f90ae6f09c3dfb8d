"""Streaming jobs on made-up polls landing in two files: late polls and repeated deliveries."""

import datetime as dt
import os

from harvestframe import tables as T
from harvestframe.streaming import status as S


def t(h, m=0):
    return dt.datetime(2014, 1, 1, h, m)


def status(state, name="n"):
    return ('{"status_response": {"message": "m", "name": "%s", "state": "%s", "job": "J"}}'
            % (name, state))


def land(spark, tmp_path, batches):
    landing = tmp_path / "landing"
    for i, rows in enumerate(batches):
        path = str(landing / f"c{i}")
        spark.createDataFrame(rows, T.SCHEMAS[T.STATUS_POLLS]).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000_000 + i * 10,) * 2)
    return (spark.readStream.schema(T.SCHEMAS[T.STATUS_POLLS]).option("maxFilesPerTrigger", 1)
            .parquet(str(landing) + "/*"))


def run(df, tmp_path, name, schema, spark):
    q = S.start_parquet(df, str(tmp_path / name), str(tmp_path / (name + "-ckpt")))
    q.awaitTermination()
    return spark.read.schema(schema).parquet(str(tmp_path / name))


def test_late_poll_moves_finish_hour(spark, tmp_path):
    first = [("J", t(10, 30), t(10, 30), status("S")), ("K", t(10, 5), t(10, 6), status("A"))]
    late = [("J", t(9, 10), t(11, 0), status("S")), ("K", t(10, 45), t(11, 1), status("S"))]
    polls = land(spark, tmp_path, [first, late])
    deltas = run(S.finish_hour_deltas(polls), tmp_path, "deltas", S.DELTA_SCHEMA, spark)
    got = sorted((r.window_start, r.n_jobs) for r in S.hourly_counts(deltas).collect())
    assert got == [(t(9), 1), (t(10), 1)]


def test_first_arrival_kept_and_repeats_dropped(spark, tmp_path):
    poll = status("A")
    b1 = [("J", t(9), t(9, 2), poll), ("J", t(9), t(9, 1), poll), ("J", t(9, 5), t(9, 5), "<x")]
    b2 = [("J", t(9), t(12), poll), ("J", t(10), t(12), status("S"))]
    polls = land(spark, tmp_path, [b1, b2])
    out = run(S.job_status(polls), tmp_path, "status", S.STATUS_SCHEMA, spark)
    got = sorted((r.polled_at, r.arrived_at, r.state) for r in out.collect())
    assert got == [(t(9), t(9, 1), "A"), (t(10), t(12), "S")]
    finished = run(S.finished_jobs(land(spark, tmp_path / "again", [b1, b2])), tmp_path,
                   "finished", S.FINISHED_SCHEMA, spark).collect()
    assert [(r.job, r.finished_at) for r in finished] == [("J", t(10))]


def test_sessions_do_not_depend_on_the_order_of_polls():
    from harvestframe.streaming.spans import merge_sessions

    assert merge_sessions([], [10, 70, 131], 60) == [(10, 70, 2), (131, 131, 1)]
    assert merge_sessions([(10, 70, 2), (180, 190, 3)], [125], 60) == [(10, 190, 6)]
    assert merge_sessions(merge_sessions([], [131, 10], 60), [70], 60) == [(10, 70, 2), (131, 131, 1)]
