"""Receipts, completed jobs, link resolution and state changes on made-up polls."""

import datetime as dt

from harvestframe.operators import jobs as J

POLL_SCHEMA = "job string, polled_at timestamp_ntz, arrived_at timestamp_ntz, body string"
RESP_SCHEMA = "key string, body string, error string, fetched_at timestamp_ntz"


def t(h, m=0):
    return dt.datetime(2014, 1, 1, h, m)


def status(state, name="sets/x/a", message="m", job="J"):
    return ('{"status_response": {"message": "%s", "name": "%s", "state": "%s", "job": "%s"}}'
            % (message, name, state, job))


def test_completed_jobs_first_terminal_poll(spark):
    polls = spark.createDataFrame([
        ("J", t(1), t(1), status("A")), ("J", t(3), t(3), status("S", "late")),
        ("J", t(2), t(9), status("S", "first")), ("J", t(2), t(10), status("S", "first")),
        ("K", t(1), t(1), status("A")), ("L", t(1), t(1), status("s")),
        ("M", t(1), t(1), None)], POLL_SCHEMA)
    got = [(r.job, r.name, r.finished_at) for r in J.completed_jobs(polls).collect()]
    assert got == [("J", "first", t(2))]


def test_resolve_takes_first_listed_link_and_keeps_jobs_without(spark):
    polls = spark.createDataFrame([("J", t(1), t(1), status("S", "sets/x/a")),
                                   ("K", t(1), t(1), status("S", "sets/x/b"))], POLL_SCHEMA)
    listing = ("<DATA><ROW><NAME>sets/x/a</NAME><LINK>./../downloads/OLD/a.zip</LINK></ROW>"
               "<ROW><NAME>sets/x/a</NAME><LINK>./../downloads/J/a.zip</LINK></ROW></DATA>")
    resp = spark.createDataFrame([("J", listing, None, t(2))], RESP_SCHEMA)
    got = {r.job: r.url for r in J.resolve_downloads(polls, resp).collect()}
    assert got == {"J": "https://svc.example/inv/downloads/OLD/a.zip", "K": None}
    mis = [(r.job, r.link_job) for r in J.misattributed_downloads(polls, resp).collect()]
    assert mis == [("J", "OLD")]


def test_state_changes_cross_day_boundaries(spark):
    day2 = dt.datetime(2014, 1, 2, 0, 5)
    polls = spark.createDataFrame([
        ("J", t(22), t(22), status("A", message="Queued")),
        ("J", t(23), t(23), status("A", message="Queued")),
        ("J", t(23), t(23, 5), status("A", message="Queued")),
        ("J", day2, day2, status("A", message="Queued")),
        ("J", day2 + dt.timedelta(hours=1), day2, status("A", message="Writing")),
        ("J", day2 + dt.timedelta(hours=2), day2, status("S", message="Done"))], POLL_SCHEMA)
    got = [(r.seq, r.state, r.message) for r in J.job_state_changes(polls).orderBy("seq").collect()]
    assert got == [(0, "A", "Queued"), (1, "A", "Writing"), (2, "S", "Done")]


def test_receipts(spark):
    rec = spark.createDataFrame([("a", t(1), "job:x:job:y"), ("b", t(1), "<html/>"),
                                 ("c", t(1), None)], "name string, submitted_at timestamp_ntz, body string")
    got = sorted((r.name, r.job, r.accepted) for r in J.receipt_job_ids(rec).collect())
    assert got == [("a", "x:job:y", True), ("b", None, False), ("c", None, False)]
