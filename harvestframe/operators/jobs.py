"""Extract job tracking: receipts, status polls and download listings.

Status polls are the largest input, and one long-running job can hold a large share of them.
Per-job results are therefore hash aggregates whose partial step runs before the shuffle, and
ordered per-job work (state changes) is cut into (job, day) chunks with a small summary table
carrying what crosses chunk boundaries, so no task ever holds one job's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestframe.functions import columns as C
from harvestframe.operators.times import last_before, overlapping_pairs
from harvestframe.sources import responses as R


def receipt_job_ids(extract_receipts: DataFrame) -> DataFrame:
    """Every receipt with its job id (null for failed submissions)."""
    job = C.job_id("body")
    return extract_receipts.select("name", "submitted_at", job.alias("job"),
                                   job.isNotNull().alias("accepted"))


def completed_jobs(status_polls: DataFrame, terminal: str = "S") -> DataFrame:
    """Each job once: when it first reported ``terminal`` and the name it reported then."""
    polls = R.with_status(status_polls)
    counting = polls.where(F.col("s.readable") & (F.col("s.state") == terminal))
    first = counting.groupBy("job").agg(
        F.min(F.struct("polled_at", F.col("s.name").alias("name"))).alias("f"))
    return first.select("job", F.col("f.name").alias("name"),
                        F.col("f.polled_at").alias("finished_at"))


def first_matching_links(jobs: DataFrame, download_responses: DataFrame) -> DataFrame:
    """Per (job, name) of ``jobs``: the first listed LINK whose NAME equals the name.

    Listings of the job are taken in ``fetched_at`` order and each in document order.
    """
    rows = R.download_rows(R.with_downloads(download_responses)).select(
        F.col("key").alias("job"), "name", "fetched_at", "pos", "link")
    matched = rows.join(jobs.select("job", "name").distinct(), ["job", "name"], "left_semi")
    return matched.groupBy("job", "name").agg(
        F.min(F.struct("fetched_at", "pos", "link")).alias("f")).select(
        "job", "name", F.col("f.link").alias("link"))


def resolve_downloads(status_polls: DataFrame, download_responses: DataFrame,
                      terminal: str = "S") -> DataFrame:
    """Each finished job with the absolute URL of the first archive listed under its name."""
    done = completed_jobs(status_polls, terminal).select("job", "name")
    links = first_matching_links(done, download_responses)
    return done.join(links, ["job", "name"], "left").select(
        "job", "name", C.absolute_link("link").alias("url"))


def track_extract_jobs(extract_receipts: DataFrame, status_polls: DataFrame,
                       download_responses: DataFrame, terminal: str = "S") -> DataFrame:
    """Accepted submissions with job id, first terminal poll and archive URL."""
    accepted = (receipt_job_ids(extract_receipts).where("accepted")
                .select("job", "name", "submitted_at"))
    done = completed_jobs(status_polls, terminal).select("job", "finished_at")
    links = first_matching_links(accepted, download_responses)
    j = accepted.join(done, "job", "left").join(links, ["job", "name"], "left")
    return j.select("job", "name", "submitted_at", "finished_at",
                    F.when(F.col("finished_at").isNotNull(), C.absolute_link("link"))
                    .alias("url"))


def job_timeline(status_polls: DataFrame, terminal: str = "S") -> DataFrame:
    """Per job: poll span, polls received and readable, first terminal time, last state."""
    polls = R.with_status(status_polls)
    readable = F.col("s.readable")
    last = F.struct((-C.epoch_micros("polled_at")).alias("p"),
                    (-C.epoch_micros("arrived_at")).alias("a"),
                    F.col("s.state").alias("state"))
    return polls.groupBy("job").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(readable).alias("n_readable"),
        F.min("polled_at").alias("first_poll"), F.max("polled_at").alias("last_poll"),
        F.min(F.when(readable & (F.col("s.state") == terminal), F.col("polled_at")))
        .alias("finished_at"),
        F.min(F.when(readable, last)).alias("l")).select(
        "job", "n_rows", "n_readable", "first_poll", "last_poll", "finished_at",
        F.col("l.state").alias("last_state"))


def job_state_changes(status_polls: DataFrame) -> DataFrame:
    """Per job, each change of (state, message) in poll order, numbered from 0.

    Polls are ordered by (polled_at, arrived_at, state, message) within (job, day) chunks. A
    small per-chunk summary supplies the last poll of the previous chunk, so that the first
    poll of a chunk is compared across the boundary, and the running count of changes that
    numbers them.
    """
    polls = (R.with_status(status_polls).where("s.readable")
             .select("job", "polled_at", "arrived_at", F.col("s.state").alias("state"),
                     F.col("s.message").alias("message"))
             .withColumn("chunk", F.to_date("polled_at")))
    order = ["polled_at", "arrived_at", "state", "message"]
    w = Window.partitionBy("job", "chunk").orderBy(*order)
    prev_in = F.lag(F.struct("state", "message")).over(w)
    rn = F.row_number().over(w)
    polls = polls.withColumn("prev", prev_in).withColumn("rn", rn)

    summary = polls.groupBy("job", "chunk").agg(
        F.max(F.struct(*order)).alias("last"))
    ws = Window.partitionBy("job").orderBy("chunk")
    summary = summary.withColumn(
        "before", F.lag(F.struct(F.col("last.state").alias("state"),
                                 F.col("last.message").alias("message"))).over(ws))

    j = polls.join(summary.select("job", "chunk", "before"), ["job", "chunk"])
    prev = F.when(F.col("rn") == 1, F.col("before")).otherwise(F.col("prev"))
    cur = F.struct("state", "message")
    changes = j.where(prev.isNull() | ~cur.eqNullSafe(prev))

    counts = changes.groupBy("job", "chunk").agg(F.count(F.lit(1)).alias("n"))
    wc = Window.partitionBy("job").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(wc), F.lit(0)))
    w2 = Window.partitionBy("job", "chunk").orderBy(*order)
    numbered = changes.withColumn("k", F.row_number().over(w2)).join(
        offsets.select("job", "chunk", "offset"), ["job", "chunk"])
    return numbered.select("job", (F.col("offset") + F.col("k") - 1).cast("int").alias("seq"),
                           "state", "message", F.col("polled_at").alias("started_at"))


def _not_finished(polls: DataFrame, terminal: str) -> DataFrame:
    return polls.groupBy("job").agg(
        F.bool_or(F.coalesce(F.col("s.readable") & (F.col("s.state") == terminal), F.lit(False)))
        .alias("done"),
        F.max("polled_at").alias("last_poll"),
        F.max(F.when(F.col("s.readable"),
                     F.struct("polled_at", "arrived_at", F.col("s.state").alias("state"),
                              F.col("s.message").alias("message")))).alias("l")
    ).where(~F.col("done"))


def _latest_poll_micros(status_polls: DataFrame) -> int | None:
    """The latest ``polled_at`` of the table as epoch microseconds (one scalar)."""
    return status_polls.agg(F.max(C.epoch_micros("polled_at"))).first()[0]


def stalled_jobs(status_polls: DataFrame, terminal: str = "S", idle_hours: int = 1) -> DataFrame:
    """Jobs that never reported ``terminal`` and have not been polled for over an hour
    before the latest poll of the table."""
    polls = R.with_status(status_polls)
    end = _latest_poll_micros(status_polls)
    cutoff = F.lit((end if end is not None else 0) - idle_hours * 3_600_000_000)
    return (_not_finished(polls, terminal)
            .where(F.lit(end is not None) & (C.epoch_micros("last_poll") < cutoff))
            .select("job", "last_poll", F.col("l.state").alias("last_state"),
                    F.col("l.message").alias("last_message")))


def poll_request_urls(status_polls: DataFrame, terminal: str = "S") -> DataFrame:
    """The next status request of every job that has not reported ``terminal``, stamped one
    second after the latest poll of the table."""
    polls = R.with_status(status_polls)
    end = _latest_poll_micros(status_polls)
    millis = F.lit(((end or 0) + 1_000_000) // 1000).cast("bigint")
    return _not_finished(polls, terminal).select(
        "job", C.poll_request_url("job", millis).alias("url"))


def distinct_downloads(download_responses: DataFrame) -> DataFrame:
    """Every archive offered in any listing once, with first date, size and absolute URL."""
    rows = R.download_rows(R.with_downloads(download_responses)).withColumn(
        "url", C.absolute_link("link"))
    return rows.groupBy("name", "url").agg(
        F.min("date").alias("first_date"),
        F.min(F.struct("fetched_at", "pos", "size")).alias("f"),
        F.count(F.lit(1)).alias("n_listed")).select(
        "name", "url", "first_date", F.col("f.size").alias("size"), "n_listed")


def job_status_history(status_polls: DataFrame) -> DataFrame:
    """Every readable poll of every job once, however often it was delivered: the first to arrive."""
    polls = R.with_status(status_polls).where("s.readable")
    first = polls.groupBy("job", "polled_at").agg(F.min(F.struct(
        "arrived_at", "body", "s.name", "s.state", "s.message")).alias("f"))
    return first.select("job", "polled_at", "f.name", "f.state", "f.message", "f.arrived_at")


def job_state_at_listing(download_responses: DataFrame, status_polls: DataFrame) -> DataFrame:
    """What each job had last reported when its download listing was fetched."""
    listings = download_responses.select(F.col("key").alias("job"), "fetched_at")
    polls = job_status_history(status_polls).select("job", "polled_at", "state", "message")
    return last_before(listings, polls, "job", "fetched_at", "polled_at").select(
        "job", "fetched_at", "event.polled_at", "event.state", "event.message")


def concurrent_jobs(status_polls: DataFrame, terminal: str = "S") -> DataFrame:
    """The pairs of jobs that ran at the same time. A job runs from its first poll until it finished,
    or else until its last poll."""
    runs = job_timeline(status_polls, terminal).select(
        "job", "first_poll", F.coalesce("finished_at", "last_poll").alias("ended_at"))
    return overlapping_pairs(runs, "job", "first_poll", "ended_at").select(
        F.col("first").alias("job_a"), F.col("second").alias("job_b"), "overlap_start", "overlap_end")


#: How far a request file can come, in order.
STAGES = ("new", "rejected", "accepted", "finished", "offered", "unpacked")


def tagset_progress(tagset_files: DataFrame, extract_receipts: DataFrame, status_polls: DataFrame,
                    download_responses: DataFrame, extract_lines: DataFrame,
                    terminal: str = "S") -> DataFrame:
    """Each request file's submissions and the furthest of ``STAGES`` that one of them reached."""
    sent = extract_receipts.groupBy("name").agg(F.count(F.lit(1)).alias("n_submissions"),
                                                F.max("submitted_at").alias("last_submitted"))
    jobs = (receipt_job_ids(extract_receipts).where("accepted").select("name", "job").distinct())
    offered = R.download_rows(R.with_downloads(download_responses)).select(
        "name", F.col("key").alias("job"))
    unpacked = extract_lines.select("file").distinct().select(C.download_job("file").alias("job"))
    reached = [sent, jobs, jobs.join(completed_jobs(status_polls, terminal), "job", "left_semi"),
               jobs.join(offered, ["name", "job"], "left_semi"), jobs.join(unpacked, "job", "left_semi")]
    marks = reached[0].select("name", F.lit(1).alias("stage"))
    for stage, found in enumerate(reached[1:], 2):
        marks = marks.union(found.select("name", F.lit(stage)))
    furthest = marks.groupBy("name").agg(F.max("stage").alias("stage"))
    files = tagset_files.select("path", C.strip_extension("path").alias("name"))
    return files.join(sent, "name", "left").join(furthest, "name", "left").select(
        "path", "name", F.coalesce("n_submissions", F.lit(0).cast("bigint")).alias("n_submissions"),
        "last_submitted",
        F.get(F.array(*map(F.lit, STAGES)), F.coalesce("stage", F.lit(0))).alias("stage"))


def link_job(url_col: str = "url") -> F.Column:
    """The path segment right after the last ``downloads`` segment of a URL, else null."""
    segs = F.split(F.col(url_col), "/")
    p = F.array_position(F.reverse(segs), F.lit("downloads"))
    n = F.size(segs)
    return F.when((p >= 2), F.element_at(segs, (n - p + 2).cast("int")))


def misattributed_downloads(status_polls: DataFrame, download_responses: DataFrame,
                            terminal: str = "S") -> DataFrame:
    """Finished jobs whose first matching link points into another job's archive folder."""
    resolved = resolve_downloads(status_polls, download_responses, terminal).where(
        F.col("url").isNotNull()).withColumn("link_job", link_job())
    return resolved.where(F.col("link_job").isNull() | (F.col("link_job") != F.col("job")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the stored tables as views), used by the tests.

# Status polls with the readable flag and the status fields.
_POLLS = """
WITH p AS (
  SELECT job, polled_at, arrived_at, body,
         coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN json_type(json_extract(body, '$.status_response')) = 'OBJECT' END,
                  false) AS readable
  FROM status_polls),
r AS (SELECT *, CASE WHEN readable THEN json_extract_string(body, '$.status_response.state') END
                  AS state,
             CASE WHEN readable THEN json_extract_string(body, '$.status_response.message') END
                  AS message,
             CASE WHEN readable THEN json_extract_string(body, '$.status_response.name') END
                  AS name
      FROM p)
"""

RECEIPT_JOB_IDS_SQL = """
SELECT name, submitted_at, CASE WHEN starts_with(body, 'job:') THEN substr(body, 5) END AS job,
       coalesce(starts_with(body, 'job:'), false) AS accepted
FROM extract_receipts
"""

COMPLETED_JOBS_SQL = _POLLS + """
SELECT job, arg_min(name, (polled_at, name)) AS name, min(polled_at) AS finished_at
FROM r WHERE readable AND state = 'S' GROUP BY job
"""

JOB_TIMELINE_SQL = _POLLS + """
SELECT job, count(*) AS n_rows, count(*) FILTER (WHERE readable) AS n_readable,
       min(polled_at) AS first_poll, max(polled_at) AS last_poll,
       min(polled_at) FILTER (WHERE readable AND state = 'S') AS finished_at,
       (SELECT r2.state FROM r r2 WHERE r2.job = r.job AND r2.readable
        ORDER BY r2.polled_at DESC, r2.arrived_at DESC, r2.state ASC NULLS FIRST LIMIT 1)
         AS last_state
FROM r GROUP BY job
"""

JOB_STATE_CHANGES_SQL = _POLLS + """
, o AS (SELECT job, polled_at, state, message,
               lag(state) OVER w AS ps, lag(message) OVER w AS pm,
               row_number() OVER w AS rn
        FROM r WHERE readable
        WINDOW w AS (PARTITION BY job ORDER BY polled_at, arrived_at, state NULLS FIRST,
                     message NULLS FIRST)),
c AS (SELECT * FROM o WHERE rn = 1 OR ps IS DISTINCT FROM state OR pm IS DISTINCT FROM message)
SELECT job, CAST(row_number() OVER (PARTITION BY job ORDER BY rn) - 1 AS INTEGER) AS seq,
       state, message, polled_at AS started_at
FROM c
"""

STALLED_JOBS_SQL = _POLLS + """
, j AS (SELECT job, max(polled_at) AS last_poll,
               bool_or(readable AND state = 'S') AS done FROM r GROUP BY job)
SELECT j.job, j.last_poll,
       (SELECT r2.state FROM r r2 WHERE r2.job = j.job AND r2.readable
        ORDER BY r2.polled_at DESC, r2.arrived_at DESC LIMIT 1) AS last_state,
       (SELECT r2.message FROM r r2 WHERE r2.job = j.job AND r2.readable
        ORDER BY r2.polled_at DESC, r2.arrived_at DESC LIMIT 1) AS last_message
FROM j
WHERE NOT coalesce(j.done, false)
  AND j.last_poll < (SELECT max(polled_at) FROM status_polls) - INTERVAL 1 HOUR
"""

POLL_REQUEST_URLS_SQL = _POLLS + """
, j AS (SELECT job, bool_or(readable AND state = 'S') AS done FROM r GROUP BY job)
SELECT job, 'https://svc.example/inv/servlet1?job=' || job || '&event=progress&cmd=extract&_='
            || CAST(epoch_us((SELECT max(polled_at) FROM status_polls) + INTERVAL 1 SECOND)
                    // 1000 AS VARCHAR) AS url
FROM j WHERE NOT coalesce(done, false)
"""

PARSE_JOB_STATUS_SQL = _POLLS + """
SELECT job, polled_at, arrived_at, json_extract_string(body, '$.status_response.job') AS body_job,
       name, state, message
FROM r WHERE readable
"""

AUDIT_STATUS_POLLS_SQL = _POLLS + """
, a AS (SELECT *, CASE WHEN readable THEN json_extract(body, '$.status_response') END AS sr
        FROM r),
b AS (SELECT *, CASE WHEN body IS NULL THEN 'missing_body'
                     WHEN NOT readable THEN 'malformed'
                     WHEN json_extract(sr, '$.job') IS NULL OR json_extract(sr, '$.name') IS NULL
                       OR json_extract(sr, '$.state') IS NULL
                       OR json_extract(sr, '$.message') IS NULL THEN 'missing_field'
                     ELSE 'ok' END AS status,
             json_extract_string(sr, '$.job') AS body_job FROM a)
SELECT job, polled_at, arrived_at, status,
       coalesce(status = 'ok' AND body_job IS DISTINCT FROM job, false) AS other_job
FROM b
"""

JOB_STATUS_HISTORY_SQL = _POLLS + """
SELECT job, polled_at, name, state, message, arrived_at FROM r WHERE readable
QUALIFY row_number() OVER (PARTITION BY job, polled_at ORDER BY arrived_at, body) = 1
"""

JOB_STATE_AT_LISTING_SQL = _POLLS + """
, h AS (SELECT job, polled_at, state, message FROM r WHERE readable
        QUALIFY row_number() OVER (PARTITION BY job, polled_at ORDER BY arrived_at, body) = 1)
SELECT d.key AS job, d.fetched_at, h.polled_at, h.state, h.message
FROM download_responses d ASOF LEFT JOIN h ON h.job = d.key AND d.fetched_at >= h.polled_at
"""

CONCURRENT_JOBS_SQL = _POLLS + """
, t AS (SELECT job, min(polled_at) AS a, coalesce(min(polled_at) FILTER (WHERE readable AND state = 'S'),
                                                  max(polled_at)) AS z FROM r GROUP BY job)
SELECT x.job AS job_a, y.job AS job_b, greatest(x.a, y.a) AS overlap_start, least(x.z, y.z) AS overlap_end
FROM t x JOIN t y ON x.job < y.job AND x.a <= y.z AND y.a <= x.z
"""
