"""Jobs over extract submissions, status polls and download listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestframe import tables as T
from harvestframe.operators import jobs as J
from harvestframe.sources import responses as R


def _polls(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.STATUS_POLLS)


def _downloads(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.DOWNLOAD_RESPONSES)


def receipt_job_ids(spark: SparkSession, base: str) -> DataFrame:
    return J.receipt_job_ids(T.read_table(spark, base, T.EXTRACT_RECEIPTS))


def completed_jobs(spark: SparkSession, base: str, terminal: str = "S") -> DataFrame:
    return J.completed_jobs(_polls(spark, base), terminal)


def resolve_downloads(spark: SparkSession, base: str) -> DataFrame:
    return J.resolve_downloads(_polls(spark, base), _downloads(spark, base))


def track_extract_jobs(spark: SparkSession, base: str) -> DataFrame:
    return J.track_extract_jobs(T.read_table(spark, base, T.EXTRACT_RECEIPTS),
                                _polls(spark, base), _downloads(spark, base))


def job_timeline(spark: SparkSession, base: str) -> DataFrame:
    return J.job_timeline(_polls(spark, base))


def job_state_changes(spark: SparkSession, base: str) -> DataFrame:
    return J.job_state_changes(_polls(spark, base))


def stalled_jobs(spark: SparkSession, base: str) -> DataFrame:
    return J.stalled_jobs(_polls(spark, base))


def poll_request_urls(spark: SparkSession, base: str) -> DataFrame:
    return J.poll_request_urls(_polls(spark, base))


def distinct_downloads(spark: SparkSession, base: str) -> DataFrame:
    return J.distinct_downloads(_downloads(spark, base))


def misattributed_downloads(spark: SparkSession, base: str) -> DataFrame:
    return J.misattributed_downloads(_polls(spark, base), _downloads(spark, base))


def parse_downloads(spark: SparkSession, base: str) -> DataFrame:
    return R.parse_downloads(_downloads(spark, base))


def audit_download_responses(spark: SparkSession, base: str) -> DataFrame:
    return R.audit_download_responses(_downloads(spark, base),
                                      T.read_table(spark, base, T.EXTRACT_RECEIPTS))


def parse_job_status(spark: SparkSession, base: str) -> DataFrame:
    return R.parse_job_status(_polls(spark, base))


def audit_status_polls(spark: SparkSession, base: str) -> DataFrame:
    return R.audit_status_polls(_polls(spark, base))


def job_status_history(spark: SparkSession, base: str) -> DataFrame:
    return J.job_status_history(_polls(spark, base))


def tagset_progress(spark: SparkSession, base: str) -> DataFrame:
    return J.tagset_progress(
        T.read_table(spark, base, T.TAGSET_FILES), T.read_table(spark, base, T.EXTRACT_RECEIPTS),
        _polls(spark, base), _downloads(spark, base), T.read_table(spark, base, T.EXTRACT_LINES))


def job_state_at_listing(spark: SparkSession, base: str) -> DataFrame:
    return J.job_state_at_listing(_downloads(spark, base), _polls(spark, base))


def concurrent_jobs(spark: SparkSession, base: str) -> DataFrame:
    return J.concurrent_jobs(_polls(spark, base))
