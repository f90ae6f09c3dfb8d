"""Names and schemas of the stored tables, and how to read them from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TREE_RESPONSES = "tree_responses"
LISTING_RESPONSES = "listing_responses"
CATEGORIES = "categories"
VARNAMES = "varnames"
TAGSET_FILES = "tagset_files"
EXTRACT_RECEIPTS = "extract_receipts"
STATUS_POLLS = "status_polls"
DOWNLOAD_RESPONSES = "download_responses"
EXTRACT_LINES = "extract_lines"

SCHEMAS = {
    TREE_RESPONSES: "key string, body string, error string, fetched_at timestamp_ntz",
    LISTING_RESPONSES: "key string, body string, error string, fetched_at timestamp_ntz",
    CATEGORIES: "id string, parent string, label string, has_children boolean, "
                "declared_count bigint",
    VARNAMES: "rnum string, qname string, category string, title string, year string",
    TAGSET_FILES: "path string, body string, written_at timestamp_ntz",
    EXTRACT_RECEIPTS: "name string, submitted_at timestamp_ntz, body string",
    STATUS_POLLS: "job string, polled_at timestamp_ntz, arrived_at timestamp_ntz, body string",
    DOWNLOAD_RESPONSES: "key string, body string, error string, fetched_at timestamp_ntz",
    EXTRACT_LINES: "file string, line_no bigint, line string",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Read one stored table (a Parquet file or folder) below ``base``.

    ``partitions`` deals the rows out anew, for a table whose few row groups hold many heavy rows.
    """
    df = spark.read.parquet(table_path(base, name))
    return df.repartition(partitions) if partitions else df
