"""Crawls of fetched tree pages: building, resuming and merging the category table.

The tree is rebuilt from responses rather than from the service: the latest usable page of
each key is the adjacency list of that key's children, and the same frontier walk used for
the stored table descends from the root through elements flagged as having children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestframe.functions import columns as C
from harvestframe.operators.tree import starts_of, walk
from harvestframe.sources import responses as R
from harvestframe.sources.store import VersionedTable

CATEGORY_COLUMNS = ["id", "parent", "label", "has_children", "declared_count"]


def crawl_rows(tree_responses: DataFrame) -> DataFrame:
    """Child rows of the latest usable page of every key (``has_children`` missing = false)."""
    latest = R.latest_usable_pages(tree_responses)
    return R.tree_elements(latest).select(
        "id", "parent", "label", F.coalesce("has_children", F.lit(False)).alias("has_children"),
        "declared_count")


def crawl_category_tree(tree_responses: DataFrame, root: str = "0") -> DataFrame:
    """Every node reachable from ``root`` through the latest usable pages, with its depth."""
    rows = crawl_rows(tree_responses)
    reached = walk(rows, starts_of(tree_responses.sparkSession, [root]))
    return reached.select(*CATEGORY_COLUMNS, F.col("depth").cast("int").alias("depth"))


def unusable_pages(tree_responses: DataFrame) -> DataFrame:
    """Quarantine: every tree response that is not a usable page, with the reason."""
    audit = R.audit_tree_responses(tree_responses)
    return audit.where(~F.col("status").isin("ok", "empty"))


def crawl_frontier(tree_responses: DataFrame, root: str = "0") -> DataFrame:
    """Reached nodes flagged as having children whose page has no usable response yet."""
    spark = tree_responses.sparkSession
    latest = R.latest_usable_pages(tree_responses).select(F.col("key").alias("id"))
    errors = (tree_responses.where(F.col("error").isNotNull()).groupBy(F.col("key").alias("id"))
              .agg(F.min(F.struct((-C.epoch_micros("fetched_at")).alias("k"), "error"))
                   .alias("e"))
              .select("id", F.col("e.error").alias("last_error")))
    if latest.where(F.col("id") == root).isEmpty():
        start = spark.createDataFrame([(root,)], "id string")
        return start.join(errors, "id", "left").select(
            "id", F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"),
            "last_error")
    reached = crawl_category_tree(tree_responses, root)
    todo = (reached.where("has_children").join(latest, "id", "left_anti")
            .groupBy("id", "parent").agg(F.min("depth").alias("depth")))
    return todo.join(errors, "id", "left").select("id", "parent", "depth", "last_error")


def merge_category_crawl(categories: DataFrame, tree_responses: DataFrame,
                         root: str = "0") -> DataFrame:
    """Change log of a fresh crawl against the stored table, one row per (id, parent).

    ``change`` is added, removed, changed or same; the values are the crawl's, or a stored
    row's for removed pairs. The rows other than 'removed' are the new table.
    """
    crawl = crawl_category_tree(tree_responses, root).select(*CATEGORY_COLUMNS).distinct()
    vals = F.struct("label", "has_children", "declared_count")
    new = crawl.groupBy("id", "parent").agg(F.min(vals).alias("c"))
    old = (categories.select(*CATEGORY_COLUMNS).distinct().groupBy("id", "parent")
           .agg(F.collect_set(vals).alias("s"), F.min(vals).alias("o")))
    j = new.join(old, ["id", "parent"], "full")
    differs = F.exists("s", lambda x: ~x.eqNullSafe(F.col("c")))
    change = (F.when(F.col("s").isNull(), F.lit("added"))
              .when(F.col("c").isNull(), F.lit("removed"))
              .when(differs, F.lit("changed")).otherwise(F.lit("same")))
    v = F.coalesce("c", "o")
    return j.select("id", "parent", change.alias("change"), v["label"].alias("label"),
                    v["has_children"].alias("has_children"),
                    v["declared_count"].alias("declared_count"))


def merged_categories(change_log: DataFrame) -> DataFrame:
    """The new category table from a change log: every pair not removed."""
    return change_log.where(F.col("change") != "removed").select(*CATEGORY_COLUMNS)


def store_categories(categories: DataFrame, table: VersionedTable) -> None:
    """Make a crawled or merged category table the table's new version."""
    table.replace(categories.select(*CATEGORY_COLUMNS))
