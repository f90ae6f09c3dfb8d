"""Jobs over the category tree: stored walks and checks, and crawls of fetched tree pages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from harvestframe import tables as T
from harvestframe.operators import crawl as W
from harvestframe.operators import tagsets as G
from harvestframe.operators import tree as E
from harvestframe.session import scratch_path
from harvestframe.sources import responses as R
from harvestframe.sources.store import VersionedTable


def _cats(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.CATEGORIES)


def _vars(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.VARNAMES)


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.TREE_RESPONSES)


def walk_tree(spark: SparkSession, base: str, root: str = "0") -> DataFrame:
    return E.walk_tree(_cats(spark, base), root)


def category_paths(spark: SparkSession, base: str, root: str = "0") -> DataFrame:
    return E.category_paths(_cats(spark, base), root)


def tree_level_counts(spark: SparkSession, base: str, root: str = "0") -> DataFrame:
    return E.tree_level_counts(_cats(spark, base), root)


def subtree_variables(spark: SparkSession, base: str, node: str = "70002") -> DataFrame:
    return E.subtree_variables(_cats(spark, base), _vars(spark, base), node)


def subtree_tagsets(spark: SparkSession, base: str, node: str = "70002") -> DataFrame:
    chosen = E.subtree_variables(_cats(spark, base), _vars(spark, base), node)
    return G.assign_batches(G.ordered_tags(chosen))


def orphan_categories(spark: SparkSession, base: str) -> DataFrame:
    return E.orphan_categories(_cats(spark, base))


def leaf_flag_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return E.leaf_flag_conflicts(_cats(spark, base))


def rollup_counts(spark: SparkSession, base: str) -> DataFrame:
    return E.rollup_counts(_cats(spark, base), _vars(spark, base))


def category_cycles(spark: SparkSession, base: str) -> DataFrame:
    return E.category_cycles(_cats(spark, base))


def catalogue_coverage(spark: SparkSession, base: str) -> DataFrame:
    return E.catalogue_coverage(_cats(spark, base), _vars(spark, base))


def audit_tree_responses(spark: SparkSession, base: str) -> DataFrame:
    return R.audit_tree_responses(_pages(spark, base))


def parse_categories(spark: SparkSession, base: str) -> DataFrame:
    return R.parse_categories(_pages(spark, base))


def crawl_category_tree(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Crawl the fetched pages, and store the categories and the unusable pages below ``dest``."""
    dest = dest or scratch_path(spark, "crawl")
    pages = _pages(spark, base)
    W.unusable_pages(pages).write.parquet(f"{dest}/unusable_pages-{uuid.uuid4().hex[:8]}")
    crawled = W.crawl_category_tree(pages)
    W.store_categories(crawled, VersionedTable(spark, f"{dest}/categories",
                                               T.SCHEMAS[T.CATEGORIES]))
    return crawled


def crawl_frontier(spark: SparkSession, base: str) -> DataFrame:
    return W.crawl_frontier(_pages(spark, base))


def merge_category_crawl(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Merge a crawl into the stored categories; ``dest`` gets the new table and the change log."""
    dest = dest or scratch_path(spark, "merge")
    log_path = f"{dest}/changes-{uuid.uuid4().hex[:8]}"
    W.merge_category_crawl(_cats(spark, base), _pages(spark, base)).write.parquet(log_path)
    log = spark.read.parquet(log_path)
    W.store_categories(W.merged_categories(log), VersionedTable(
        spark, f"{dest}/categories", T.SCHEMAS[T.CATEGORIES]))
    return log


def topic_tagsets(spark: SparkSession, base: str, size: int = 5000) -> DataFrame:
    """Request files of ``size`` tags cut separately for every top-level topic."""
    rows = E.topic_variables(_cats(spark, base), _vars(spark, base))
    return G.grouped_batches(rows, "topic", size)


def variables_by_topic_year(spark: SparkSession, base: str) -> DataFrame:
    return E.variables_by_topic_year(_cats(spark, base), _vars(spark, base))
