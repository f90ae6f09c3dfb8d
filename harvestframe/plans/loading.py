"""Loading jobs that append to stored tables kept in the session's checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestframe import tables as T
from harvestframe.operators import loading as L
from harvestframe.operators import crawl as W
from harvestframe.operators import tagsets as G
from harvestframe.session import scratch_path
from harvestframe.sources import responses as R
from harvestframe.sources.store import CommitStore, VersionedTable
from harvestframe.sources.tagset_files import write_bodies


def variable_store(spark: SparkSession, base: str, root: str | None = None) -> CommitStore:
    """The catalogue as the stored ``varnames`` table plus runs committed under ``root``."""
    root = root or scratch_path(spark, "varnames-store")
    return CommitStore(spark, root, T.SCHEMAS[T.VARNAMES],
                       base=[T.table_path(base, T.VARNAMES)])


def sync_varnames(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Append pending leaves' variables to the catalogue store; returns the appended rows."""
    store = variable_store(spark, base, root)
    quarantine = CommitStore(spark, store.root + "-quarantine", L.QUARANTINE_SCHEMA)
    return L.sync_varnames(T.read_table(spark, base, T.CATEGORIES), store,
                           T.read_table(spark, base, T.LISTING_RESPONSES), quarantine)


def _stored_listings(listings: DataFrame, statuses: tuple[str, ...], dest: str, run: str) -> DataFrame:
    """Parse listings once; store the latest usable one of each key, and the unusable ones."""
    spark = listings.sparkSession
    everything, usable = f"{dest}/listings-{run}", f"{dest}/latest_listings-{run}"
    parsed = R.with_listing_status(listings)
    parsed.write.parquet(everything)
    listed = spark.read.schema(parsed.schema).parquet(everything)
    L.unusable_listings(listed, statuses).write.parquet(f"{dest}/unusable_listings-{run}")
    latest = L.latest_listings(listed, statuses)
    latest.write.parquet(usable)
    return spark.read.schema(latest.schema).parquet(usable)


def refresh_varnames(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Bring the catalogue up to date with current listings; returns the change log.

    ``dest`` gets the new catalogue, the change log and the unusable listings.
    """
    dest, run = dest or scratch_path(spark, "refresh"), uuid.uuid4().hex[:8]
    varnames = T.read_table(spark, base, T.VARNAMES)
    latest = _stored_listings(T.read_table(spark, base, T.LISTING_RESPONSES), ("ok",), dest, run)
    changes = L.compare_listings(varnames, latest)
    changes.write.parquet(f"{dest}/changes-{run}")
    VersionedTable(spark, f"{dest}/varnames", T.SCHEMAS[T.VARNAMES]).replace(
        L.refreshed_varnames(varnames, latest))
    return spark.read.schema(changes.schema).parquet(f"{dest}/changes-{run}")


def rebuild_catalogue(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Build the whole catalogue from fetched pages and listings alone; returns its variables.

    ``dest`` gets the categories, the variables, the request files, and the unusable pages and
    listings. A cycle in the tree fails the job before any variable is loaded.
    """
    dest, run = dest or scratch_path(spark, "catalogue"), uuid.uuid4().hex[:8]
    pages = T.read_table(spark, base, T.TREE_RESPONSES)
    W.unusable_pages(pages).write.parquet(f"{dest}/unusable_pages-{run}")
    categories = VersionedTable(spark, f"{dest}/categories", T.SCHEMAS[T.CATEGORIES])
    W.store_categories(W.crawl_category_tree(pages), categories)
    leaves = categories.read().where(~F.col("has_children")).select(F.col("id").alias("key"))
    listings = T.read_table(spark, base, T.LISTING_RESPONSES).join(leaves, "key", "left_semi")
    # A listing without rows is an answer too: the leaf has no variables now.
    latest = _stored_listings(listings, ("ok", "empty"), dest, run)
    varnames = VersionedTable(spark, f"{dest}/varnames", T.SCHEMAS[T.VARNAMES])
    varnames.replace(L.listing_variable_rows(latest))
    bodies = G.tagset_bodies(G.assign_batches(G.ordered_tags(varnames.read())))
    write_bodies(bodies, f"{dest}/request_files").write.parquet(f"{dest}/request_manifest-{run}")
    return varnames.read()
