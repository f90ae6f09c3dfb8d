"""Incremental loading of the variable catalogue from listing responses (batch form).

A leaf is pending while the catalogue holds no row for it. Each run loads, for every pending
leaf with a usable listing, the rows of its latest usable response, and commits them as one
run of a ``CommitStore``: whole leaves only, and nothing visible unless the run finished. A
rerun recomputes the pending set from what is committed, so it neither repeats nor skips a
leaf. Unusable listings of pending leaves go to a quarantine store with their reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestframe import tables as T
from harvestframe.functions import columns as C
from harvestframe.operators import catalogue as K
from harvestframe.sources import responses as R
from harvestframe.sources.store import CommitStore, new_run_id

VARNAMES_SCHEMA = T.SCHEMAS[T.VARNAMES]
QUARANTINE_SCHEMA = "key string, fetched_at timestamp_ntz, status string, error string"


def listing_variable_rows(parsed: DataFrame) -> DataFrame:
    """Catalogue rows (rnum, qname, category, title, year) of parsed listings ``key, x``."""
    return (parsed.select(F.col("key").alias("category"), F.explode("x.rows").alias("r"))
            .select(F.col("r.rnum").alias("rnum"), F.col("r.qname").alias("qname"),
                    "category", F.col("r.title").alias("title"),
                    F.col("r.year").alias("year")))


def latest_listings(listed: DataFrame, statuses: tuple[str, ...] = ("ok",)) -> DataFrame:
    """Per key, the parsed listing ``x`` of its latest response with one of ``statuses`` (ties: the
    smallest body)."""
    return (listed.where(F.col("status").isin(*statuses)).groupBy("key")
            .agg(F.min(F.struct((-C.epoch_micros("fetched_at")).alias("k"),
                                F.col("body"), F.col("x"))).alias("b"))
            .select("key", F.col("b.x").alias("x")))


def unusable_listings(listed: DataFrame, statuses: tuple[str, ...] = ("ok",)) -> DataFrame:
    """Quarantine: every listing response without one of ``statuses``, with the reason."""
    return listed.where(~F.col("status").isin(*statuses)).select("key", "fetched_at", "status", "error")


def compare_listings(varnames: DataFrame, latest: DataFrame) -> DataFrame:
    """Change log of the listed categories' variables, one row per (category, rnum).

    ``change`` is added, removed, changed or same; the other values are the listing's. A variable
    is unchanged only if every stored row of it equals the listing's first one.
    """
    values = F.struct("r.qname", "r.title", "r.year")
    new = (latest.select(F.col("key").alias("category"), F.posexplode("x.rows").alias("pos", "r"))
           .groupBy("category", F.col("r.rnum").alias("rnum"))
           .agg(F.min(F.struct("pos", values.alias("v"))).alias("first"))
           .select("category", "rnum", F.col("first.v").alias("v")))
    own = F.struct("qname", "title", "year")
    old = (varnames.join(latest.select(F.col("key").alias("category")), "category", "left_semi")
           .groupBy("category", "rnum").agg(F.min(own).alias("lo"), F.max(own).alias("hi")))
    same = F.col("lo").eqNullSafe(F.col("v")) & F.col("hi").eqNullSafe(F.col("v"))
    change = (F.when(F.col("lo").isNull(), "added").when(F.col("v").isNull(), "removed")
              .when(same, "same").otherwise("changed"))
    return new.join(old, ["category", "rnum"], "full").select(
        "category", "rnum", change.alias("change"), "v.qname", "v.title", "v.year")


def refreshed_varnames(varnames: DataFrame, latest: DataFrame) -> DataFrame:
    """The catalogue in which the listed categories hold exactly their listing's rows."""
    others = varnames.join(latest.select(F.col("key").alias("category")), "category", "left_anti")
    return others.select("rnum", "qname", "category", "title", "year").union(listing_variable_rows(latest))


def sync_varnames(categories: DataFrame, store: CommitStore, listing_responses: DataFrame,
                  quarantine: CommitStore | None = None, run_id: str | None = None) -> DataFrame:
    """Append the rows of pending leaves' latest usable listings; return the appended rows."""
    run_id = run_id or new_run_id()
    pending = K.pending_categories(categories, store.read()).withColumnRenamed("id", "key")
    listed = R.with_listing_status(listing_responses.join(pending, "key", "left_semi"))
    listed = listed.persist(StorageLevel.MEMORY_AND_DISK)
    rows = listing_variable_rows(latest_listings(listed))
    if quarantine is not None:
        quarantine.commit(unusable_listings(listed), run_id)
    store.commit(rows, run_id)
    listed.unpersist()
    return store.read_run(run_id).select("rnum", "qname", "category", "title", "year")
