"""Structured Streaming loaders: tree pages and variable listings as they land.

For each requested key, the first usable response to arrive is committed (ties in
``fetched_at``: the smaller body) and later ones add nothing. The choice is made by
``applyInPandasWithState`` keyed by the request key, so it holds across micro-batches and
restarts; parsing before and after the choice runs in the JVM (tree pages) or in the
Arrow-batched XML parser (listings).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from harvestframe.functions import documents as D
from harvestframe.functions.shipping import ship_by_value
from harvestframe.operators import catalogue as K
from harvestframe.operators.loading import listing_variable_rows
from harvestframe.sources import responses as R
from harvestframe.sources.store import CommitStore

ship_by_value(__name__)

CHOSEN_SCHEMA = "key string, fetched_at timestamp_ntz, body string"


def _first_response(key: tuple, pdfs: Iterator[pd.DataFrame],
                    state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        return
    first = None
    for pdf in pdfs:  # keeps one response, however many a key has
        own = pdf if first is None else pd.concat([first, pdf])
        first = own.sort_values(["fetched_at", "body"], kind="stable").iloc[:1]
    if first is not None:
        state.update((True,))
        yield first[["key", "fetched_at", "body"]]


def first_per_key(responses: DataFrame) -> DataFrame:
    """The first response of each key to arrive, over the whole stream."""
    return responses.select("key", "fetched_at", "body").groupBy("key").applyInPandasWithState(
        _first_response, CHOSEN_SCHEMA, "committed boolean", "append",
        GroupStateTimeout.NoTimeout)


def tree_page_rows(tree_responses: DataFrame) -> DataFrame:
    """Category rows of the first usable page of each key (no walk)."""
    usable = R.with_tree_page(tree_responses).where("usable").select("key", "fetched_at", "body")
    chosen = first_per_key(usable)
    page = D.tree_page("body")
    return (chosen.select("key", F.explode(page["nodes"]).alias("n"))
            .select(F.col("key").alias("parent"),
                    F.col("n.id").cast("bigint").cast("string").alias("id"),
                    F.col("n.label").alias("label"),
                    F.coalesce(F.col("n.hasChildren"), F.lit(False)).alias("has_children"),
                    F.col("n.count").alias("declared_count")))


def unusable_tree_pages(tree_responses: DataFrame) -> DataFrame:
    """Quarantine: tree responses that are not usable pages, with the reason."""
    df = R.with_tree_page(tree_responses)
    failed = F.col("error").isNotNull() | F.col("body").isNull()
    return (df.where(~F.col("usable"))
            .select("key", "fetched_at", R.tree_status(failed, F.col("page")).alias("status"),
                    "error"))


def variable_rows(listing_responses: DataFrame, pending: DataFrame) -> DataFrame:
    """Catalogue rows of the first usable listing of each pending leaf (``pending``: ``id``)."""
    mine = listing_responses.join(pending.select(F.col("id").alias("key")), "key", "left_semi")
    usable = R.with_listing_status(mine).where(F.col("status") == "ok").select(
        "key", "fetched_at", "body")
    chosen = first_per_key(usable)
    parsed = chosen.withColumn("x", D.xml_rows("body", D.LISTING_FIELDS))
    return listing_variable_rows(parsed)


def unusable_listings(listing_responses: DataFrame, pending: DataFrame) -> DataFrame:
    """Quarantine: listings of pending leaves that are not usable, with the reason."""
    mine = listing_responses.join(pending.select(F.col("id").alias("key")), "key", "left_semi")
    return (R.with_listing_status(mine).where(F.col("status") != "ok")
            .select("key", "fetched_at", "status", "error"))


def start_varnames_load(listing_responses: DataFrame, categories: DataFrame, store: CommitStore,
                        checkpoint: str, prefix: str = "stream",
                        available_now: bool = True) -> StreamingQuery:
    """Load each pending leaf's first usable listing; batch ``n`` is run ``<prefix>-<n>``.

    What is pending is judged without this stream's own runs. A batch that is replayed after a
    crash therefore finds its leaves pending again and rewrites its run with the same rows; leaves
    of earlier batches are known to the stream's state and add nothing.
    """
    loaded = store.read(without=f"{prefix}-")
    rows = variable_rows(listing_responses, K.pending_categories(categories, loaded))

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.commit(batch, f"{prefix}-{batch_id:010d}")

    w = rows.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
