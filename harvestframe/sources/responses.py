"""Raw service responses: audits and parsers.

Every response table has a requested ``key``, a ``body`` or an ``error``, and ``fetched_at``.
Audits label every row; parsers turn usable rows into table rows, keeping the requested key as
the parent or category, as the service's own ids inside a page are not trusted for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestframe.functions import columns as C
from harvestframe.functions import documents as D

# ---------------------------------------------------------------------------------------------
# Tree pages (JSON)


def with_tree_page(responses: DataFrame) -> DataFrame:
    """Add ``page`` (see ``documents.tree_page``) and ``usable`` to tree responses."""
    page = F.when(F.col("error").isNull(), D.tree_page("body"))
    return (responses.withColumn("page", page)
            .withColumn("usable", F.coalesce(F.col("page.nodes").isNotNull(), F.lit(False))))


def tree_status(failed: Column, page: Column) -> Column:
    return (F.when(failed, F.lit("fetch_error"))
            .when(~page["is_json"], F.lit("malformed"))
            .when(page["nodes"].isNull(), F.lit("unexpected_shape"))
            .when(F.size(page["nodes"]) == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def audit_tree_responses(tree_responses: DataFrame) -> DataFrame:
    """Label every tree response ok, empty, fetch_error, malformed or unexpected_shape."""
    df = with_tree_page(tree_responses)
    failed = F.col("error").isNotNull() | F.col("body").isNull()
    status = tree_status(failed, F.col("page"))
    return df.select(
        "key", "fetched_at", status.alias("status"),
        F.when(status.isin("ok", "empty"), F.size("page.nodes")).cast("int").alias("n_nodes"),
        "error")


def tree_elements(pages: DataFrame) -> DataFrame:
    """One row per element of each usable page's ``nodes``, with the requested key as parent."""
    return (pages.where("usable")
            .select("key", "fetched_at", "body", F.posexplode("page.nodes").alias("pos", "n"))
            .select(F.col("key").alias("parent"), F.col("pos").cast("int").alias("pos"),
                    C.node_id("n.id").alias("id"), F.col("n.label").alias("label"),
                    F.col("n.hasChildren").alias("has_children"),
                    F.col("n.count").alias("declared_count"), "fetched_at", "body"))


def parse_categories(tree_responses: DataFrame) -> DataFrame:
    """Category rows from every usable tree page; a page fetched twice gives its rows twice."""
    return tree_elements(with_tree_page(tree_responses)).drop("body")


def latest_usable_pages(tree_responses: DataFrame) -> DataFrame:
    """Per key, the usable page with the latest ``fetched_at`` (ties: the smallest body).

    One aggregation: the minimum of ``(-fetched_at, body)`` picks the latest and then the
    smallest body, and map-side partial aggregation keeps a hot key from reaching one task.
    """
    pages = with_tree_page(tree_responses).where("usable")
    order = F.struct((-C.epoch_micros("fetched_at")).alias("k"), F.col("body"),
                     F.col("fetched_at"), F.col("page"))
    best = pages.groupBy("key").agg(F.min(order).alias("b"))
    return best.select("key", F.col("b.fetched_at").alias("fetched_at"),
                       F.col("b.body").alias("body"), F.col("b.page").alias("page"),
                       F.lit(True).alias("usable"))


# ---------------------------------------------------------------------------------------------
# Variable listings (XML)


def with_listing(responses: DataFrame) -> DataFrame:
    """Add the parsed listing ``x`` (shape and rows) to listing responses."""
    x = F.when(F.col("error").isNull() & F.col("body").isNotNull(),
               D.xml_rows("body", D.LISTING_FIELDS))
    return responses.withColumn("x", x)


def rows_complete(rows: Column) -> Column:
    """True when every row has RNUM (non-empty), QNAME, TITLE and YEAR."""
    return F.forall(rows, lambda r: r["has_rnum"] & r["has_qname"] & r["has_title"]
                    & r["has_year"] & r["rnum"].isNotNull())


def listing_status(failed: Column, x: Column) -> Column:
    return (F.when(failed, F.lit("fetch_error"))
            .when(~x["wellformed"], F.lit("malformed"))
            .when(x["root"] == "ERROR", F.lit("server_error"))
            .when((x["root"] != "DATA") | x["nested"], F.lit("unexpected_shape"))
            .when(x["n_rows"] == 0, F.lit("empty"))
            .when(~rows_complete(x["rows"]), F.lit("missing_field"))
            .otherwise(F.lit("ok")))


def with_listing_status(responses: DataFrame) -> DataFrame:
    failed = F.col("error").isNotNull() | F.col("body").isNull()
    return with_listing(responses).withColumn("status", listing_status(failed, F.col("x")))


def audit_listing_responses(listing_responses: DataFrame) -> DataFrame:
    """Label every listing response and count its rows."""
    df = with_listing_status(listing_responses)
    n_rows = F.when(F.col("status").isin("ok", "empty", "missing_field"), F.col("x.n_rows"))
    return df.select("key", "fetched_at", "status", n_rows.cast("int").alias("n_rows"))


def listing_rows(responses_with_status: DataFrame) -> DataFrame:
    """One row per ROW of each ``ok`` listing, with the requested key as category."""
    return (responses_with_status.where(F.col("status") == "ok")
            .select(F.col("key").alias("category"), "fetched_at",
                    F.posexplode("x.rows").alias("pos", "r"))
            .select("category", F.col("pos").cast("int").alias("pos"), "fetched_at",
                    *[F.col("r." + f.lower()).alias(f.lower()) for f in D.LISTING_FIELDS]))


def parse_variables(listing_responses: DataFrame) -> DataFrame:
    """Variable rows of every usable listing; repeats count."""
    return listing_rows(with_listing_status(listing_responses))


def latest_responses(listing_responses: DataFrame) -> DataFrame:
    """Per key, the latest well-formed response (ties: smallest body) and the rows seen."""
    shape = F.when(F.col("error").isNull() & F.col("body").isNotNull(), D.xml_root("body"))
    df = listing_responses.withColumn("s", shape)
    candidate = F.coalesce(F.col("s.wellformed"), F.lit(False))
    order = F.struct((-C.epoch_micros("fetched_at")).alias("k"), F.col("body"), F.col("fetched_at"))
    agg = df.groupBy("key").agg(F.count(F.lit(1)).alias("n_seen"),
                                F.min(F.when(candidate, order)).alias("b"))
    return agg.where(F.col("b").isNotNull()).select(
        "key", F.col("b.fetched_at").alias("fetched_at"), F.col("b.body").alias("body"),
        "n_seen")


# ---------------------------------------------------------------------------------------------
# Download listings (XML)


def with_downloads(responses: DataFrame) -> DataFrame:
    failed = F.col("error").isNotNull() | F.col("body").isNull()
    x = F.when(~failed, D.xml_rows("body", D.DOWNLOAD_FIELDS))
    status = (F.when(failed, F.lit("fetch_error"))
              .when(~F.col("x.wellformed"), F.lit("malformed"))
              .when(F.col("x.root") != "DATA", F.lit("unexpected_shape"))
              .when(F.col("x.n_rows") == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    return responses.withColumn("x", x).withColumn("status", status)


def download_rows(with_status: DataFrame) -> DataFrame:
    """One row per ROW of each usable download listing, in document order."""
    return (with_status.where(F.col("status").isin("ok", "empty"))
            .select("key", "fetched_at", F.posexplode("x.rows").alias("pos", "r"))
            .select("key", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    C.listing_date("r.date").alias("date"),
                    F.col("r.study").alias("study"), F.col("r.name").alias("name"),
                    F.col("r.link").alias("link"), F.col("r.size").alias("size")))


def parse_downloads(download_responses: DataFrame) -> DataFrame:
    """Rows of every usable download listing with the listing date parsed."""
    return download_rows(with_downloads(download_responses))


def audit_download_responses(download_responses: DataFrame,
                             extract_receipts: DataFrame) -> DataFrame:
    """Label download listings and say whether each lists its own job's archive.

    The receipt names of each job are gathered first (a job has a handful of receipts), so the
    listing rows join that small per-job table instead of exploding every listing.
    """
    names = (extract_receipts.select(C.job_id("body").alias("key"), "name")
             .where(F.col("key").isNotNull())
             .groupBy("key").agg(F.collect_set("name").alias("own_names")))
    # Only the listed names travel to the join, not the bodies.
    parsed = with_downloads(download_responses).select(
        "key", "fetched_at", "status", F.col("x.n_rows").alias("n"),
        F.transform("x.rows", lambda r: r["name"]).alias("listed"))
    df = parsed.join(names, "key", "left")
    own = F.exists("listed", lambda n: F.coalesce(F.array_contains(F.col("own_names"), n),
                                                  F.lit(False)))
    lists_own = F.when(F.col("status") == "ok", own).otherwise(F.lit(False))
    return df.select("key", "fetched_at", "status",
                     F.when(F.col("status").isin("ok", "empty"), F.col("n"))
                     .cast("int").alias("n_rows"),
                     F.coalesce(lists_own, F.lit(False)).alias("lists_own"))


# ---------------------------------------------------------------------------------------------
# Status polls (JSON)


def with_status(polls: DataFrame) -> DataFrame:
    """Add the parsed status ``s`` (see ``documents.status_response``) to status polls."""
    return polls.withColumn("s", D.status_response("body"))


def parse_job_status(status_polls: DataFrame) -> DataFrame:
    """Flatten each readable status poll; repeated deliveries stay."""
    return (with_status(status_polls).where("s.readable")
            .select("job", "polled_at", "arrived_at", F.col("s.job").alias("body_job"),
                    F.col("s.name").alias("name"), F.col("s.state").alias("state"),
                    F.col("s.message").alias("message")))


def audit_status_polls(status_polls: DataFrame) -> DataFrame:
    """Label every poll and flag bodies that name another job."""
    df = with_status(status_polls)
    status = (F.when(F.col("body").isNull(), F.lit("missing_body"))
              .when(~F.col("s.readable"), F.lit("malformed"))
              .when(~F.col("s.complete"), F.lit("missing_field"))
              .otherwise(F.lit("ok")))
    other = F.when(status == "ok", ~F.col("s.job").eqNullSafe(F.col("job"))).otherwise(False)
    return df.select("job", "polled_at", "arrived_at", status.alias("status"),
                     other.alias("other_job"))
