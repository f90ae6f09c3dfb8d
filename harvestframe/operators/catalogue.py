"""Operators over the stored catalogue: ``categories`` and ``varnames``.

Every grouping here is a hash aggregate with a map-side partial step, so a category or RNUM
holding a large share of the rows is reduced inside each task before the shuffle. Joins to
the catalogue use ids that were made distinct first, so the shuffled side is one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestframe.functions import columns as C


def leaf_ids(categories: DataFrame) -> DataFrame:
    """Distinct ids of rows flagged as leaves (``has_children`` false)."""
    return categories.where(~F.col("has_children")).select("id").distinct()


def loaded_ids(varnames: DataFrame) -> DataFrame:
    """Distinct category ids with at least one stored variable row."""
    return varnames.select(F.col("category").alias("id")).where(F.col("id").isNotNull()).distinct()


def pending_categories(categories: DataFrame, varnames: DataFrame) -> DataFrame:
    """Leaf ids with no stored variable row: what the next load must fetch.

    One stored row makes a leaf done; declared counts are not consulted, so a leaf declaring
    zero variables, or answered with an error, stays pending.
    """
    return leaf_ids(categories).join(loaded_ids(varnames), "id", "left_anti")


def count_variables(varnames: DataFrame) -> DataFrame:
    """Stored rows per category, repeated rows included."""
    return varnames.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def duplicate_rnums(varnames: DataFrame) -> DataFrame:
    """RNUMs stored more than once, with their rows and distinct categories."""
    per_pair = (varnames.where(F.col("rnum").isNotNull())
                .groupBy("rnum", "category").agg(F.count(F.lit(1)).alias("n")))
    per_rnum = per_pair.groupBy("rnum").agg(
        F.sum("n").alias("n_rows"), F.count("category").alias("n_categories"))
    return per_rnum.where(F.col("n_rows") > 1).select(
        "rnum", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_categories").cast("bigint").alias("n_categories"))


def conflicting_variable_rows(varnames: DataFrame) -> DataFrame:
    """RNUMs whose rows disagree on qname, title or year (null counts as one value)."""
    combos = (varnames.where(F.col("rnum").isNotNull())
              .select("rnum", "qname", "title", "year").distinct())
    counts = combos.groupBy("rnum").agg(
        F.count_distinct(F.struct("qname")).alias("n_qname"),
        F.count_distinct(F.struct("title")).alias("n_title"),
        F.count_distinct(F.struct("year")).alias("n_year"))
    return counts.where((F.col("n_qname") > 1) | (F.col("n_title") > 1) | (F.col("n_year") > 1))


def double_loaded_categories(varnames: DataFrame) -> DataFrame:
    """Categories whose stored rows repeat the same (rnum, qname, title, year)."""
    per_row = varnames.groupBy("category", "rnum", "qname", "title", "year").agg(
        F.count(F.lit(1)).alias("n"))
    per_cat = per_row.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return (per_cat.where(F.col("n_rows") > F.col("n_distinct"))
            .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct")))


def variables_per_year(varnames: DataFrame) -> DataFrame:
    """Rows and distinct RNUMs per survey year (null is its own group)."""
    per_pair = varnames.groupBy("year", "rnum").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("year").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count("rnum").alias("n_rnums"))


def approx_distinct_rnums(varnames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct RNUMs per survey year."""
    return varnames.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("rnum", rsd).cast("double").alias("approx_rnums"))


def search_titles(varnames: DataFrame, phrase: str = "household income") -> DataFrame:
    """Rows whose title contains every word of ``phrase``, ignoring case."""
    words = [w.lower() for w in phrase.split()]
    title = F.lower(F.col("title"))
    cond = F.col("title").isNotNull()
    for w in words:
        cond = cond & F.contains(title, F.lit(w))
    return varnames.where(cond).select("rnum", "qname", "category", "title")


def declared_leaves(categories: DataFrame) -> DataFrame:
    """Leaf ids with the largest non-null declared count among their leaf rows."""
    return (categories.where(~F.col("has_children")).groupBy("id")
            .agg(F.max("declared_count").alias("declared_count")))


def partly_loaded_leaves(categories: DataFrame, varnames: DataFrame) -> DataFrame:
    """Leaves with fewer stored rows than declared, though not none."""
    loaded = varnames.groupBy(F.col("category").alias("id")).agg(
        F.count(F.lit(1)).alias("loaded"))
    return (declared_leaves(categories).where(F.col("declared_count").isNotNull())
            .join(loaded, "id")
            .where((F.col("loaded") > 0) & (F.col("loaded") < F.col("declared_count")))
            .select("id", "declared_count", "loaded"))


def over_limit_categories(categories: DataFrame, error_keys: DataFrame,
                          limit: int = C.LISTING_LIMIT) -> DataFrame:
    """Leaves that cannot be listed: declaring over ``limit`` or answered with ERROR.

    ``error_keys`` is one column ``id`` of keys with an ERROR listing.
    """
    errs = error_keys.distinct().withColumn("error_response", F.lit(True))
    j = declared_leaves(categories).join(errs, "id", "left").select(
        "id", "declared_count",
        F.coalesce("error_response", F.lit(False)).alias("error_response"))
    return j.where((F.col("declared_count") > limit) | F.col("error_response"))


def listing_request_urls(categories: DataFrame, varnames: DataFrame,
                         ok_keys: DataFrame) -> DataFrame:
    """Request URLs of pending leaves with no successful listing (``ok_keys``: column ``id``)."""
    return (pending_categories(categories, varnames)
            .join(ok_keys.distinct(), "id", "left_anti")
            .select("id", C.listing_request_url("id").alias("url")))


def leaf_load_status(categories: DataFrame, varnames: DataFrame, audited: DataFrame,
                     limit: int = C.LISTING_LIMIT) -> DataFrame:
    """Per leaf: declared and stored variables, the latest listing's status, and a load state.

    ``audited`` is the listing audit (key, fetched_at, status). The state is ``loaded`` (stored
    rows reach the declared count, or rows are stored and no count is declared),
    ``partly_loaded``, ``unlistable`` (nothing stored; declares over ``limit`` or was answered
    with ERROR), ``listed`` (nothing stored, but a usable listing is waiting to be loaded) or
    ``pending``.
    """
    loaded = varnames.groupBy(F.col("category").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    latest = F.struct((-C.epoch_micros("fetched_at")).alias("k"), F.col("status"))
    resp = audited.groupBy(F.col("key").alias("id")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.min(latest).alias("last"),
        F.bool_or(F.col("status") == "ok").alias("has_ok"),
        F.bool_or(F.col("status") == "server_error").alias("has_error"))
    j = (declared_leaves(categories).join(loaded, "id", "left").join(resp, "id", "left")
         .select("id", "declared_count", F.coalesce("n", F.lit(0)).alias("loaded"),
                 F.coalesce("n_responses", F.lit(0)).alias("n_responses"),
                 F.col("last.status").alias("last_status"),
                 F.coalesce("has_ok", F.lit(False)).alias("has_ok"),
                 F.coalesce("has_error", F.lit(False)).alias("has_error")))
    dc, n = F.col("declared_count"), F.col("loaded")
    state = (F.when((n > 0) & (dc.isNull() | (n >= dc)), F.lit("loaded"))
             .when(n > 0, F.lit("partly_loaded"))
             .when((dc > limit) | F.col("has_error"), F.lit("unlistable"))
             .when(F.col("has_ok"), F.lit("listed"))
             .otherwise(F.lit("pending")))
    return j.select("id", "declared_count", n.cast("bigint").alias("loaded"),
                    F.col("n_responses").cast("bigint").alias("n_responses"), "last_status",
                    state.alias("state"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the stored tables as views), used by the tests.

PENDING_CATEGORIES_SQL = """
SELECT DISTINCT id FROM categories
WHERE NOT has_children
  AND id NOT IN (SELECT category FROM varnames WHERE category IS NOT NULL)
"""

COUNT_VARIABLES_SQL = "SELECT category, count(*) AS n FROM varnames GROUP BY category"

DUPLICATE_RNUMS_SQL = """
SELECT rnum, count(*) AS n_rows, count(DISTINCT category) AS n_categories
FROM varnames WHERE rnum IS NOT NULL GROUP BY rnum HAVING count(*) > 1
"""

CONFLICTING_VARIABLE_ROWS_SQL = """
WITH c AS (
  SELECT rnum,
         count(DISTINCT qname) + max(CASE WHEN qname IS NULL THEN 1 ELSE 0 END) AS n_qname,
         count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_title,
         count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS n_year
  FROM varnames WHERE rnum IS NOT NULL GROUP BY rnum)
SELECT * FROM c WHERE n_qname > 1 OR n_title > 1 OR n_year > 1
"""

DOUBLE_LOADED_CATEGORIES_SQL = """
WITH g AS (SELECT category, count(*) AS n FROM varnames
           GROUP BY category, rnum, qname, title, year)
SELECT category, sum(n) AS n_rows, count(*) AS n_distinct, sum(n) - count(*) AS n_repeated
FROM g GROUP BY category HAVING sum(n) > count(*)
"""

VARIABLES_PER_YEAR_SQL = """
SELECT year, count(*) AS n_rows, count(DISTINCT rnum) AS n_rnums FROM varnames GROUP BY year
"""

SEARCH_TITLES_SQL = """
SELECT rnum, qname, category, title FROM varnames
WHERE title IS NOT NULL AND contains(lower(title), 'household') AND contains(lower(title), 'income')
"""

PARTLY_LOADED_LEAVES_SQL = """
WITH l AS (SELECT id, max(declared_count) AS dc FROM categories WHERE NOT has_children
           GROUP BY id),
     v AS (SELECT category, count(*) AS n FROM varnames GROUP BY category)
SELECT l.id, l.dc AS declared_count, v.n AS loaded
FROM l JOIN v ON v.category = l.id
WHERE l.dc IS NOT NULL AND v.n > 0 AND v.n < l.dc
"""
