"""Jobs over the stored catalogue (``categories``, ``varnames``) and listing responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestframe import tables as T
from harvestframe.functions import documents as D
from harvestframe.operators import catalogue as K
from harvestframe.sources import responses as R


def _cats(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.CATEGORIES)


def _vars(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.VARNAMES)


def pending_categories(spark: SparkSession, base: str) -> DataFrame:
    return K.pending_categories(_cats(spark, base), _vars(spark, base))


def count_variables(spark: SparkSession, base: str) -> DataFrame:
    return K.count_variables(_vars(spark, base))


def duplicate_rnums(spark: SparkSession, base: str) -> DataFrame:
    return K.duplicate_rnums(_vars(spark, base))


def conflicting_variable_rows(spark: SparkSession, base: str) -> DataFrame:
    return K.conflicting_variable_rows(_vars(spark, base))


def double_loaded_categories(spark: SparkSession, base: str) -> DataFrame:
    return K.double_loaded_categories(_vars(spark, base))


def variables_per_year(spark: SparkSession, base: str) -> DataFrame:
    return K.variables_per_year(_vars(spark, base))


def approx_distinct_rnums(spark: SparkSession, base: str) -> DataFrame:
    return K.approx_distinct_rnums(_vars(spark, base))


def search_titles(spark: SparkSession, base: str, phrase: str = "household income") -> DataFrame:
    return K.search_titles(_vars(spark, base), phrase)


def partly_loaded_leaves(spark: SparkSession, base: str) -> DataFrame:
    return K.partly_loaded_leaves(_cats(spark, base), _vars(spark, base))


def error_listing_keys(listing_responses: DataFrame) -> DataFrame:
    """Keys with a well-formed listing whose root element is ERROR.

    Only bodies mentioning ``<ERROR`` can have that root, so the others skip the parser.
    """
    cand = listing_responses.where(F.col("error").isNull() & F.col("body").contains("<ERROR"))
    shaped = cand.withColumn("s", D.xml_root("body"))
    return (shaped.where(F.col("s.wellformed") & (F.col("s.root") == "ERROR"))
            .select(F.col("key").alias("id")).distinct())


def over_limit_categories(spark: SparkSession, base: str) -> DataFrame:
    listings = T.read_table(spark, base, T.LISTING_RESPONSES)
    return K.over_limit_categories(_cats(spark, base), error_listing_keys(listings))


def listing_request_urls(spark: SparkSession, base: str) -> DataFrame:
    # Only listings of pending leaves are parsed.
    pending = K.pending_categories(_cats(spark, base), _vars(spark, base))
    listings = R.with_listing_status(T.read_table(spark, base, T.LISTING_RESPONSES).join(
        pending.select(F.col("id").alias("key")), "key", "left_semi"))
    ok = listings.where(F.col("status") == "ok").select(F.col("key").alias("id"))
    return K.listing_request_urls(_cats(spark, base), _vars(spark, base), ok)


def latest_responses(spark: SparkSession, base: str) -> DataFrame:
    return R.latest_responses(T.read_table(spark, base, T.LISTING_RESPONSES))


def audit_listing_responses(spark: SparkSession, base: str) -> DataFrame:
    return R.audit_listing_responses(T.read_table(spark, base, T.LISTING_RESPONSES))


def parse_variables(spark: SparkSession, base: str) -> DataFrame:
    return R.parse_variables(T.read_table(spark, base, T.LISTING_RESPONSES))


def leaf_load_status(spark: SparkSession, base: str) -> DataFrame:
    audited = R.audit_listing_responses(T.read_table(spark, base, T.LISTING_RESPONSES))
    return K.leaf_load_status(_cats(spark, base), _vars(spark, base), audited)
