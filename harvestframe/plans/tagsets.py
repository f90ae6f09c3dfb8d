"""Jobs that build, read and check request files (tagsets)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from harvestframe import tables as T
from harvestframe.operators import tagsets as G
from harvestframe.session import scratch_path
from harvestframe.sources.tagset_files import write_bodies


def _vars(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.VARNAMES)


def _files(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.TAGSET_FILES)


def ordered_tags(spark: SparkSession, base: str) -> DataFrame:
    return G.ordered_tags(_vars(spark, base))


def assign_batches(spark: SparkSession, base: str, size: int = 5000) -> DataFrame:
    return G.assign_batches(G.ordered_tags(_vars(spark, base)), size)


def write_tagset_files(spark: SparkSession, base: str, size: int = 5000,
                       dest: str | None = None) -> DataFrame:
    """Write the request files below ``dest`` and return their names and bodies."""
    dest = dest or scratch_path(spark, "request-files")
    bodies = G.tagset_bodies(G.assign_batches(G.ordered_tags(_vars(spark, base)), size))
    bodies = bodies.persist()
    write_bodies(bodies, dest).write.parquet(f"{dest}/_manifest-{uuid.uuid4().hex[:8]}")
    return bodies


def read_tagsets(spark: SparkSession, base: str) -> DataFrame:
    return G.read_tagsets(_files(spark, base))


def audit_tagset_files(spark: SparkSession, base: str) -> DataFrame:
    return G.audit_tagset_files(_files(spark, base), _vars(spark, base))


def tagset_coverage(spark: SparkSession, base: str) -> DataFrame:
    return G.tagset_coverage(_files(spark, base), _vars(spark, base))


def describe_tagset_variables(spark: SparkSession, base: str) -> DataFrame:
    return G.describe_tagset_variables(_files(spark, base), _vars(spark, base))
