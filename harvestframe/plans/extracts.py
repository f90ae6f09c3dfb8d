"""Jobs over unpacked extract files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestframe import tables as T
from harvestframe.operators import extracts as Q
from harvestframe.operators import summaries as M
from harvestframe.operators import survey as S
from harvestframe.session import scratch_path
from harvestframe.sources import extracts as X
from harvestframe.sources import typed_extracts as W


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.EXTRACT_LINES)


def _dest(spark: SparkSession, dest: str | None) -> str:
    return dest or scratch_path(spark, "extracts")


def read_extract_cells(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """The cells of all files; lines with a wrong field count are stored below ``dest``."""
    W.write_bad_lines(_lines(spark, base), _dest(spark, dest))
    return X.read_extract_cells(_lines(spark, base))


def read_extract_wide(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Write every file as a wide table below ``dest`` and return where each one is."""
    return W.write_wide_extracts(_lines(spark, base), _dest(spark, dest))


def extract_manifest(spark: SparkSession, base: str) -> DataFrame:
    return X.extract_manifest(_lines(spark, base))


def extract_bad_lines(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Store the lines with a wrong field count below ``dest``, where typed tables go too."""
    return W.write_bad_lines(_lines(spark, base), _dest(spark, dest))


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    return Q.profile_columns(_lines(spark, base))


def plan_dtypes(spark: SparkSession, base: str) -> DataFrame:
    return Q.plan_dtypes(_lines(spark, base))


def narrow_extracts(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Write each file as a typed table below ``dest`` and return the chosen types."""
    return W.write_typed_extracts(_lines(spark, base), _dest(spark, dest))


def dtype_summary(spark: SparkSession, base: str) -> DataFrame:
    return Q.dtype_summary(_lines(spark, base))


def approx_value_cardinality(spark: SparkSession, base: str) -> DataFrame:
    return Q.approx_value_cardinality(_lines(spark, base))


def stitch_extracts(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Store the stitched table below ``dest`` and return it from there."""
    path = f"{_dest(spark, dest)}/stitched-{uuid.uuid4().hex[:8]}"
    stitched = Q.stitch_extracts(_lines(spark, base))
    stitched.write.parquet(path)
    return spark.read.schema(stitched.schema).parquet(path)


def value_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return Q.value_frequencies(_lines(spark, base))


def respondent_coverage(spark: SparkSession, base: str) -> DataFrame:
    return Q.respondent_coverage(_lines(spark, base))


def unknown_extract_tags(spark: SparkSession, base: str) -> DataFrame:
    return Q.unknown_extract_tags(_lines(spark, base), T.read_table(spark, base, T.VARNAMES))


def rename_extract_headers(spark: SparkSession, base: str) -> DataFrame:
    return Q.rename_extract_headers(_lines(spark, base), T.read_table(spark, base, T.VARNAMES))


def select_tagset_cells(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Cells named by one tagset file; by default the file with the smallest path."""
    files = T.read_table(spark, base, T.TAGSET_FILES)
    if path is None:
        first = files.agg(F.min("path")).first()[0]
        if first is None:
            raise ValueError("no tagset files")
        path = first
    return Q.select_tagset_cells(files, _lines(spark, base), path)


def extract_tagset_check(spark: SparkSession, base: str) -> DataFrame:
    return Q.extract_tagset_check(_lines(spark, base),
                                  T.read_table(spark, base, T.EXTRACT_RECEIPTS),
                                  T.read_table(spark, base, T.TAGSET_FILES))


def typed_extract_tables(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Write each file as a typed table below ``dest``, read all of them back and total them."""
    dest = _dest(spark, dest)
    W.write_typed_extracts(_lines(spark, base), dest)
    return W.total_tables(spark, dest)


def extract_codebook(spark: SparkSession, base: str) -> DataFrame:
    return S.extract_codebook(_lines(spark, base), T.read_table(spark, base, T.VARNAMES))


def round_participation(spark: SparkSession, base: str) -> DataFrame:
    return S.round_participation(_lines(spark, base), T.read_table(spark, base, T.VARNAMES))


def question_panel(spark: SparkSession, base: str) -> DataFrame:
    return S.question_panel(_lines(spark, base), T.read_table(spark, base, T.VARNAMES))


def answer_transitions(spark: SparkSession, base: str) -> DataFrame:
    return S.answer_transitions(_lines(spark, base), T.read_table(spark, base, T.VARNAMES))


def question_years(spark: SparkSession, base: str) -> DataFrame:
    return S.question_years(T.read_table(spark, base, T.VARNAMES))


def approx_shared_respondents(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Compare all files by the summaries below ``dest``, after adding those of new files."""
    store = M.respondent_store(spark, f"{_dest(spark, dest)}/respondents")
    M.add_files(_lines(spark, base), M.respondent_summaries, store)
    return M.shared_respondents(store.read())


def variable_quantiles(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Quantiles from the summaries below ``dest``, after adding those of new files."""
    store = M.answer_store(spark, f"{_dest(spark, dest)}/answers")
    M.add_files(_lines(spark, base), M.answer_summaries, store)
    return M.variable_quantiles(store.read())
