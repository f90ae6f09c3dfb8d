"""Unpacked CSV extracts stored one row per text line: ``extract_lines(file, line_no, line)``.

Line 0 of a file is its header of variable tags; every other line is one respondent. Files
hold up to a few thousand columns, so rows are kept in the long "cells" layout: a line is split
once and exploded against its file's header, never widened into thousands of columns. The
header table has one row per file; lines join it on ``file`` with adaptive execution choosing
between a broadcast (when the measured header table is small) and a shuffle join whose skewed
partitions, such as one file holding a large share of all lines, are split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestframe.functions import columns as C


def headers(extract_lines: DataFrame, id_tag: str = C.RESPONDENT_TAG) -> DataFrame:
    """One row per file: header facts and its tags.

    Columns: ``file, tags, n_columns, id_pos`` (1-based position of the first ``id_tag``, 0
    when absent), ``bom`` and ``crlf`` (of the stored header line).

    The table is cached and counted, so the planner knows its real size when it joins the
    data lines to it: it is broadcast when small, and shuffled on ``file`` (with skewed files
    split by adaptive execution) when it is not.
    """
    h = (extract_lines.where(F.col("line_no") == 0)
         .select("file", F.col("line").alias("raw")).distinct())
    clean = C.strip_cr(C.strip_bom("raw"))
    tags = F.split(clean, ",", -1)
    out = (h.select("file", tags.alias("tags"),
                    F.col("raw").startswith(F.lit("\ufeff")).alias("bom"),
                    F.col("raw").endswith(F.lit("\r")).alias("crlf"))
           .withColumn("n_columns", F.size("tags").cast("int"))
           .withColumn("id_pos", F.array_position("tags", F.lit(id_tag)).cast("int"))
           .persist(StorageLevel.MEMORY_AND_DISK))
    out.count()
    return out


def header_fields(extract_lines: DataFrame) -> DataFrame:
    """One row per header field: ``file, pos`` (0-based), ``variable``."""
    return (headers(extract_lines).select("file", F.posexplode("tags").alias("pos", "variable"))
            .select("file", F.col("pos").cast("int").alias("pos"), "variable"))


def data_fields(line: str | Column) -> Column:
    """A data line's fields: trailing CR removed, split on commas (no quoted commas)."""
    return F.split(C.strip_cr(line), ",", -1)


def data_lines(extract_lines: DataFrame) -> DataFrame:
    """Data lines (``line_no > 0``) with their raw ``fields`` and field count."""
    return (extract_lines.where(F.col("line_no") > 0)
            .select("file", "line_no", "line", data_fields("line").alias("fields"))
            .withColumn("n_fields", F.size("fields").cast("int")))


def kept_lines(extract_lines: DataFrame, hdr: DataFrame | None = None) -> DataFrame:
    """Data lines whose field count equals the header's, joined to their file's header.

    Fields lose one pair of surrounding double quotes. Adds ``row_id``, the field under the
    respondent id tag, null when the header has no such tag.
    """
    hdr = headers(extract_lines) if hdr is None else hdr
    lines = data_lines(extract_lines)
    j = lines.join(hdr.select("file", "tags", "n_columns", "id_pos"), "file")
    j = j.where(F.col("n_fields") == F.col("n_columns"))
    row_id = F.when(F.col("id_pos") > 0, C.unquote(F.element_at("fields", F.col("id_pos"))))
    return j.select("file", "line_no", "line", F.transform("fields", C.unquote).alias("fields"), "tags",
                    "id_pos", row_id.alias("row_id"))


def bad_lines(extract_lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    hdr = headers(extract_lines).select("file", F.col("n_columns").alias("expected"))
    return (data_lines(extract_lines).join(hdr, "file")
            .where(F.col("n_fields") != F.col("expected"))
            .select("file", "line_no", "n_fields", "expected", "line"))


def cells(kept: DataFrame) -> DataFrame:
    """One row per field of each kept line: file, line_no, row_id, pos, variable, raw, value."""
    z = kept.select("file", "line_no", "row_id",
                    F.posexplode(F.arrays_zip(F.col("tags").alias("variable"),
                                              F.col("fields").alias("raw")))
                    .alias("pos", "c"))
    return z.select("file", "line_no", "row_id", F.col("pos").cast("int").alias("pos"),
                    F.col("c.variable").alias("variable"), F.col("c.raw").alias("raw"),
                    C.integer_value("c.raw").alias("value"))


def read_extract_cells(extract_lines: DataFrame) -> DataFrame:
    """Extract files in long form, lines with a wrong field count left out."""
    return cells(kept_lines(extract_lines))


def select_positions(kept: DataFrame, positions: DataFrame) -> DataFrame:
    """Cells of chosen columns only; ``positions`` has ``file`` and an array ``pos`` (0-based).

    The unchosen fields are never exploded.
    """
    j = kept.join(positions.select("file", F.col("pos").alias("sel")), "file")
    picked = F.transform("sel", lambda p: F.struct(
        p.alias("pos"), F.element_at("tags", p + 1).alias("variable"),
        F.element_at("fields", p + 1).alias("raw")))
    z = j.select("file", "line_no", "row_id", F.explode(picked).alias("c"))
    return z.select("file", "line_no", F.col("c.pos").cast("int").alias("pos"), "row_id",
                    F.col("c.variable").alias("variable"), F.col("c.raw").alias("raw"),
                    C.integer_value("c.raw").alias("value"))


def extract_manifest(extract_lines: DataFrame) -> DataFrame:
    """Per file: columns, data lines, rejected and repeated lines, id column, BOM, CRLF, quoting."""
    hdr = headers(extract_lines)
    lines = data_lines(extract_lines).join(hdr.select("file", "n_columns"), "file", "left")
    per_text = lines.groupBy("file", F.sha2("line", 256).alias("text")).agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("line").startswith(F.lit('"'))).alias("quoted"),
        F.count_if(F.col("n_fields") != F.col("n_columns")).alias("bad"))
    per_file = per_text.groupBy("file").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_texts"),
        F.sum("bad").alias("n_bad"),
        F.bool_or("quoted").alias("quoted"))
    return hdr.join(per_file, "file", "left").select(
        "file", "n_columns",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        (F.coalesce("n_lines", F.lit(0)) - F.coalesce("n_texts", F.lit(0)))
        .cast("bigint").alias("n_repeated"),
        (F.col("id_pos") > 0).alias("has_id"), "bom", "crlf",
        F.coalesce("quoted", F.lit(False)).alias("quoted"))


def unique_names(tags: list[str]) -> list[str]:
    """Column names for header tags, unique whatever their case: a repeated or empty tag gets its
    position appended."""
    seen = {"line_no"}
    out = []
    for i, tag in enumerate(tags):
        name = tag
        while not name or name.lower() in seen:
            name = f"{name}_{i}"
        seen.add(name.lower())
        out.append(name)
    return out


def select_wide(wide: DataFrame, tags: list[str], keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Keep the columns of a wide extract that a tagset names (and ``keep``), in file order.

    Tags missing from the file, such as discontinued variables, are skipped.
    """
    wanted = set(tags)
    return wide.select(*[c for c in wide.columns if c in keep or c in wanted])
