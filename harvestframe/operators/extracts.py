"""Operators over extract cells: profiling, integer typing, stitching and header checks.

Per-column statistics group by ``(file, pos)``, which spreads even one huge file over its
thousands of columns, and the partial (map-side) step of each aggregate reduces every task's
cells to one row per column before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from harvestframe.functions import columns as C
from harvestframe.operators.tagsets import read_tagsets, stored_tags
from harvestframe.sources import extracts as X

#: Lines of one respondent that a single task takes when files are stitched.
HOT_LINES = 10_000
#: Cells that one task takes on average. They are sorted or hashed in memory, so more would spill.
TASK_CELLS = 500_000
#: Header tags, of all files together, up to which every task gets all headers.
SHARED_TAGS = 5_000_000
#: Variables that are summed up together, where lines are cut before they are brought together.
SLICE_VARIABLES = 64


def profile_columns(extract_lines: DataFrame) -> DataFrame:
    """Per file and column: kept cells, non-integer cells and the integer range."""
    hdr = X.headers(extract_lines)
    cells = X.cells(X.kept_lines(extract_lines, hdr))
    stats = cells.groupBy("file", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_invalid"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    fields = hdr.select("file", F.posexplode("tags").alias("pos", "variable")).select(
        "file", F.col("pos").cast("int").alias("pos"), "variable")
    return fields.join(stats, ["file", "pos"], "left").select(
        "file", "pos", "variable",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
        "min_value", "max_value")


def type_columns(profile: DataFrame) -> DataFrame:
    """Add ``status, dtype, spark_type`` to a profile, per the narrowest signed type rule."""
    dtype, stype = C.int_width("min_value", "max_value")
    not_int = (F.col("n") == 0) | (F.col("n_invalid") > 0)
    status = (F.when(not_int, F.lit("not_integer"))
              .when(dtype.isNull(), F.lit("overflow")).otherwise(F.lit("ok")))
    return (profile.withColumn("status", status)
            .withColumn("dtype", F.when(status == "ok", dtype))
            .withColumn("spark_type", F.when(status == "ok", stype)))


def plan_dtypes(extract_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Each column's narrowest signed type and its ``{"dtype": ...}`` metadata object.

    With ``strict``, a column that fits no type fails the job instead of being reported.
    """
    typed = type_columns(profile_columns(extract_lines))
    if strict:
        msg = F.concat(F.lit("column "), F.col("variable"), F.lit(" of "), F.col("file"),
                       F.lit(" fits no integer type: "), F.col("status"))
        typed = typed.where(F.when(F.col("status") != "ok", F.raise_error(msg))
                            .otherwise(F.lit(True)))
    return typed.select("file", "pos", "variable", "status", "dtype", "spark_type",
                        C.dtype_json("dtype").alias("meta"))


def narrow_extracts(extract_lines: DataFrame) -> DataFrame:
    """The typing plan of every column, with the range that chose it."""
    typed = type_columns(profile_columns(extract_lines))
    not_int = F.col("status") == "not_integer"
    return typed.select("file", "variable", "pos", "status", "dtype", "spark_type",
                        F.when(~not_int, F.col("min_value")).alias("min_value"),
                        F.when(~not_int, F.col("max_value")).alias("max_value"))


def dtype_summary(extract_lines: DataFrame) -> DataFrame:
    """Columns per file, status and chosen type."""
    typed = type_columns(profile_columns(extract_lines))
    return typed.groupBy("file", "status", "dtype").agg(F.count(F.lit(1)).alias("n_columns"))


def approx_value_cardinality(extract_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per file and column: kept lines and an HyperLogLog++ estimate of distinct cell texts."""
    hdr = X.headers(extract_lines)
    cells = X.cells(X.kept_lines(extract_lines, hdr))
    stats = cells.groupBy("file", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("raw", rsd).alias("d"))
    fields = hdr.select("file", F.posexplode("tags").alias("pos", "variable")).select(
        "file", F.col("pos").cast("int").alias("pos"), "variable")
    return fields.join(stats, ["file", "pos"], "left").select(
        "file", "pos", "variable", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("d", F.lit(0)).cast("double").alias("approx_distinct"))


def source_cells(lines: DataFrame, hdr: DataFrame) -> DataFrame:
    """``row_id, variable, raw`` of each field of ``lines`` but the respondent id itself."""
    cells = F.arrays_zip(F.col("tags").alias("variable"),
                         F.transform(X.data_fields("line"), C.unquote).alias("raw"))
    z = lines.join(hdr.select("file", "tags", "id_pos"), "file").select(
        "row_id", "id_pos", F.posexplode(cells).alias("pos", "c"))
    return z.where(F.col("pos") != F.col("id_pos") - 1).select("row_id", "c.variable", "c.raw")


def _respondent_lines(extract_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, Row]:
    """Headers, the kept lines of files with respondent ids, respondents with more than ``HOT_LINES``
    of them, and the size of all files: ``cells``, ``tags`` and the ``width`` of a cell's line."""
    hdr = X.headers(extract_lines)
    n_cells = F.col("count") * F.col("n_columns")
    size = extract_lines.groupBy("file").count().join(hdr, "file").agg(
        F.coalesce(F.sum(n_cells), F.lit(0)).alias("cells"),
        F.coalesce(F.sum("n_columns"), F.lit(0)).alias("tags"),
        F.coalesce(F.sum(n_cells.cast("double") * F.col("n_columns")) / F.sum(n_cells), F.lit(0.0)).alias("width")
    ).first()
    if size["tags"] <= SHARED_TAGS:
        # Joined in any other way, the lines would leave their respondent's task again.
        hdr = F.broadcast(hdr)
    lines = X.kept_lines(extract_lines, hdr).where("id_pos > 0")
    hot = (lines.groupBy("row_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HOT_LINES)
           .select("row_id").persist(StorageLevel.MEMORY_AND_DISK))
    hot.count()
    return hdr, lines, hot, size


def by_respondent(extract_lines: DataFrame, summarise: Callable[[DataFrame], DataFrame],
                  variables: DataFrame | None = None) -> DataFrame:
    """``summarise`` over the cells ``row_id, variable, raw`` of all files with respondent ids.

    It must group by ``row_id``, and may group by more columns. With ``variables``, a table that has
    a column of this kind, only their cells take part.

    Whole lines are brought together by respondent and only then cut into cells, as a line is
    many times smaller than its cells with their ids and tags. The number of tasks follows from the
    number of cells, since the size of the lines says little about them. Respondents with more than
    ``HOT_LINES`` lines would overload a task; their cells are summed up where the lines lie.
    """
    hdr, lines, hot, size = _respondent_lines(extract_lines)
    lines = lines.select("file", "row_id", "line")

    def summary(lines: DataFrame) -> DataFrame:
        cells = source_cells(lines, hdr)
        if variables is not None:
            cells = cells.join(F.broadcast(variables.select("variable").distinct()), "variable", "left_semi")
        return summarise(cells)

    n_tasks = size["cells"] // TASK_CELLS + 1
    usual = lines.join(hot, "row_id", "left_anti").repartition(n_tasks, "row_id")
    return summary(usual).union(summary(lines.join(hot, "row_id", "left_semi")))


def by_respondent_and_variable(extract_lines: DataFrame,
                               summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Like ``by_respondent``, for a ``summarise`` that looks at each variable of a respondent alone.

    It gets the cells ``part, row_id, variable, raw`` and must group by the first three.

    Lines are cut into slices of some ``SLICE_VARIABLES`` variables before they move, and a task gets one
    slice of many respondents. So what it finds about a variable sums up to little before it moves on,
    and a respondent found in many wide files is shared out between tasks.
    """
    hdr, lines, hot, size = _respondent_lines(extract_lines)
    n_tasks = size["cells"] // TASK_CELLS + 1
    n_slices = min(n_tasks, int(size["width"]) // SLICE_VARIABLES + 1)
    n_groups = -(-n_tasks // n_slices)

    tags = hdr.select("file", "id_pos", F.posexplode("tags").alias("pos", "variable")) \
        .where(F.col("pos") != F.col("id_pos") - 1)
    slices = tags.groupBy("file", F.pmod(F.xxhash64("variable"), F.lit(n_slices)).cast("int").alias("slice")) \
        .agg(F.sort_array(F.collect_list(F.struct("pos", "variable"))).alias("t")) \
        .select("file", "slice", F.col("t.pos").alias("places"), F.col("t.variable").alias("variables")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    cuts = slices.groupBy("file").agg(F.collect_list(F.struct("slice", "places")).alias("cuts"))
    if size["tags"] <= SHARED_TAGS:
        slices, cuts = F.broadcast(slices), F.broadcast(cuts)

    def summary(lines: DataFrame, n_parts: int | None) -> DataFrame:
        # No field holds a comma, so a slice is a shorter line.
        cut = F.transform("cuts", lambda cut: F.struct(cut["slice"].alias("slice"), F.array_join(
            F.transform(cut["places"], lambda place: F.get("fields", place)), ",").alias("line")))
        group = F.pmod(F.xxhash64("row_id"), F.lit(n_groups)).cast("int")
        cut_lines = lines.join(cuts, "file").select("file", "row_id", F.inline(cut)) \
            .withColumn("part", F.col("slice") * n_groups + group)
        if n_parts:
            cut_lines = cut_lines.repartitionById(n_parts, "part")
        cells = F.arrays_zip("variables", F.split("line", ",", -1).alias("raw"))
        return summarise(cut_lines.join(slices, ["file", "slice"]).select(
            "part", "row_id", F.posexplode(cells).alias("pos", "c")).select(
            "part", "row_id", F.col("c.variables").alias("variable"), "c.raw"))

    return summary(lines.join(hot, "row_id", "left_anti"), n_slices * n_groups).union(
        summary(lines.join(hot, "row_id", "left_semi"), None))


def stitch_extracts(extract_lines: DataFrame) -> DataFrame:
    """One row per (respondent, variable) over all files, checking that the files agree."""
    return by_respondent(extract_lines, stitch)


def stitch(cells: DataFrame) -> DataFrame:
    """One row per respondent and variable: the text its cells agree on, and how many they are."""
    agg = cells.groupBy(*[c for c in cells.columns if c != "raw"]).agg(
        F.count(F.lit(1)).cast("int").alias("n_sources"),
        F.min("raw").alias("lo"), F.max("raw").alias("hi"))
    agree = F.col("lo") == F.col("hi")
    return agg.select("row_id", "variable", F.when(agree, F.col("lo")).alias("raw"),
                      F.when(agree, C.integer_value("lo")).alias("value"),
                      "n_sources", agree.alias("agree"))


def value_frequencies(extract_lines: DataFrame,
                      id_tag: str = C.RESPONDENT_TAG) -> DataFrame:
    """Respondents per (variable, value text) over the stitched cells, as a codebook table."""
    stitched = by_respondent_and_variable(extract_lines, stitch).where(
        (F.col("variable") != id_tag) & F.col("raw").isNotNull())
    return stitched.groupBy("variable", "raw").agg(F.count(F.lit(1)).alias("n")).select(
        "variable", "raw", C.integer_value("raw").alias("value"), "n")


def respondent_coverage(extract_lines: DataFrame) -> DataFrame:
    """Per respondent id: files holding it, its lines, and id-bearing files missing it."""
    hdr = X.headers(extract_lines)
    kept = X.kept_lines(extract_lines, hdr).where(F.col("id_pos") > 0)
    per = kept.groupBy("row_id", "file").agg(F.count(F.lit(1)).alias("n"))
    per_id = per.groupBy("row_id").agg(F.count(F.lit(1)).alias("n_files"),
                                       F.sum("n").alias("n_lines"))
    n_files = hdr.where(F.col("id_pos") > 0).count()
    return per_id.select("row_id", F.col("n_files").cast("bigint").alias("n_files"),
                         F.col("n_lines").cast("bigint").alias("n_lines"),
                         (F.lit(n_files) - F.col("n_files")).cast("bigint").alias("n_missing"))


def unknown_extract_tags(extract_lines: DataFrame, varnames: DataFrame) -> DataFrame:
    """Header fields equal to no stored RNUM with its periods removed."""
    return (X.header_fields(extract_lines)
            .join(stored_tags(varnames).withColumnRenamed("tag", "variable"), "variable",
                  "left_anti")
            .select("file", "pos", "variable"))


def rename_extract_headers(extract_lines: DataFrame, varnames: DataFrame) -> DataFrame:
    """Each header tag's catalogue mnemonic, when exactly one distinct QNAME matches."""
    cand = (varnames.where(F.col("rnum").isNotNull() & F.col("qname").isNotNull())
            .select(C.to_tag("rnum").alias("variable"), "qname").distinct()
            .groupBy("variable").agg(F.count(F.lit(1)).alias("n"),
                                     F.min("qname").alias("q")))
    return X.header_fields(extract_lines).join(cand, "variable", "left").select(
        "file", "pos", "variable",
        F.when(F.col("n") == 1, F.col("q")).alias("qname"),
        F.coalesce("n", F.lit(0)).cast("int").alias("n_candidates"))


def select_tagset_cells(tagset_files: DataFrame, extract_lines: DataFrame,
                        path: str) -> DataFrame:
    """Cells of every extract whose header tag is among the tags of tagset file ``path``."""
    tags = read_tagsets(tagset_files.where(F.col("path") == path)).select(
        F.col("tag").alias("variable")).distinct()
    hdr = X.headers(extract_lines)
    chosen = (hdr.select("file", F.posexplode("tags").alias("pos", "variable"))
              .join(tags, "variable", "left_semi")
              .groupBy("file").agg(F.sort_array(F.collect_list("pos")).alias("pos")))
    return X.select_positions(X.kept_lines(extract_lines, hdr), chosen)


def extract_tagset_check(extract_lines: DataFrame, extract_receipts: DataFrame,
                         tagset_files: DataFrame) -> DataFrame:
    """Requested tags missing from each extract's header, and header tags nobody requested."""
    hdr = X.headers(extract_lines).select(
        "file", "tags", "n_columns", C.download_job("file").alias("job"))
    receipts = (extract_receipts.select(C.job_id("body").alias("job"), "name")
                .where(F.col("job").isNotNull())
                .groupBy("job").agg(F.min("name").alias("name")))
    sets = tagset_files.select(F.col("path").alias("tagset_path"),
                               C.strip_extension("path").alias("name"))
    link = (hdr.select("file", "job", "n_columns").join(receipts, "job", "left")
            .join(sets, "name", "left")
            .groupBy("file", "job", "n_columns").agg(F.min("tagset_path").alias("tagset_path")))
    req = (read_tagsets(tagset_files).select(F.col("path").alias("tagset_path"), "tag")
           .distinct())
    file_tags = link.select("file", "tagset_path").join(req, "tagset_path").select("file", "tag")
    file_head = hdr.select("file", F.explode("tags").alias("tag")).distinct()
    both = file_tags.withColumn("r", F.lit(True)).join(
        file_head.withColumn("h", F.lit(True)), ["file", "tag"], "full")
    counts = both.groupBy("file").agg(
        F.count_if(F.col("r").isNotNull()).alias("n_requested"),
        F.count_if(F.col("r").isNotNull() & F.col("h").isNull()).alias("n_missing"),
        F.count_if(F.col("h").isNotNull() & F.col("r").isNull()).alias("n_extra"))
    return link.join(counts, "file", "left").select(
        "file", "job", "tagset_path",
        F.coalesce("n_requested", F.lit(0)).cast("bigint").alias("n_requested"),
        F.col("n_columns").cast("bigint").alias("n_header"),
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce("n_extra", F.lit(0)).cast("bigint").alias("n_extra"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the stored tables as views), used by the tests.

# Headers, kept data lines and their cells, as the extract jobs read them.
EXTRACT_CELLS_CTE = """
WITH h0 AS (
  SELECT file, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l
  FROM extract_lines WHERE line_no = 0),
h AS (SELECT DISTINCT file, string_split(CASE WHEN ends_with(l, chr(13))
                                              THEN left(l, length(l) - 1) ELSE l END, ',') AS tags
      FROM h0),
d AS (SELECT file, line_no, string_split(CASE WHEN ends_with(line, chr(13))
                                              THEN left(line, length(line) - 1) ELSE line END,
                                         ',') AS f
      FROM extract_lines WHERE line_no > 0),
k AS (SELECT d.file, d.line_no, d.f, h.tags, list_position(h.tags, 'A0000100') AS idp
      FROM d JOIN h ON h.file = d.file WHERE len(d.f) = len(h.tags)),
c0 AS (SELECT file, line_no, tags, idp, f, unnest(f) AS r, generate_subscripts(f, 1) AS i FROM k),
cells AS (
  SELECT file, line_no, CAST(i - 1 AS INTEGER) AS pos, tags[i] AS variable,
         CASE WHEN idp > 0 THEN (CASE WHEN f[idp] LIKE '"%"' AND length(f[idp]) >= 2
                                      THEN substr(f[idp], 2, length(f[idp]) - 2)
                                      ELSE f[idp] END) END AS row_id,
         idp,
         CASE WHEN r LIKE '"%"' AND length(r) >= 2 THEN substr(r, 2, length(r) - 2) ELSE r END
           AS raw
  FROM c0),
cv AS (SELECT *, CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN TRY_CAST(raw AS BIGINT) END
                   AS value FROM cells),
hf AS (SELECT file, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos,
              unnest(tags) AS variable FROM h)
"""

READ_EXTRACT_CELLS_SQL = EXTRACT_CELLS_CTE + """
SELECT file, line_no, row_id, pos, variable, raw, value FROM cv
"""

_PROFILE_CTE = """
, s AS (SELECT file, pos, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_invalid,
               min(value) AS min_value, max(value) AS max_value FROM cv GROUP BY file, pos),
p AS (SELECT hf.file, hf.pos, hf.variable, coalesce(s.n, 0) AS n,
             coalesce(s.n_invalid, 0) AS n_invalid, s.min_value, s.max_value
      FROM hf LEFT JOIN s ON s.file = hf.file AND s.pos = hf.pos)
"""

PROFILE_COLUMNS_SQL = EXTRACT_CELLS_CTE + _PROFILE_CTE + "SELECT * FROM p"

_TYPED = EXTRACT_CELLS_CTE + _PROFILE_CTE + """
, ty AS (SELECT *, CASE WHEN n = 0 OR n_invalid > 0 THEN 'not_integer'
                        WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'ok'
                        ELSE 'overflow' END AS status,
                CASE WHEN n = 0 OR n_invalid > 0 THEN NULL
                     WHEN min_value >= -128 AND max_value <= 127 THEN '<b'
                     WHEN min_value >= -32768 AND max_value <= 32767 THEN '<h'
                     WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN '<l'
                END AS dtype
         FROM p)
"""

PLAN_DTYPES_SQL = _TYPED + """
SELECT file, pos, variable, status, dtype,
       CASE dtype WHEN '<b' THEN 'tinyint' WHEN '<h' THEN 'smallint' WHEN '<l' THEN 'int' END
         AS spark_type,
       CASE WHEN dtype IS NOT NULL THEN '{"dtype":"' || dtype || '"}' END AS meta
FROM ty
"""

NARROW_EXTRACTS_SQL = _TYPED + """
SELECT file, variable, pos, status, dtype,
       CASE dtype WHEN '<b' THEN 'tinyint' WHEN '<h' THEN 'smallint' WHEN '<l' THEN 'int' END
         AS spark_type,
       CASE WHEN status <> 'not_integer' THEN min_value END AS min_value,
       CASE WHEN status <> 'not_integer' THEN max_value END AS max_value
FROM ty
"""

DTYPE_SUMMARY_SQL = _TYPED + """
SELECT file, status, dtype, count(*) AS n_columns FROM ty GROUP BY file, status, dtype
"""

STITCH_EXTRACTS_SQL = EXTRACT_CELLS_CTE + """
, src AS (SELECT row_id, variable, raw FROM cells WHERE idp > 0 AND pos <> idp - 1)
SELECT row_id, variable, CASE WHEN min(raw) = max(raw) THEN min(raw) END AS raw,
       CASE WHEN min(raw) = max(raw) AND regexp_full_match(min(raw), '-?[0-9]+')
            THEN TRY_CAST(min(raw) AS BIGINT) END AS value,
       CAST(count(*) AS INTEGER) AS n_sources, min(raw) = max(raw) AS agree
FROM src GROUP BY row_id, variable
"""

VALUE_FREQUENCIES_SQL = EXTRACT_CELLS_CTE + """
, src AS (SELECT row_id, variable, raw FROM cells WHERE idp > 0 AND pos <> idp - 1),
st AS (SELECT row_id, variable, CASE WHEN min(raw) = max(raw) THEN min(raw) END AS raw
       FROM src GROUP BY row_id, variable)
SELECT variable, raw, CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN TRY_CAST(raw AS BIGINT) END
         AS value, count(*) AS n
FROM st WHERE variable <> 'A0000100' AND raw IS NOT NULL GROUP BY variable, raw
"""

RESPONDENT_COVERAGE_SQL = EXTRACT_CELLS_CTE + """
, kl AS (SELECT file, line_no, CASE WHEN f[idp] LIKE '"%"' AND length(f[idp]) >= 2
                                    THEN substr(f[idp], 2, length(f[idp]) - 2) ELSE f[idp] END
                                 AS row_id FROM k WHERE idp > 0),
nf AS (SELECT count(*) AS n FROM h WHERE list_position(tags, 'A0000100') > 0)
SELECT row_id, count(DISTINCT file) AS n_files, count(*) AS n_lines,
       (SELECT n FROM nf) - count(DISTINCT file) AS n_missing
FROM kl GROUP BY row_id
"""

EXTRACT_MANIFEST_SQL = """
WITH h AS (SELECT DISTINCT file, starts_with(line, chr(65279)) AS bom,
                  ends_with(line, chr(13)) AS crlf,
                  string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''),
                                              chr(13) || '$', ''), ',') AS tags
           FROM extract_lines WHERE line_no = 0),
d AS (SELECT file, line,
             len(string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                                   ELSE line END, ',')) AS nf
      FROM extract_lines WHERE line_no > 0),
s AS (SELECT d.file, count(*) AS n_lines, count(*) FILTER (WHERE d.nf <> len(h.tags)) AS n_bad,
             count(*) - count(DISTINCT d.line) AS n_repeated,
             bool_or(starts_with(d.line, '"')) AS quoted
      FROM d JOIN h ON h.file = d.file GROUP BY d.file)
SELECT h.file, CAST(len(h.tags) AS INTEGER) AS n_columns, coalesce(s.n_lines, 0) AS n_lines,
       coalesce(s.n_bad, 0) AS n_bad, coalesce(s.n_repeated, 0) AS n_repeated,
       list_position(h.tags, 'A0000100') > 0 AS has_id, h.bom, h.crlf,
       coalesce(s.quoted, false) AS quoted
FROM h LEFT JOIN s ON s.file = h.file
"""

EXTRACT_BAD_LINES_SQL = """
WITH h AS (SELECT DISTINCT file,
                  len(string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''),
                                                  chr(13) || '$', ''), ',')) AS expected
           FROM extract_lines WHERE line_no = 0),
d AS (SELECT file, line_no, line,
             len(string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                                   ELSE line END, ',')) AS n_fields
      FROM extract_lines WHERE line_no > 0)
SELECT d.file, d.line_no, CAST(d.n_fields AS INTEGER) AS n_fields,
       CAST(h.expected AS INTEGER) AS expected, d.line
FROM d JOIN h ON h.file = d.file WHERE d.n_fields <> h.expected
"""

UNKNOWN_EXTRACT_TAGS_SQL = EXTRACT_CELLS_CTE + """
SELECT file, pos, variable FROM hf
WHERE variable NOT IN (SELECT replace(rnum, '.', '') FROM varnames WHERE rnum IS NOT NULL)
"""

RENAME_EXTRACT_HEADERS_SQL = EXTRACT_CELLS_CTE + """
, q AS (SELECT replace(rnum, '.', '') AS variable, count(DISTINCT qname) AS n, min(qname) AS q
        FROM varnames WHERE rnum IS NOT NULL AND qname IS NOT NULL GROUP BY 1)
SELECT hf.file, hf.pos, hf.variable, CASE WHEN q.n = 1 THEN q.q END AS qname,
       CAST(coalesce(q.n, 0) AS INTEGER) AS n_candidates
FROM hf LEFT JOIN q ON q.variable = hf.variable
"""
