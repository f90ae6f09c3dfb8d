"""Request files ("tagsets"): ranking RNUMs, cutting batches, reading and checking files.

The global ranking is the one place that needs a total order over the whole catalogue. It is
a range-partitioned sort (Spark samples the boundaries), a count per sorted partition, and an
offset added to each row's position within its partition; no step moves all rows into one
partition, and only the per-partition counts (one number per partition) reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestframe.functions import columns as C


def global_rank(df: DataFrame, order_col: str | list[str], tiebreak: list[str] | None = None,
                n_partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (0, 1, 2, ... without gaps) in ascending binary order of ``order_col``
    (one column or a list, compared left to right).

    Equal values take consecutive ranks in no promised order. ``tiebreak`` columns are hashed
    into a secondary sort key so that one heavily repeated value spreads over several range
    partitions instead of landing in one.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [order_col] if isinstance(order_col, str) else list(order_col)
    salt = F.xxhash64(*[F.col(c) for c in tiebreak]) if tiebreak else F.lit(0)
    parted = (df.withColumn("_salt", salt)
              .repartitionByRange(n, *[F.col(k) for k in keys], F.col("_salt"))
              .sortWithinPartitions(*keys, "_salt")
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    counts = {r["_pid"]: r["count"] for r in parted.groupBy("_pid").count().collect()}
    offsets, total = [], 0
    for pid in range(max(counts.keys(), default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return parted.withColumn("rank", offset + local).drop("_salt", "_pid", "_mid")


def _require_rnum(varnames: DataFrame) -> DataFrame:
    message = F.lit("a stored variable has a null rnum; request lists cannot be built")
    return varnames.where(F.when(F.col("rnum").isNull(), F.raise_error(message))
                          .otherwise(F.lit(True)))


def ordered_tags(varnames: DataFrame) -> DataFrame:
    """Every stored row ranked by RNUM (sorted before periods are removed), with its tag."""
    ranked = global_rank(_require_rnum(varnames).select("rnum", "qname", "category"), "rnum",
                         tiebreak=["qname", "category"])
    return ranked.select("rank", "rnum", C.to_tag("rnum").alias("tag"))


def assign_batches(ordered: DataFrame, size: int = C.TAGSET_SIZE) -> DataFrame:
    """Consecutive batches of ``size`` ranked tags, numbered from 0."""
    return ordered.select(
        F.expr(f"rank div {size}").alias("batch"),
        (F.col("rank") % F.lit(size)).cast("int").alias("pos"), "tag")


def tagset_bodies(batches: DataFrame, suffix: str = "SVY24", sep: str = "\n") -> DataFrame:
    """One row per batch: file name, tag count and the file text (no trailing separator).

    A batch holds at most ``size`` tags, so gathering one batch into one row is bounded.
    """
    agg = batches.groupBy("batch").agg(
        F.sort_array(F.collect_list(F.struct("pos", "tag"))).alias("t"))
    return agg.select(
        "batch",
        F.concat(F.lit("tagset-"), F.col("batch").cast("string"), F.lit("." + suffix))
        .alias("file_name"),
        F.size("t").cast("int").alias("n_tags"),
        F.array_join(F.transform("t", lambda x: x["tag"]), sep).alias("body"))


def read_tagsets(tagset_files: DataFrame) -> DataFrame:
    """One row per requested tag of each file: path, position among kept lines, tag."""
    return (tagset_files.select("path", F.posexplode(C.tag_pieces("body")).alias("pos", "tag"))
            .select("path", F.col("pos").cast("int").alias("pos"), "tag"))


def stored_tags(varnames: DataFrame) -> DataFrame:
    """Distinct tags (RNUMs without periods) of the stored catalogue."""
    return (varnames.where(F.col("rnum").isNotNull())
            .select(C.to_tag("rnum").alias("tag")).distinct())


def audit_tagset_files(tagset_files: DataFrame, varnames: DataFrame) -> DataFrame:
    """Per file: tags, blank lines, padded and repeated tags, unknown tags and CRLF use."""
    pieces = F.split(F.col("body"), "\n", -1)
    lines = F.when(F.col("body").endswith(F.lit("\n")),
                   F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    exploded = tagset_files.select("path", F.explode(lines).alias("raw")).select(
        "path", F.col("raw").endswith(F.lit("\r")).alias("cr"),
        C.strip_cr("raw").alias("line"))
    exploded = exploded.withColumn("tag", C.trim_ws("line"))
    per_file = exploded.groupBy("path").agg(
        F.count_if(F.col("tag") != "").alias("n_tags"),
        F.count_if(F.col("tag") == "").alias("n_blank"),
        F.count_if((F.col("tag") != "") & (F.col("tag") != F.col("line"))).alias("n_padded"),
        F.count_distinct(F.when(F.col("tag") != "", F.col("tag"))).alias("n_distinct"),
        F.bool_or("cr").alias("crlf"))
    distinct_tags = exploded.where(F.col("tag") != "").select("path", "tag").distinct()
    unknown = (distinct_tags.join(stored_tags(varnames), "tag", "left_anti")
               .groupBy("path").agg(F.count(F.lit(1)).alias("n_unknown")))
    files = tagset_files.select("path")
    return (files.join(per_file, "path", "left").join(unknown, "path", "left")
            .select("path",
                    F.coalesce("n_tags", F.lit(0)).cast("bigint").alias("n_tags"),
                    F.coalesce("n_blank", F.lit(0)).cast("bigint").alias("n_blank"),
                    F.coalesce("n_padded", F.lit(0)).cast("bigint").alias("n_padded"),
                    (F.coalesce("n_tags", F.lit(0)) - F.coalesce("n_distinct", F.lit(0)))
                    .cast("bigint").alias("n_repeated"),
                    F.coalesce("n_unknown", F.lit(0)).cast("bigint").alias("n_unknown"),
                    F.coalesce("crlf", F.lit(False)).alias("crlf")))


def tagset_coverage(tagset_files: DataFrame, varnames: DataFrame) -> DataFrame:
    """Stored RNUMs no file requests ('unrequested') and requested tags nobody stores ('unknown')."""
    requested = read_tagsets(tagset_files).select("tag").distinct()
    stored = (varnames.where(F.col("rnum").isNotNull()).select("rnum").distinct()
              .withColumn("tag", C.to_tag("rnum")))
    unrequested = stored.join(requested, "tag", "left_anti").select(
        F.lit("unrequested").alias("kind"), "tag", "rnum")
    unknown = requested.join(stored.select("tag").distinct(), "tag", "left_anti").select(
        F.lit("unknown").alias("kind"), "tag", F.lit(None).cast("string").alias("rnum"))
    return unrequested.unionByName(unknown)


def describe_tagset_variables(tagset_files: DataFrame, varnames: DataFrame) -> DataFrame:
    """Catalogue rows for every tag of every file; unmatched tags keep one row of nulls."""
    tags = read_tagsets(tagset_files)
    cat = (varnames.where(F.col("rnum").isNotNull())
           .select(C.to_tag("rnum").alias("tag"), "rnum", "qname", "category", "title", "year"))
    return tags.join(cat, "tag", "left").select(
        "path", "pos", "tag", "rnum", "qname", "category", "title", "year")


def grouped_batches(rows: DataFrame, group: str, size: int = C.TAGSET_SIZE) -> DataFrame:
    """Request batches cut separately for each value of ``group``, numbered from 0 in each.

    One distributed rank over (group, rnum) orders everything; each group's first rank,
    from a small per-group aggregate, turns it into a rank within the group.
    """
    ranked = global_rank(_require_rnum(rows).select(group, "rnum", "qname", "category"),
                         [group, "rnum"], tiebreak=["qname", "category"])
    ranked = ranked.persist()
    starts = ranked.groupBy(group).agg(F.min("rank").alias("_first"))
    local = ranked.join(starts, group).select(
        group, (F.col("rank") - F.col("_first")).alias("r"), C.to_tag("rnum").alias("tag"))
    return local.select(group, F.expr(f"r div {size}").alias("batch"),
                        (F.col("r") % F.lit(size)).cast("int").alias("pos"), "tag")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the stored tables as views), used by the tests.

ORDERED_TAGS_SQL = """
SELECT row_number() OVER (ORDER BY rnum) - 1 AS rank, rnum, replace(rnum, '.', '') AS tag
FROM varnames
"""

ASSIGN_BATCHES_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY rnum) - 1 AS rank, replace(rnum, '.', '') AS tag
           FROM varnames)
SELECT rank // 5000 AS batch, CAST(rank % 5000 AS INTEGER) AS pos, tag FROM r
"""

TAGSET_BODIES_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY rnum) - 1 AS rank, replace(rnum, '.', '') AS tag
           FROM varnames)
SELECT rank // 5000 AS batch, 'tagset-' || CAST(rank // 5000 AS VARCHAR) || '.SVY24' AS file_name,
       CAST(count(*) AS INTEGER) AS n_tags, string_agg(tag, chr(10) ORDER BY rank) AS body
FROM r GROUP BY rank // 5000
"""

# Lines of every request file: split on LF, one trailing CR removed, outer white space trimmed.
_TAGSET_LINES = """
WITH s AS (SELECT path, body, string_split(body, chr(10)) AS parts FROM tagset_files),
p AS (SELECT path, body, len(parts) AS n_parts, unnest(parts) AS raw,
             generate_subscripts(parts, 1) AS i FROM s),
l AS (SELECT path, i, n_parts, body, ends_with(raw, chr(13)) AS cr,
             CASE WHEN ends_with(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END
               AS line FROM p),
t AS (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS tag FROM l)
"""

READ_TAGSETS_SQL = _TAGSET_LINES + """
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY i) - 1 AS INTEGER) AS pos, tag
FROM t WHERE tag <> ''
"""

TAGSET_COVERAGE_SQL = _TAGSET_LINES + """
, req AS (SELECT DISTINCT tag FROM t WHERE tag <> ''),
st AS (SELECT DISTINCT rnum, replace(rnum, '.', '') AS tag FROM varnames WHERE rnum IS NOT NULL)
SELECT 'unrequested' AS kind, tag, rnum FROM st WHERE tag NOT IN (SELECT tag FROM req)
UNION ALL
SELECT 'unknown', tag, CAST(NULL AS VARCHAR) FROM req WHERE tag NOT IN (SELECT tag FROM st)
"""

DESCRIBE_TAGSET_VARIABLES_SQL = _TAGSET_LINES + """
, k AS (SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY i) - 1 AS INTEGER) AS pos,
               tag FROM t WHERE tag <> ''),
v AS (SELECT replace(rnum, '.', '') AS tag, rnum, qname, category, title, year FROM varnames
      WHERE rnum IS NOT NULL)
SELECT k.path, k.pos, k.tag, v.rnum, v.qname, v.category, v.title, v.year
FROM k LEFT JOIN v ON v.tag = k.tag
"""

AUDIT_TAGSET_FILES_SQL = _TAGSET_LINES + """
, kept AS (SELECT * FROM t WHERE NOT (i = n_parts AND ends_with(body, chr(10)))),
st AS (SELECT DISTINCT replace(rnum, '.', '') AS tag FROM varnames WHERE rnum IS NOT NULL),
f AS (SELECT path, count(*) FILTER (WHERE tag <> '') AS n_tags,
             count(*) FILTER (WHERE tag = '') AS n_blank,
             count(*) FILTER (WHERE tag <> '' AND tag <> line) AS n_padded,
             count(*) FILTER (WHERE tag <> '') - count(DISTINCT tag) FILTER (WHERE tag <> '')
               AS n_repeated,
             coalesce(bool_or(cr), false) AS crlf
      FROM kept GROUP BY path),
u AS (SELECT path, count(DISTINCT tag) AS n_unknown FROM kept
      WHERE tag <> '' AND tag NOT IN (SELECT tag FROM st) GROUP BY path)
SELECT tf.path, coalesce(f.n_tags, 0) AS n_tags, coalesce(f.n_blank, 0) AS n_blank,
       coalesce(f.n_padded, 0) AS n_padded, coalesce(f.n_repeated, 0) AS n_repeated,
       coalesce(u.n_unknown, 0) AS n_unknown, coalesce(f.crlf, false) AS crlf
FROM tagset_files tf LEFT JOIN f ON f.path = tf.path LEFT JOIN u ON u.path = tf.path
"""
