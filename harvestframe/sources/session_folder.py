"""Request files and unpacked extracts as they lie in a folder, read into the stored tables' form.

Extracts have headers of their own, so they can't be read as one CSV table. They are read as lines, and
each file's lines are numbered from its header on, however many tasks read parts of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestframe.operators.tagsets import read_tagsets
from harvestframe.session import scratch_path
from harvestframe.sources import extracts as X
from harvestframe.sources.typed_extracts import write_bad_lines


def _path_below(spark: SparkSession, folder: str) -> Column:
    """The path of the file a row comes from, relative to ``folder``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    depth = len(system.makeQualified(root).toUri().getPath().rstrip("/")) + 2
    # A plus sign stands for itself in a path, not for a blank.
    path = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")
    return F.substring(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), depth, 2**31 - 1)


def read_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as a row: ``path`` and ``body``."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(_path_below(spark, folder).alias("path"), F.col("value").alias("body"))


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``: ``file``, ``line_no`` (0 is the header), ``line``.

    The lines are stored once in the shared scratch folder with their order in the part that one task
    read. Then the parts of a file are counted, which gives each line its number in the file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n")
    path = scratch_path(spark, "extract-lines")
    lines.select(_path_below(spark, folder).alias("file"), F.col("_metadata.file_block_start").alias("part"),
                 F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("file", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")) \
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return stored.join(parts, ["file", "part"]).select(
        "file", (F.col("before") + F.col("at") - F.col("first")).alias("line_no"), "line")


def load_session_folder(spark: SparkSession, requests: str, extracts: str, dest: str) -> DataFrame:
    """One row per tag of each request file below ``requests`` and header field of each extract below
    ``extracts``: ``path, pos, tag, n_lines, n_integers, total``.

    The last three are an extract field's data lines, integer cells and their sum, null for requests.
    Data lines whose field count differs from their header's don't count; they are stored below ``dest``.
    """
    lines = read_extract_files(spark, extracts)
    write_bad_lines(lines, dest)
    headers = X.headers(lines)
    sums = X.cells(X.kept_lines(lines, headers)).groupBy("file", "pos").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("value").alias("n_integers"),
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    fields = headers.select("file", F.posexplode("tags").alias("pos", "tag")).join(
        sums, ["file", "pos"], "left")
    zero = F.lit(0).cast("long")
    columns = fields.select(
        F.col("file").alias("path"), "pos", "tag", F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_integers", zero).alias("n_integers"),
        F.coalesce("total", zero.cast("decimal(38,0)")).alias("total"))
    return columns.unionByName(read_tagsets(read_request_files(spark, requests)), allowMissingColumns=True)
