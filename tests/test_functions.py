"""Scalar expressions: links, receipts, names, integer widths."""

from pyspark.sql import functions as F

from harvestframe.functions import columns as C


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_absolute_link_treats_last_base_segment_as_directory(spark):
    got = one_col(spark, ["./../downloads/J/a.zip", "downloads//J/./a.zip", "../d/x.zip", None],
                  C.absolute_link)
    assert got == ["https://svc.example/inv/downloads/J/a.zip",
                   "https://svc.example/inv/servlet1/downloads/J/a.zip",
                   "https://svc.example/inv/d/x.zip", None]


def test_job_id_takes_text_after_first_prefix(spark):
    assert one_col(spark, ["job:a:job:b", "oops", None, "job:"], C.job_id) == [
        "a:job:b", None, None, ""]


def test_strip_extension(spark):
    assert one_col(spark, ["a.b.c", "abc", "d/t-0.X", "sets/x/topic-1.SVY24"],
                   C.strip_extension) == ["a.b", "abc", "d/t-0", "sets/x/topic-1"]


def test_integer_value_bounds(spark):
    vals = ["12", "-5", "12.5", "NA", "", "9223372036854775807", "9223372036854775808", " 1"]
    assert one_col(spark, vals, C.integer_value) == [
        12, -5, None, None, None, 9223372036854775807, None, None]


def test_int_width_boundaries(spark):
    df = spark.createDataFrame([(-128, 127), (-129, 0), (0, 128), (-32768, 32767), (-32769, 0),
                                (0, 2147483647), (-2147483649, 0), (0, 2147483648)],
                               "lo bigint, hi bigint")
    dtype, stype = C.int_width("lo", "hi")
    got = [(r[0], r[1]) for r in df.select(dtype, stype).collect()]
    assert got == [("<b", "tinyint"), ("<h", "smallint"), ("<h", "smallint"),
                   ("<h", "smallint"), ("<l", "int"), ("<l", "int"), (None, None), (None, None)]


def test_tag_pieces_read_lf_and_crlf_alike(spark):
    df = spark.createDataFrame([("A1\nA2",), ("A1\r\nA2\r\n",), (" A1 \n\n\tA2\r\n",)], "b string")
    got = [r[0] for r in df.select(C.tag_pieces("b")).collect()]
    assert got == [["A1", "A2"]] * 3


def test_epoch_millis_and_poll_url(spark):
    df = spark.createDataFrame([("2014-03-31 22:36:24.016352",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    assert df.select(C.epoch_millis("t")).first()[0] == 1396305384016


def test_listing_date_ignores_session_time_zone(spark):
    import datetime as dt

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["2014-03-09 02:30:00", "2013-02-30 01:00:00", "", "x",
                              "2013-11-11 05:46:16", None], C.listing_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2014, 3, 9, 2, 30), None, None, None,
                   dt.datetime(2013, 11, 11, 5, 46, 16), None]
