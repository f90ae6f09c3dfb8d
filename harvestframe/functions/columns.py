"""Scalar ``Column`` expressions shared by the operators. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host and servlet path of the survey service; request URLs and archive links start here.
SERVICE_BASE = "svc.example/inv/servlet1"
# Query string of a variable listing request; the leaf id follows it.
LISTING_QUERY = "?get=Results&criteria=TREENODE%7CEQ%7C"
# Tag of the respondent id column of an extract.
RESPONDENT_TAG = "A0000100"
# Most variables one listing can return; larger leaves answer with an ERROR document.
LISTING_LIMIT = 5000
# Tags per request file.
TAGSET_SIZE = 5000

# Narrow signed integer types, tried in order: (dtype code, Spark type, lowest, highest).
INT_WIDTHS = [
    ("<b", "tinyint", -128, 127),
    ("<h", "smallint", -32768, 32767),
    ("<l", "int", -2147483648, 2147483647),
]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_tag(rnum: str | Column) -> Column:
    """An RNUM without its periods, the form request files and extract headers use."""
    return F.replace(col_(rnum), F.lit("."), F.lit(""))


def node_id(x: str | Column) -> Column:
    """A float node id (``12345678.0``) as integer text (``12345678``)."""
    return col_(x).cast("double").cast("bigint").cast("string")


def job_id(body: str | Column) -> Column:
    """The job id of a submission receipt: the text after a leading ``job:``, else null."""
    b = col_(body)
    return F.when(b.startswith(F.lit("job:")), F.substring(b, 5, 1 << 30))


def download_job(file: str | Column) -> Column:
    """The job whose archive an extract file comes from: the segment after ``downloads/``."""
    job = F.regexp_extract(col_(file), r"(?:^|/)downloads/([^/]+)", 1)
    return F.when(job != "", job)


def strip_extension(path: str | Column) -> Column:
    """Drop the last period and everything after it (a name without a period stays)."""
    return F.regexp_replace(col_(path), r"\.[^.]*\z", "")


def absolute_link(link: str | Column, base: str = SERVICE_BASE) -> Column:
    """Resolve a relative archive link against the service base and prefix ``https://``.

    The base's last segment counts as a directory. ``.`` segments are dropped, ``..`` removes
    the segment before it, and empty segments (repeated slashes) collapse. Null stays null.
    """
    full = F.concat(F.lit(base.rstrip("/") + "/"), col_(link))
    stack = F.aggregate(
        F.split(full, "/"),
        F.array().cast("array<string>"),
        lambda acc, seg: F.when((seg == "") | (seg == "."), acc)
        .when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.array_append(acc, seg)),
    )
    return F.when(col_(link).isNotNull(), F.concat(F.lit("https://"), F.array_join(stack, "/")))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_(ts))


def epoch_millis(ts: str | Column) -> Column:
    """Whole milliseconds since 1970-01-01 00:00:00 of a zoneless timestamp read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, col_(ts))
    return F.floor(micros / F.lit(1000)).cast("bigint")


LISTING_DATE = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def listing_date(text: str | Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a zoneless timestamp; null if empty or invalid.

    Built from its parts, so the session time zone (and its daylight-saving gaps) never
    shifts the wall-clock time.
    """
    t = col_(text)
    part = [F.regexp_extract(t, LISTING_DATE, i).cast("int") for i in range(1, 7)]
    ok = F.coalesce(t.rlike(LISTING_DATE), F.lit(False))
    return F.when(ok, F.try_make_timestamp_ntz(*part))


def listing_request_url(leaf_id: str | Column, base: str = SERVICE_BASE) -> Column:
    """The listing request of one leaf category."""
    return F.concat(F.lit("https://" + base + LISTING_QUERY), col_(leaf_id))


def poll_request_url(job: str | Column, millis: str | Column, base: str = SERVICE_BASE) -> Column:
    """The status request of one job, stamped with epoch milliseconds."""
    return F.concat(F.lit("https://" + base + "?job="), col_(job),
                    F.lit("&event=progress&cmd=extract&_="), col_(millis).cast("string"))


def int_width(lo: str | Column, hi: str | Column) -> tuple[Column, Column]:
    """The narrowest signed type holding ``[lo, hi]``: (dtype code, Spark type), null if none."""
    lo_, hi_ = col_(lo), col_(hi)
    dtype = F.lit(None).cast("string")
    stype = F.lit(None).cast("string")
    for code, spark_type, low, high in reversed(INT_WIDTHS):
        fits = (lo_ >= F.lit(low)) & (hi_ <= F.lit(high))
        dtype = F.when(fits, F.lit(code)).otherwise(dtype)
        stype = F.when(fits, F.lit(spark_type)).otherwise(stype)
    return dtype, stype


def dtype_json(code: str | Column) -> Column:
    """A dtype code as the metadata object ``{"dtype": code}``; null stays null."""
    c = col_(code)
    return F.when(c.isNotNull(), F.to_json(F.struct(c.alias("dtype"))))


def is_integer_text(raw: str | Column) -> Column:
    """True when the text is ``-?[0-9]+`` and fits a signed 64-bit integer."""
    r = col_(raw)
    return F.coalesce(r.rlike(r"\A-?[0-9]+\z") & r.try_cast("bigint").isNotNull(), F.lit(False))


def integer_value(raw: str | Column) -> Column:
    """Text as bigint when it is ``-?[0-9]+`` and fits 64 bits, else null."""
    r = col_(raw)
    return F.when(r.rlike(r"\A-?[0-9]+\z"), r.try_cast("bigint"))


def strip_cr(s: str | Column) -> Column:
    """Remove one trailing carriage return."""
    c = col_(s)
    return F.when(c.endswith(F.lit("\r")), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_bom(s: str | Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    c = col_(s)
    return F.when(c.startswith(F.lit("\ufeff")), F.substring(c, 2, 1 << 30)).otherwise(c)


def unquote(s: str | Column) -> Column:
    """Remove one pair of surrounding double quotes."""
    c = col_(s)
    quoted = c.startswith(F.lit('"')) & c.endswith(F.lit('"')) & (F.length(c) >= 2)
    return F.when(quoted, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def split_lines(body: str | Column) -> Column:
    """Split text on LF, removing one trailing CR from each piece (LF and CRLF read alike)."""
    return F.transform(F.split(col_(body), "\n", -1), lambda p: strip_cr(p))


def tag_pieces(body: str | Column) -> Column:
    """Request-file tags: lines trimmed of outer white space, empty ones skipped, in order."""
    trimmed = F.transform(split_lines(body), lambda p: trim_ws(p))
    return F.filter(trimmed, lambda p: p != "")


def trim_ws(s: str | Column) -> Column:
    """Trim outer Unicode white space."""
    return F.regexp_replace(col_(s), r"(?U)\A\s+|\s+\z", "")
