"""Parsing of response documents into structured columns.

JSON (tree pages, status polls) is parsed in the JVM as a VARIANT with ``try_parse_json``.
XML (variable and download listings) needs exact well-formedness, root-element and first-child
rules that Spark's XML reader does not give: it trims text, ignores the root name and keeps the
last of repeated children. So each XML body is parsed once by the standard-library parser in an
Arrow UDF, which returns only the facts the operators need; exploding and everything after it
runs in the JVM. A batch may hold thousands of listings of thousands of rows each, so the UDF
hands over its rows a few listings at a time.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from harvestframe.functions.columns import col_
from harvestframe.functions.shipping import ship_by_value

ship_by_value(__name__)

# ---------------------------------------------------------------------------------------------
# JSON


def parse_json(body: str | Column) -> Column:
    """The body as a VARIANT, or null when it is not one complete JSON value.

    ``try_parse_json`` stops after the first complete value. So the body is parsed as the only
    element of an array and as the only member of an object; text after its value breaks one.
    """
    b = col_(body)
    item = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), b, F.lit("}")))
    only = F.try_variant_get(item, "$[1]", "variant").isNull()
    return F.when(member.isNotNull() & only, F.try_variant_get(item, "$[0]", "variant"))


def is_json(body: str | Column) -> Column:
    """Whether the body is one complete JSON value, even if an object in it repeats a key.

    Unlike ``parse_json`` this doesn't depend on the session's settings for VARIANT.
    """
    b = col_(body)
    kept = {"columnNameOfCorruptRecord": "bad"}
    member = F.from_json(F.concat(F.lit('{"v":'), b, F.lit("}")), "v string, bad string", kept)
    item = F.from_json(F.concat(F.lit("["), b, F.lit("]")), "array<string>")
    return F.coalesce(member["bad"].isNull() & (F.size(item) == 1), F.lit(False))


def _last_member(body: str | Column, name: str) -> Column:
    """The JSON text of an object's member; of repeated ones, the last counts."""
    return F.when(is_json(body) & _is_object(body), F.from_json(col_(body), f"{name} string")[name])


def json_object(v: Column, path: str = "$") -> Column:
    """The object at ``path`` as ``map<string, variant>``, null if it is absent or not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def _is_object(body: str | Column) -> Column:
    return F.substring(F.btrim(col_(body), F.lit(" \t\r\n")), 1, 1) == "{"


def tree_page(body: str | Column) -> Column:
    """Facts of a tree page: ``struct<is_json, is_object, nodes: array<struct<...>>>``.

    ``nodes`` is null unless the body is a JSON object whose ``nodes`` member is an array.
    Each element carries label, id (double), count and hasChildren, null when absent.
    """
    v = parse_json(body)
    raw_nodes = F.try_variant_get(v, "$.nodes", "array<variant>")
    nodes = F.transform(raw_nodes, lambda e: F.struct(
        F.try_variant_get(e, "$.label", "string").alias("label"),
        F.try_variant_get(e, "$.id", "double").alias("id"),
        F.try_variant_get(e, "$.count", "bigint").alias("count"),
        F.try_variant_get(e, "$.hasChildren", "boolean").alias("hasChildren"),
    ))
    # A body with repeated keys may be no VARIANT, but is valid all the same.
    texts = F.from_json(_last_member(body, "nodes"),
                        "array<struct<label string, id string, count string, hasChildren string>>")
    repeated = F.transform(texts, lambda e: F.struct(
        e["label"].alias("label"), e["id"].try_cast("double").alias("id"),
        e["count"].try_cast("bigint").alias("count"), e["hasChildren"].try_cast("boolean").alias("hasChildren")))
    valid = v.isNotNull() | is_json(body)
    return F.struct(
        valid.alias("is_json"),
        (valid & _is_object(body)).alias("is_object"),
        F.when(v.isNull(), repeated).when(_is_object(body), nodes).alias("nodes"),
    )


def status_response(body: str | Column) -> Column:
    """Facts of a status poll: ``struct<readable, complete, job, name, state, message>``.

    ``readable`` means a JSON object holding an object ``status_response``; ``complete`` that
    this object has all four members. Members are read as text, null when absent.
    """
    v = parse_json(body)
    sr = json_object(v, "$.status_response")
    fields = ["job", "name", "state", "message"]
    # A body with repeated keys may be no VARIANT, but is valid all the same.
    text = F.when(v.isNull(), _last_member(body, "status_response"))
    names = F.when(_is_object(text), F.json_object_keys(text))
    last = F.from_json(text, ", ".join(f"{f} string" for f in fields))
    readable = _is_object(body) & (sr.isNotNull() | names.isNotNull())
    complete = F.lit(True)
    for f in fields:
        complete = complete & F.coalesce(F.map_contains_key(sr, F.lit(f)), F.array_contains(names, f))
    out = [F.coalesce(readable, F.lit(False)).alias("readable"),
           F.coalesce(readable & complete, F.lit(False)).alias("complete")]
    for f in fields:
        out.append(F.when(readable, F.coalesce(F.try_variant_get(sr[f], "$", "string"), last[f])).alias(f))
    return F.struct(*out)


# ---------------------------------------------------------------------------------------------
# XML


def _text(el: ET.Element) -> str | None:
    text = "".join(el.itertext())
    return text if text != "" else None


def _xml_facts(body: str | None, row_tag: str, fields: Sequence[str] | None) -> dict:
    bad = {"wellformed": False, "root": None, "n_rows": None, "nested": None, "rows": None}
    if body is None:
        return bad
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, ValueError):
        return bad
    direct = [c for c in root if c.tag == row_tag]
    n_all = sum(1 for el in root.iter(row_tag)) - (1 if root.tag == row_tag else 0)
    if fields is None:
        return {"wellformed": True, "root": root.tag, "n_rows": len(direct),
                "nested": n_all != len(direct)}
    rows = []
    for r in direct:
        rec = {}
        for f in fields:
            first = r.find(f)
            rec[f.lower()] = None if first is None else _text(first)
            rec["has_" + f.lower()] = first is not None
        rows.append(rec)
    return {"wellformed": True, "root": root.tag, "n_rows": len(direct),
            "nested": n_all != len(direct), "rows": rows}


#: Characters of XML after which a Python worker hands over the rows it has parsed.
PARSED_AT_ONCE = 1 << 20

_SHAPE = [("wellformed", pa.bool_()), ("root", pa.string()), ("n_rows", pa.int32()), ("nested", pa.bool_())]


def _xml_parser(row_tag: str, fields: Sequence[str] | None,
                kind: pa.DataType) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            facts, size = [], 0
            for scalar in bodies:
                body = scalar.as_py()
                facts.append(_xml_facts(body, row_tag, fields))
                size += len(body or "")
                if size >= PARSED_AT_ONCE:
                    yield pa.array(facts, kind)
                    facts, size = [], 0
            yield pa.array(facts, kind)

    return parse


def xml_rows(body: str | Column, fields: Sequence[str], row_tag: str = "ROW") -> Column:
    """Parse XML bodies: ``struct<wellformed, root, n_rows, nested, rows>``.

    ``rows`` holds, for each ``row_tag`` child of the root in document order, the text of the
    first child element of each name in ``fields`` (lower-cased keys; CDATA unwrapped, entities
    decoded, nothing trimmed, an empty element null) and ``has_<name>`` for its presence.
    ``nested`` is true when some ``row_tag`` element is not a direct child of the root.
    """
    names = list(fields)
    row_type = ", ".join(
        [f"{f.lower()}: string" for f in names] + [f"has_{f.lower()}: boolean" for f in names])
    schema = (f"wellformed boolean, root string, n_rows int, nested boolean, "
              f"rows array<struct<{row_type}>>")

    row = pa.struct([(f.lower(), pa.string()) for f in names]
                    + [("has_" + f.lower(), pa.bool_()) for f in names])
    parse = arrow_udf(_xml_parser(row_tag, names, pa.struct([*_SHAPE, ("rows", pa.list_(row))])), schema)

    # Marked non-deterministic so that the optimizer never copies the call into a pushed-down
    # filter: each body is parsed once, in one projection.
    return parse.asNondeterministic()(col_(body))


def xml_root(body: str | Column, row_tag: str = "ROW") -> Column:
    """Parse XML bodies for their shape only: ``struct<wellformed, root, n_rows, nested>``."""

    shape = arrow_udf(_xml_parser(row_tag, None, pa.struct(_SHAPE)),
                      "wellformed boolean, root string, n_rows int, nested boolean")
    return shape.asNondeterministic()(col_(body))


LISTING_FIELDS = ["RNUM", "QNAME", "TITLE", "VARTYPE", "YEAR", "VALIDN", "PREF"]
DOWNLOAD_FIELDS = ["DATE", "STUDY", "NAME", "LINK", "SIZE"]
