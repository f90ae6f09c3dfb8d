"""Parsing rules of tree pages, listings, download listings and status polls."""

import datetime as dt

import pyarrow as pa
import pytest

from harvestframe.functions import documents as D
from harvestframe.sources import responses as R

T0 = dt.datetime(2014, 1, 1)

# Made-up responses for the tests below.
TREE_PAGE = ('{"id": 10.0, "desc": "root", "count": 0, "nodes": ['
             '{"label": "Housing & \\"Rent\\"", "id": 11.0, "count": 6000, "hasChildren": true},'
             '{"label": "Sant\\u00e9", "id": 12345678.0, "count": 2, "hasChildren": false}]}')

LISTING = """<DATA>
  <TABLEOPTIONS><MODE>ID</MODE></TABLEOPTIONS>
  <ROW value="A00001.00">
    <RNUM>A00001.00</RNUM><RNUM>SECOND</RNUM><QNAME>VISITS</QNAME>
    <TITLE><![CDATA[ VISITS & <CALLS> ]]></TITLE><YEAR>XRND</YEAR><DATA/>
  </ROW>
  <ROW value="A00002.00">
    <RNUM>A00002.00</RNUM><QNAME>SLEEP</QNAME><TITLE/><YEAR>2001</YEAR><DATA/>
  </ROW>
</DATA>"""


def responses(spark, rows):
    return spark.createDataFrame(
        [(k, b, e, T0) for k, b, e in rows],
        "key string, body string, error string, fetched_at timestamp_ntz")


def test_tree_page_uses_requested_key_and_integer_ids(spark):
    df = responses(spark, [("0", TREE_PAGE, None)])
    rows = R.parse_categories(df).orderBy("pos").collect()
    assert [(r.parent, r.id, r.label, r.has_children, r.declared_count) for r in rows] == [
        ("0", "11", 'Housing & "Rent"', True, 6000),
        ("0", "12345678", "Santé", False, 2)]


def test_tree_audit_labels(spark):
    df = responses(spark, [
        ("a", TREE_PAGE, None), ("b", '{"nodes": []}', None), ("c", None, "HTTP 502"),
        ("d", "<html>oops</html>", None), ("e", '{"children": []}', None),
        ("f", '{"nodes": [', None), ("g", '[1, 2]', None), ("h", '{"nodes": []} junk', None)])
    got = {r.key: (r.status, r.n_nodes) for r in R.audit_tree_responses(df).collect()}
    assert got == {"a": ("ok", 2), "b": ("empty", 0), "c": ("fetch_error", None),
                   "d": ("malformed", None), "e": ("unexpected_shape", None),
                   "f": ("malformed", None), "g": ("unexpected_shape", None),
                   "h": ("malformed", None)}


def test_listing_keeps_spaces_first_child_and_nulls(spark):
    df = responses(spark, [("12345678", LISTING, None)])
    rows = R.parse_variables(df).orderBy("pos").collect()
    assert [(r.category, r.pos, r.rnum, r.qname, r.title, r.year) for r in rows] == [
        ("12345678", 0, "A00001.00", "VISITS", " VISITS & <CALLS> ", "XRND"),
        ("12345678", 1, "A00002.00", "SLEEP", None, "2001")]


def test_listing_audit_labels(spark):
    missing_year = "<DATA><ROW><RNUM>A</RNUM><QNAME>Q</QNAME><TITLE>T</TITLE></ROW></DATA>"
    empty_rnum = "<DATA><ROW><RNUM/><QNAME>Q</QNAME><TITLE>T</TITLE><YEAR>1</YEAR></ROW></DATA>"
    wrapped = ("<DATA><ROWS><ROW><RNUM>A</RNUM><QNAME>Q</QNAME><TITLE>T</TITLE><YEAR>1</YEAR>"
               "</ROW></ROWS></DATA>")
    df = responses(spark, [
        ("ok", LISTING, None), ("err", "<ERROR>x</ERROR>", None), ("empty", "<DATA/>", None),
        ("bad", "<DATA><ROW>", None), ("miss", missing_year, None), ("blank", empty_rnum, None),
        ("wrap", wrapped, None), ("fail", None, "HTTP 503"), ("junk", "<DATA/>trailing", None)])
    got = {r.key: (r.status, r.n_rows) for r in R.audit_listing_responses(df).collect()}
    assert got == {"ok": ("ok", 2), "err": ("server_error", None), "empty": ("empty", 0),
                   "bad": ("malformed", None), "miss": ("missing_field", 1),
                   "blank": ("missing_field", 1), "wrap": ("unexpected_shape", None),
                   "fail": ("fetch_error", None), "junk": ("malformed", None)}


def test_download_rows_parse_dates_and_keep_order(spark):
    body = ("<DATA><ROW><DATE>2013-11-11 05:46:16</DATE><STUDY>S</STUDY><NAME>n1</NAME>"
            "<LINK><![CDATA[./../downloads/J/a.zip]]></LINK><SIZE>3.1M</SIZE></ROW>"
            "<ROW><DATE/><NAME>n2</NAME><LINK>x</LINK></ROW></DATA>")
    rows = R.parse_downloads(responses(spark, [("J", body, None)])).orderBy("pos").collect()
    assert [(r.pos, r.date, r.name, r.link, r.size) for r in rows] == [
        (0, dt.datetime(2013, 11, 11, 5, 46, 16), "n1", "./../downloads/J/a.zip", "3.1M"),
        (1, None, "n2", "x", None)]


def test_status_poll_audit(spark):
    polls = spark.createDataFrame([
        ("j", T0, T0, '{"status_response": {"message": "", "name": "n", "state": "S", '
                      '"job": "j"}}'),
        ("j", T0, T0, '{"status_response":{"job":"k","name":"n","state":"A","message":"m"}}'),
        ("j", T0, T0, '{"status_response":{"job":"j","name":"n","message":"m"}}'),
        ("j", T0, T0, None), ("j", T0, T0, "<html/>"), ("j", T0, T0, '{"status_response":')],
        "job string, polled_at timestamp_ntz, arrived_at timestamp_ntz, body string")
    got = sorted((r.status, r.other_job) for r in R.audit_status_polls(polls).collect())
    assert got == sorted([("ok", False), ("ok", True), ("missing_field", False),
                          ("missing_body", False), ("malformed", False), ("malformed", False)])
    parsed = R.parse_job_status(polls).collect()
    assert len(parsed) == 3
    assert {r.message for r in parsed} == {"", "m"}


def test_json_must_be_one_complete_value(spark):
    # Made-up bodies; only the last three are one valid JSON value.
    bodies = ['{"nodes":[]}}', '{"nodes":[]} {"x":1}', "12 abc", "1,2", "1],[2", '{"a":1}],[{"b":2}',
              "", "[1", "12", ' {"nodes": []} ', '{"nodes":[], "nodes":[]}']
    df = responses(spark, [(str(i), b, None) for i, b in enumerate(bodies)])
    got = {int(r.key): r.status for r in R.audit_tree_responses(df).collect()}
    assert [got[i] for i in range(8)] == ["malformed"] * 8
    assert (got[8], got[9], got[10]) == ("unexpected_shape", "empty", "empty")


def test_second_sixty_is_no_date(spark):
    from harvestframe.functions.columns import listing_date

    df = spark.createDataFrame([("2014-01-01 00:00:60",), ("2014-01-01 00:00:59",)], "t string")
    assert [r[0] for r in df.select(listing_date("t")).collect()] == [
        None, dt.datetime(2014, 1, 1, 0, 0, 59)]


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_repeated_keys_are_valid_in_any_session(spark, allowed):
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, allowed)
    try:
        pages = ['{"nodes":[],"nodes":[]}', '{"nodes":[{"id":1.0,"id":2.0,"label":"a","hasChildren":true}]}',
                 '{"nodes":[],"nodes":7}', '{"nodes":[],"nodes":[]} x', '{"nodes":[]}, {"a":1}', "[1", None]
        rows = spark.createDataFrame([(p,) for p in pages], "body string").select(D.tree_page("body").alias("p"))
        found = [(r.p.is_json, r.p.nodes and [tuple(n) for n in r.p.nodes]) for r in rows.collect()]
        assert found == [(True, []), (True, [("a", 2.0, None, True)]), (True, None), (False, None),
                         (False, None), (False, None), (False, None)]
        polls = ['{"status_response":{"job":"j","name":"n","state":"A","state":"S","message":null}}',
                 '{"status_response":{},"status_response":{"state":"S"}}', '{"status_response":1,"a":1,"a":2}']
        rows = spark.createDataFrame([(p,) for p in polls], "body string") \
            .select(D.status_response("body").alias("s"))
        found = [(r.s.readable, r.s.complete, r.s.state) for r in rows.collect()]
        assert found == [(True, True, "S"), (True, False, "S"), (False, False, None)]
    finally:
        spark.conf.set(setting, before)


def test_rows_of_many_listings_are_handed_over_in_parts():
    # A made-up listing, repeated until one batch holds several times what is parsed at once.
    listing = "<DATA>" + "<ROW><RNUM>A00001.00</RNUM><TITLE>Visits</TITLE></ROW>" * 2_000 + "</DATA>"
    bodies = [listing, None, "<DATA/>"] * 40
    kind = pa.struct([("n_rows", pa.int32()), ("rows", pa.list_(pa.struct([("rnum", pa.string())])))])
    parts = list(D._xml_parser("ROW", ["RNUM"], kind)(iter([pa.array(bodies)])))
    assert [n for part in parts for n in part.field("n_rows").to_pylist()] == [2_000, None, 0] * 40
    most = (D.PARSED_AT_ONCE // len(listing) + 1) * 2_000
    assert len(parts) > 3 and max(len(part.field("rows").flatten()) for part in parts) <= most
