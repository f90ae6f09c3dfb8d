"""Extract reading, typing boundaries, quarantine and typed writes on made-up files."""

import pytest

from harvestframe.operators import extracts as Q
from harvestframe.sources import extracts as X

BOUNDARY = [
    "b,h_lo,h_hi,h,l_lo,l_hi,l,x_lo,x_hi,blank,fraction,text",
    "-128,-129,0,-32768,-32769,0,-2147483648,-2147483649,0,1,1,1",
    "127,0,128,32767,0,32768,2147483647,0,2147483648,,1.0,x",
]


def lines(spark, files):
    rows = [(f, i, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_type_boundaries(spark):
    plan = Q.plan_dtypes(lines(spark, {"f.csv": BOUNDARY})).orderBy("pos").collect()
    got = [r.dtype if r.status == "ok" else r.status for r in plan]
    assert got == ["<b", "<h", "<h", "<h", "<l", "<l", "<l", "overflow", "overflow",
                   "not_integer", "not_integer", "not_integer"]
    assert plan[0].meta == '{"dtype":"<b"}' and plan[7].meta is None


def test_header_bom_crlf_quotes_and_bad_lines(spark):
    df = lines(spark, {"d/J/a.csv": ["\ufeffA0000100,B1\r", '"7","-3"\r', "8", "9,5", "9,5"],
                       "d/K/b.csv": ["B1,A0000100", "4,7"]})
    cells = sorted((r.file, r.line_no, r.row_id, r.pos, r.variable, r.raw, r.value)
                   for r in X.read_extract_cells(df).collect())
    assert cells == [("d/J/a.csv", 1, "7", 0, "A0000100", "7", 7),
                     ("d/J/a.csv", 1, "7", 1, "B1", "-3", -3),
                     ("d/J/a.csv", 3, "9", 0, "A0000100", "9", 9),
                     ("d/J/a.csv", 3, "9", 1, "B1", "5", 5),
                     ("d/J/a.csv", 4, "9", 0, "A0000100", "9", 9),
                     ("d/J/a.csv", 4, "9", 1, "B1", "5", 5),
                     ("d/K/b.csv", 1, "7", 0, "B1", "4", 4),
                     ("d/K/b.csv", 1, "7", 1, "A0000100", "7", 7)]
    bad = [(r.line_no, r.n_fields, r.expected) for r in X.bad_lines(df).collect()]
    assert bad == [(2, 1, 2)]
    man = {r.file: (r.n_columns, r.n_lines, r.n_bad, r.n_repeated, r.has_id, r.bom, r.crlf,
                    r.quoted) for r in X.extract_manifest(df).collect()}
    assert man["d/J/a.csv"] == (2, 4, 1, 1, True, True, True, True)
    stitched = {(r.row_id, r.variable): (r.raw, r.n_sources, r.agree)
                for r in Q.stitch_extracts(df).collect()}
    assert stitched == {("7", "B1"): (None, 2, False), ("9", "B1"): ("5", 2, True)}
    cover = {r.row_id: (r.n_files, r.n_lines, r.n_missing)
             for r in Q.respondent_coverage(df).collect()}
    assert cover == {"7": (2, 2, 0), "9": (1, 2, 1)}


def test_respondents_with_many_lines_are_stitched_alike(spark, monkeypatch):
    df = lines(spark, {"a.csv": ["A0000100,B1", "7,1", "7,1", "7,1", "9,5"],
                       "b.csv": ["C1,A0000100", "4,7"]})
    expected = sorted(map(tuple, Q.stitch_extracts(df).collect()))
    monkeypatch.setattr(Q, "HOT_LINES", 2)
    assert sorted(map(tuple, Q.stitch_extracts(df).collect())) == expected
    assert expected == [("7", "B1", "1", 1, 3, True), ("7", "C1", "4", 4, 1, True),
                        ("9", "B1", "5", 5, 1, True)]


def test_files_with_different_headers_keep_their_names(spark):
    df = lines(spark, {"a.csv": ["X,Y", "1,2"], "b.csv": ["Y,X", "3,4"]})
    got = sorted((r.file, r.variable, r.value) for r in X.read_extract_cells(df).collect())
    assert got == [("a.csv", "X", 1), ("a.csv", "Y", 2), ("b.csv", "X", 4), ("b.csv", "Y", 3)]


def test_wide_file_profile(spark):
    n_cols, n_rows = 5000, 200
    header = ",".join(f"V{i}" for i in range(n_cols))
    body = [",".join(str((r * i) % 40000 - 5) for i in range(n_cols)) for r in range(n_rows)]
    df = lines(spark, {"wide.csv": [header] + body})
    prof = {r.pos: (r.n, r.n_invalid, r.min_value, r.max_value)
            for r in Q.profile_columns(df).collect()}
    assert len(prof) == n_cols
    for i in (0, 1, 4999):
        vals = [(r * i) % 40000 - 5 for r in range(n_rows)]
        assert prof[i] == (n_rows, 0, min(vals), max(vals))


def test_strict_plan_fails_on_unfit_column(spark):
    with pytest.raises(Exception, match="fits no integer type"):
        Q.plan_dtypes(lines(spark, {"f.csv": BOUNDARY}), strict=True).collect()
