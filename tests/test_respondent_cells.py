"""Cells outnumber lines by thousands, so they must be cut, summed up and paired where they lie."""

import pytest

from harvestframe.operators import extracts as Q

FILES = {"a.csv": ["A0000100,B1,B2,C3", "7,1,2,5", "8,1,-1,6", "9,3,x,7"],
         "b.csv": ["B2,A0000100,B4", "2,7,4", "3,8,1"]}
VARNAMES = [("B1", "SIZE_2001", "2001"), ("B2", "SIZE_2002", "2002"), ("B4", "SIZE_2004", "2004"),
            ("C3", "SEX", "XRND")]


@pytest.fixture
def tables(spark):
    rows = [(f, i, line) for f, ls in FILES.items() for i, line in enumerate(ls)]
    return (spark.createDataFrame(rows, "file string, line_no bigint, line string"),
            spark.createDataFrame([(*v, "t") for v in VARNAMES], "rnum string, qname string, year string, title string"))


def moves_of_cells(df):
    """How often cells, or what is left of them, are shuffled after lines were cut into them."""
    above, counts = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().split("\n"):
        name = line.lstrip(" :+-*()0123456789")
        depth = len(line) - len(name)
        above = [(d, n) for d, n in above if d < depth] + [(depth, name)]
        if name.startswith("Generate posexplode(arrays_zip"):
            counts.append(sum(n.startswith("Exchange") for _, n in above))
    return min(counts)


def test_tasks_follow_the_number_of_cells(tables, monkeypatch):
    few = Q.stitch_extracts(tables[0])
    monkeypatch.setattr(Q, "TASK_CELLS", 1)
    many = Q.stitch_extracts(tables[0])
    assert "REPARTITION_BY_NUM" in many._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def parts_of_cells(lines, monkeypatch):
    """The ``(part, variable, row_id)`` of all cells, if a task takes few cells and one variable or two."""
    monkeypatch.setattr(Q, "TASK_CELLS", 4)
    monkeypatch.setattr(Q, "SLICE_VARIABLES", 1)
    cells = Q.by_respondent_and_variable(lines, lambda cells: cells.groupBy("part", "variable", "row_id").count())
    return [tuple(r)[:3] for r in cells.collect()]


def test_a_task_sums_up_few_variables_of_many_respondents(spark, monkeypatch):
    tags = [f"B{i}" for i in range(12)]
    lines = [",".join(["A0000100", *tags])] + [",".join([str(i)] + ["1"] * 12) for i in range(8)]
    rows = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(lines)],
                                 "file string, line_no bigint, line string")
    found = parts_of_cells(rows, monkeypatch)
    assert len(found) == len(set(found)) == 12 * 8
    variables = {part: {v for p, v, _ in found if p == part} for part, _, _ in found}
    assert max(map(len, variables.values())) < 12
    # One respondent's line is shared out too.
    assert len({part for part, _, row_id in found if row_id == "3"}) > 1
