"""Estimates from stored summaries against exact counts, and adding files to a store."""

from collections import defaultdict

import pytest
from duckdb_comparison import duck
from survey_tables import data_dir

from harvestframe import tables as T
from harvestframe.operators.extracts import EXTRACT_CELLS_CTE
from harvestframe.plans import extracts

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_shared_respondents_are_close(spark, scale):
    base = data_dir(scale)
    files = defaultdict(set)
    for file, row_id in duck(base).sql(EXTRACT_CELLS_CTE + """
            SELECT h.file, c.row_id FROM h LEFT JOIN (SELECT DISTINCT file, row_id FROM cells) c
            ON c.file = h.file WHERE list_contains(h.tags, 'A0000100')""").fetchall():
        files[file] |= {row_id} - {None}
    found = {tuple(r[:2]): r[2:] for r in extracts.approx_shared_respondents(spark, base).collect()}
    assert found.keys() == {(a, b) for a in files for b in files if a < b}
    for (a, b), estimates in found.items():
        a, b = files[a], files[b]
        for estimate, exact in zip(estimates, (a | b, a & b, a - b, b - a), strict=True):
            assert estimate >= 0 and abs(estimate - len(exact)) <= 0.05 * len(a | b)
