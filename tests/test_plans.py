"""Physical plan checks: Python only where a document must be parsed, no single-partition
steps over full inputs, and filters pushed into the Parquet scans."""

import re

import pytest

from harvestframe.plans import catalogue, extracts, jobs, tagsets, tree
from survey_tables import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

JVM_ONLY = {
    "pending_categories": catalogue.pending_categories,
    "duplicate_rnums": catalogue.duplicate_rnums,
    "walk_tree": tree.walk_tree,
    "rollup_counts": tree.rollup_counts,
    "ordered_tags": tagsets.ordered_tags,
    "write_tagset_files": tagsets.write_tagset_files,
    "profile_columns": extracts.profile_columns,
    "stitch_extracts": extracts.stitch_extracts,
    "completed_jobs": jobs.completed_jobs,
    "job_state_changes": jobs.job_state_changes,
    "job_timeline": jobs.job_timeline,
    "crawl_category_tree": tree.crawl_category_tree,
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def fresh_plan(spark, job):
    """The plan of a job as written, not reading tables cached by earlier jobs."""
    spark.catalog.clearCache()
    return plan_text(job(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_and_no_single_partition(spark, name):
    text = plan_text(JVM_ONLY[name](spark, data_dir("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES), text
    assert "SinglePartition" not in text, text


def test_xml_jobs_parse_each_body_once(spark):
    for job in (catalogue.parse_variables, catalogue.audit_listing_responses,
                jobs.parse_downloads):
        text = plan_text(job(spark, data_dir("sf0.01")))
        assert text.count("ArrowEvalPython") == 1, text


def test_filters_and_columns_reach_the_scan(spark):
    text = fresh_plan(spark, catalogue.pending_categories)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert any("EqualTo(has_children,true)" in p for p in pushed), pushed
    assert "struct<id:string,has_children:boolean>" in schemas, schemas
    assert "struct<category:string>" in schemas, schemas
