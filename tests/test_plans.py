"""Physical-plan checks: no cartesian or nested-loop joins anywhere, Python only where intended,
and scans of the raw tables read only the columns a job needs."""

import re

import pytest

from seatwise.operators.profiles import current_versions, typed_profiles
from seatwise.plans import chronology
from seatwise.plans.registry import jobs
from seatwise.plans.tenure import ProfileJobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PYTHON_ALLOWED = {"roster_html_rows", "roster_table", "roster_unmatched", "roster_profile_reconcile",
                  "seeded_lanes", "lane_inference", "lane_coverage", "lane_snapshot",
                  "seat_successions", "succession_conflicts", "seat_lineages", "chronology_name_search",
                  "cycle_lanes", "chronology_profile_match", "tenure_dataset", "publish_reports"}


JOBS = jobs()


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_and_python_only_where_intended(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), name


def _shuffled_columns(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    return re.findall(r"\(\d+\) Exchange\s+Input \[\d+\]: \[(.*)\]", plan)


def test_bodies_are_not_shuffled(spark, small_dir):
    parsed = ProfileJobs(spark, small_dir).parsed
    found = [current_versions(typed_profiles(parsed, keep_positions=True))]
    found += [JOBS[name](spark, small_dir) for name in (
        "profile_ingest", "profile_quarantine", "profile_revision_log", "profile_quality_report")]
    for df in found:
        shuffled = _shuffled_columns(df)
        assert shuffled and not any(re.search(r"\b(body|doc)#", columns) for columns in shuffled)


def test_scan_prunes_columns(spark, small_dir):
    df = chronology.word_font_census(spark, small_dir)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "page_words" in line]
    assert scan and all("ReadSchema: struct<doc_id:bigint,font_name:string,font_size:double>" in s
                        for s in scan)


def test_periods_are_made_from_positions_once(spark, small_dir):
    jobs = ProfileJobs(spark, small_dir)
    for table in (jobs.periods, jobs.calendar):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in ("Generate", "Window", "Exchange"))
