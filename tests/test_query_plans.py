"""Test the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from itertools import takewhile

import pytest

from cutline.jobs import JOBS
from tests.comparison import assert_matches_definition


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name):
        JOBS[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "enrichment_coverage",
        "cutoff_rank_nearest",
        "tuition_outliers",
    ],
)
def test_plan_has_no_cartesian_join_broadcast_or_python_udf(plan_of, settings, name):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search("Cartesian|Broadcast|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name", ["reach_and_safety_counts", "programme_demand", "equivalent_scores"]
)
def test_sweep_line_jobs_use_no_joins(plan_of, name):
    assert "Join" not in plan_of(name)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("top_schools_per_major")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("subject_choice_coverage")
    assert "EqualTo(plan_type,非定向)" in plan
    assert "note" not in re.search("ReadSchema.*", plan)[0]


@pytest.mark.parametrize(
    "name",
    ["enriched_plans"],
)
def test_no_input_is_scanned_more_than_twice_with_hot_keys(
    spark, awkward_dir, as_if_large, name
):
    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        history = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (history.apply(i) for i in reversed(range(history.size())))

    baseline_id = next((run.executionId() for run in iter_executions()), -1)
    assert_matches_definition(JOBS[name](spark, awkward_dir), awkward_dir, name)
    runs = takewhile(lambda run: run.executionId() > baseline_id, iter_executions())
    # The description includes both the initial and final plans. Column IDs distinguish the scans.
    scan_pattern = (
        rf"(Output .*)\nBatched: .*\nLocation: .*{awkward_dir}/(\w+)\.parquet"
    )
    scans_per_plan = [
        set(re.findall(scan_pattern, run.physicalPlanDescription())) for run in runs
    ]
    scan_counts = Counter(table for scans in scans_per_plan for _, table in scans)
    assert 0 < max(scan_counts.values()) <= 2, scan_counts
