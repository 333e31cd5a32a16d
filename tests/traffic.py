"""Helpers to collect Spark shuffle metrics and build a synthetic cohort with long shortlists."""

from collections import Counter
from contextlib import contextmanager
from itertools import takewhile

from tests import made_up

N_STUDENTS, N_PROGRAMMES = 100, 200
N_MATCHES = N_STUDENTS * N_PROGRAMMES


@contextmanager
def traffic(spark):
    """Yield a counter of shuffled ``rows`` and ``bytes`` and ``stored`` rows, populated on exit."""
    context, metrics = spark._jsc.sc(), Counter()

    def iter_latest_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
        return (stages.apply(i) for i in range(stages.size()))

    baseline_id = next((stage.stageId() for stage in iter_latest_stages()), -1)
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_id, iter_latest_stages()
    ):
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )
        metrics.update(stored=stage.outputRecords())


def write_wide_cohort(folder) -> str:
    """Write a dataset where every student's rank band matches every programme; return its path."""
    market = {"area_id": 1, "track": "physics", "subject_group": "理"}
    band = {
        "student_rank": 50,
        "rank_lo": 0,
        "rank_hi": 400,
        "submitted_at": made_up.START,
    }
    pool = [
        dict(
            market,
            pool_id=n,
            plan_id=n,
            major_name=f"专业{n}",
            last_year_rank=str(n + 1),
        )
        for n in range(N_PROGRAMMES)
    ]
    requests = [
        dict(market, **band, request_id=n, student_id=n) for n in range(N_STUDENTS)
    ]
    plan_fields = {
        "plan_type": "非定向",
        "batch": "本科批",
        "category": "物理类",
        "school_name": "甲大学",
    }
    return made_up.write_tables(
        folder,
        programme_pool=pool,
        student_requests=requests,
        admission_plans=[dict(row, **plan_fields, exam_year=2023) for row in pool],
        cutoff_scores=[
            dict(row, **plan_fields, exam_year=2022, cutoff_score=600) for row in pool
        ],
        score_ranks=[dict(market, exam_year=2022, score=600, score_rank=70)],
        school_listings=[],
        score_pages=[],
    )


def assert_shuffles_inputs_only(spark, settings, folder, job, expected_count):
    """Assert that ``job`` shuffles only its inputs on a wide cohort with auto-broadcast off."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    with traffic(spark) as metrics:
        assert (
            job(spark, write_wide_cohort(folder)).toArrow().num_rows == expected_count
        )
    assert 0 < metrics["rows"] < N_MATCHES / 2
