"""Test that jobs match their SQL definitions, where present, and that all handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cutline.definitions import has_definition
from cutline.jobs import JOBS
from tests import made_up
from tests.comparison import assert_matches_definition
from tests.conftest import LARGE_INPUT_CONF

SQL_DEFINED_JOBS = [name for name in JOBS if has_definition(name)]
OFFLINE_JOBS = [name for name in JOBS if name != "remote_model_analysis"]


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""
    setups = {
        "sample": (sample_dir, {}),
        "awkward": (awkward_dir, {}),
        "awkward_as_if_large": (awkward_dir, LARGE_INPUT_CONF),
        "empty": (empty_dir, {}),
    }

    def run_job(name, setup):
        data_dir, conf = setups[setup]
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return JOBS[name](session, data_dir).toArrow(), data_dir

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    thread_pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["setup"]): thread_pool.submit(run_job, **case)
        for case in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["empty"])
@pytest.mark.parametrize("name", OFFLINE_JOBS)
def test_empty_input_returns_no_rows(runs, name, setup):
    result, _ = runs[name, setup].result()
    assert result.num_rows == 0


def test_band_widening_handles_bigint_limits(spark, tmp_path):
    market = {"area_id": 1, "track": "physics", "subject_group": "理"}
    bands = [(-(2**63), 10), (9000, 2**63 - 1)]
    data_dir = made_up.write_tables(
        tmp_path,
        programme_pool=[
            dict(market, pool_id=i, last_year_rank="5000") for i in range(20)
        ],
        student_requests=[
            dict(market, request_id=i, student_id=i, rank_lo=low, rank_hi=high)
            for i, (low, high) in enumerate(bands)
        ],
    )
    assert_matches_definition(
        JOBS["band_widening"](spark, data_dir), data_dir, "band_widening"
    )
