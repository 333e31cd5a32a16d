"""Test streaming jobs with out-of-order input, many micro-batches and failures around commits."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cutline.jobs import JOBS
from cutline.sinks import versions
from cutline.sinks.destination import Destination
from cutline.storage import touch
from cutline.streaming.deliveries import deduplicate_stream
from tests import made_up, plain
from tests.comparison import assert_same_rows, get_reference_rows

STREAMED_TABLES = ["student_requests", "pool_updates", "workbook_files", "score_pages"]
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def cutoff_uploads(data_dir):
    headers = ["院校名称", "专业名称", "投档分"]
    uploads = made_up.read_rows(data_dir, "workbook_files")
    cutoff_files = [upload for upload in uploads if upload["file_kind"] == "cutoffs"]
    valid_files = [
        {**upload, "rows": sheet.under(*headers)}
        for upload in cutoff_files
        if (sheet := plain.parse_sheet(upload["body"]))
        and set(headers) <= set(sheet.headers.values())
    ]
    rows = [
        (
            upload["file_name"],
            row_no,
            upload["file_id"],
            upload["area_id"],
            upload["exam_year"],
        )
        + (upload["track"], school, major, plain.whole(score))
        for upload in plain.get_latest_records(
            valid_files, ["file_name"], ["uploaded_at", "file_id"]
        )
        for row_no, (school, major, score) in upload["rows"].items()
    ]
    return rows, len(cutoff_files) - len(valid_files)


def histograms(data_dir):
    pages = [
        p
        for p in made_up.read_rows(data_dir, "score_pages")
        if p["layout"] == "two_track"
    ]
    valid_pages = [page for page in pages if plain.validate_page(page)[0] == "ok"]
    bins = [
        (page["url"], *bin_key, page["page_id"], n_candidates)
        for page in plain.get_latest_records(
            valid_pages, ["url"], ["fetched_at", "page_id"]
        )
        for bin_key, n_candidates in plain.compute_histogram(page).items()
    ]
    return bins, len(pages) - len(valid_pages)


def shortlists(data_dir):
    statuses = [row[2] for row in get_reference_rows(data_dir, "request_validation")]
    n_invalid = sum(status not in ("ok", "no_pool") for status in statuses)
    return get_reference_rows(data_dir, "stream_request_shortlists"), n_invalid


def get_expected_outcome(job_name, data_dir):
    """Return the job's expected final rows and quarantined row count."""
    outcome_builders = {
        "stream_cutoff_workbooks": cutoff_uploads,
        "stream_score_histograms": histograms,
        "stream_request_shortlists": shortlists,
    }
    if job_name in outcome_builders:
        return outcome_builders[job_name](data_dir)
    return get_reference_rows(data_dir, job_name), 0


def write_input_batches(source_dir, data_dir, parts):
    """Split each table into four parts and write ``parts``, backdating part n by n months."""
    for table in STREAMED_TABLES:
        rows = made_up.read_rows(source_dir, table)
        random.Random(3).shuffle(rows)
        for part in parts:
            path = Path(data_dir, f"{table}.parquet", f"{part}.parquet")
            made_up.write_rows(path, table, rows[part::4])
            os.utime(path, (0, (made_up.START - timedelta(days=30 * part)).timestamp()))


def stop_before_commit(session, marker):
    raise InterruptedError


def stop_after_commit(session, marker):
    touch(session, marker)
    raise InterruptedError


@pytest.fixture(scope="module")
def stopped_runs(spark, awkward_dir, tmp_path_factory):
    """Run the jobs concurrently with three failures each; return (result, destination) futures."""
    commit_hooks = {}

    def run_with_failures(name, folder):
        session = spark.newSession()
        to = Destination(session, str(folder / "published"))
        pool = made_up.read_rows(awkward_dir, "programme_pool")
        data_dir = made_up.write_tables(folder / "arrivals", programme_pool=pool)

        def run_job(commit_hook):
            commit_hooks[session] = commit_hook
            return JOBS[name](session, data_dir, batch_bytes=1, to=to)

        write_input_batches(awkward_dir, data_dir, [0])
        run_job(touch)
        write_input_batches(awkward_dir, data_dir, [1, 2, 3])
        for failing_hook in (stop_before_commit, stop_after_commit, stop_after_commit):
            with pytest.raises(StreamingQueryException):
                run_job(failing_hook)
        return run_job(touch), to

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as executor:
        patch.setattr(
            versions,
            "touch",
            lambda session, marker: commit_hooks[session](session, marker),
        )
        return {
            name: executor.submit(
                run_with_failures, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", ["stream_cutoff_workbooks", "stream_score_histograms"])
def test_document_streams_match_reference_on_sample_data(
    spark, sample_dir, settings, name
):
    settings("spark.sql.shuffle.partitions", "16")
    assert_same_rows(
        JOBS[name](spark, sample_dir), get_expected_outcome(name, sample_dir)[0]
    )


def test_state_is_checkpointed_and_session_is_unchanged(spark, awkward_dir, to):
    original_conf = spark.conf.getAll
    JOBS["stream_request_load"](spark, awkward_dir, to=to)
    assert list(Path(to.uri).rglob("*.changelog"))
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_salted_deduplication_runs_in_jvm_before_final_shuffle(spark, capsys):
    deduplicate_stream(spark.readStream.format("rate").load(), "value").explain()
    _, id_stage, salted_stage = (plan := capsys.readouterr().out).split("Exchange")
    assert (
        "_salt" in salted_stage.splitlines()[0]
        and "_salt" not in id_stage.splitlines()[0]
    )
    assert "Arrow" not in plan
    events_df = deduplicate_stream(
        spark.range(30_000).selectExpr("least(id, 5) AS id"), "id"
    )
    assert_same_rows(events_df, zip(range(6)))
