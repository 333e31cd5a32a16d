"""Verify the jobs' published output using independent readers."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cutline.plans import (
    enrichment,
    plan_exports,
    pool,
    pool_building,
    requests,
    schools,
)
from tests import plain
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    get_reference_rows,
)

SUBJECTS = {"physics": "物理", "history": "历史"}


def read_published_sheets(folder):
    return {
        name: plain.parse_sheet(body)
        for name, body in plain.read_local_files(folder, ".xlsx").items()
    }


def test_school_workbook_and_table(spark, sample_dir, to):
    n_schools = schools.school_dimension(spark, sample_dir, to=to).count()
    assert_matches_definition(
        to.database.read("school_info"), sample_dir, "school_dimension"
    )
    (sheet,) = read_published_sheets(to.files("school_dimension")).values()
    assert list(sheet.headers.values()) == ["院校名称", "省份", "城市", "学校水平"]
    assert len(sheet.rows) == n_schools


def test_large_school_table_is_split_across_workbooks(spark, awkward_dir, tmp_path, to):
    names = [f"school {n:05d}" for n in range(50_002)]
    listings = pq.read_table(f"{awkward_dir}/school_listings.parquet").take(
        [0] * len(names)
    )
    listings = listings.drop_columns("school_name").append_column(
        "school_name", [names]
    )
    pq.write_table(listings, tmp_path / "school_listings.parquet")
    schools.school_dimension(spark, str(tmp_path), to=to)
    sheets = read_published_sheets(to.files("school_dimension"))
    row_counts = {name: len(sheet.rows) for name, sheet in sheets.items()}
    assert row_counts == {"院校_说明表.xlsx": 50_000, "院校_说明表.more/2.xlsx": 2}


def test_error_lists_missing_school_columns(spark, awkward_dir, tmp_path):
    listings = pq.read_table(f"{awkward_dir}/school_listings.parquet")
    pq.write_table(
        listings.drop(["school_code", "is_211"]), tmp_path / "school_listings.parquet"
    )
    with pytest.raises(ValueError, match="school_code, is_211"):
        schools.school_dimension(spark, str(tmp_path))


def test_enriched_plans_have_a_workbook_per_area_year_and_track(spark, awkward_dir, to):
    rows = enrichment.enriched_plans(spark, awkward_dir, to=to).collect()
    sheets = read_published_sheets(to.files("enriched_plans"))
    assert {name: len(sheet.rows) for name, sheet in sheets.items()} == Counter(
        f"{row.area_id}/{row.exam_year}_{SUBJECTS[row.track]}_招生计划_更新.xlsx"
        for row in rows
    )
    assert all(
        list(sheet.headers.values())[-2:] == ["投档分", "位次"]
        for sheet in sheets.values()
    )
    for track in SUBJECTS:
        plan_ids = [(row.plan_id,) for row in rows if row.track == track]
        assert_same_rows(to.database.read(f"{track}_plan").select("plan_id"), plan_ids)


@pytest.mark.parametrize(
    "job, pattern, last",
    [
        (
            enrichment.track_plans,
            "{}/{}_{}_招生计划.xlsx",
            {"学校水平": "school_level"},
        ),
        (
            pool_building.pool_from_plans,
            "{}/{}_pool_{}.xlsx",
            {"去年提档位次": "last_year_rank"},
        ),
    ],
)
def test_plan_workbook_rows_are_sorted_by_plan_id(
    spark, awkward_dir, to, job, pattern, last
):
    columns = {"院校代码": "school_code", "计划数": "seats", **last}
    expected = defaultdict(list)
    for row in job(spark, awkward_dir, to=to).sort("plan_id").collect():
        cells = [
            None if row[name] in ("", None) else str(row[name])
            for name in columns.values()
        ]
        expected[
            pattern.format(row.area_id, row.exam_year, SUBJECTS[row.track])
        ].append(cells)
    sheets = read_published_sheets(to.files(job.__name__))
    actual = {
        name: list(sheet.under(*columns).values()) for name, sheet in sheets.items()
    }
    assert actual == expected


def test_smaller_export_lists_stale_files_and_does_not_read_them(
    spark, awkward_dir, to
):
    plan_exports.plan_workbook_export(spark, awkward_dir, rows_per_book=7, to=to)
    initial_files = plain.read_local_files(to.files("plan_workbook_export"), ".xlsx")
    exported_df = plan_exports.plan_workbook_export(spark, awkward_dir, to=to)
    assert_matches_definition(exported_df, awkward_dir, "plan_workbook_export")
    stale_files = [name for name in initial_files if ".more/" in name]
    assert stale_files
    assert_same_rows(to.stale_files("plan_workbook_export"), zip(stale_files))


def test_export_cannot_exceed_sheet_row_limit(spark, awkward_dir):
    with pytest.raises(ValueError, match="1048575"):
        plan_exports.plan_workbook_export(spark, awkward_dir, rows_per_book=1_048_576)


def test_subject_group_scan_reads_only_its_partition(spark, awkward_dir, to):
    pool.pool_store_by_track(spark, awkward_dir, to=to)
    files = (
        pool.scan_track(spark, to, "文")
        .selectExpr("input_file_name()")
        .distinct()
        .collect()
    )
    assert files and all("/track=history/" in name for (name,) in files)


def test_valid_requests_are_stored_once(spark, awkward_dir, to):
    requests.request_validation(spark, awkward_dir, to=to)
    valid_df = spark.read.parquet(
        to.current("request_validation", "rows", "outcome=usable")
    )
    reference = get_reference_rows(awkward_dir, "request_validation")
    assert_same_rows(
        valid_df.select("request_id"), [row[:1] for row in reference if "ok" in row]
    )
