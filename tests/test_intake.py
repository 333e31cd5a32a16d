"""Test ingestion of a workbook directory and a site list into the tables read by downstream jobs."""

import os

import pytest

from cutline.plans.crawl import score_page_fetch
from cutline.plans.intake import workbook_intake
from cutline.plans.pool_workbooks import pool_workbook_load
from cutline.schemas import UPLOAD_HEADERS
from cutline.sinks.destination import Destination
from cutline.sources.documents import PAGES, UPLOADS, DocumentTable
from cutline.streaming.document_feed import stream_cutoff_workbooks
from tests import made_up
from tests.comparison import assert_same_rows
from tests.made_up import drop

POOL_FILE_PATH = "13/2023_pool_物理.xlsx"


def make_pool_workbook(*ranks):
    rows = [["0012", "甲大学", "01", "数学", rank] for rank in ranks]
    return made_up.make_workbook([list(UPLOAD_HEADERS["pool"].values()), *rows])


def test_parses_workbook_metadata_from_file_path(spark, to):
    misnamed = ["notes.xlsx", "13/old/2024_plan.xlsx", "13/2023_ranks_化学.xlsx"]
    for name in [
        "13/2024_plan.XLSX",
        "7/2023_ranks_历史.xlsx",
        "7/2023_ranks.xlsx",
        *misnamed,
    ]:
        drop(to.uri, name, name.encode())
    drop(to.uri, "7/2024_plan.xlsx", b"")
    drop(to.uri, "7/a %20#?.xls", b"")
    expected = [
        ("13/2024_plan.XLSX", "new", 1, 13, 2024, "plan", None),
        ("7/2023_ranks_历史.xlsx", "new", 2, 7, 2023, "ranks", "history"),
        ("7/2023_ranks.xlsx", "misnamed", None, 7, 2023, "ranks", None),
        ("7/2024_plan.xlsx", "empty", None, 7, 2024, "plan", None),
        ("7/a %20#?.xls", "not_xlsx", *[None] * 5),
        *[(name, "misnamed", *[None] * 5) for name in misnamed],
    ]
    assert_same_rows(workbook_intake(spark, to.uri, to=to), expected)
    stored = dict(UPLOADS.read(spark, to.uri).select("file_id", "body").collect())
    assert stored == {file_id: name.encode() for name, _, file_id, *_ in expected[:2]}


@pytest.mark.parametrize("output", [".", "elsewhere"])
def test_appends_uploads_alongside_single_file_table(
    spark, tmp_path, monkeypatch, output
):
    def make_cutoff_workbook(score):
        return made_up.make_workbook(
            [list(UPLOAD_HEADERS["cutoffs"].values()), ["甲大学", "数学", score]]
        )

    old_file = "1/2023_cutoffs_物理.xlsx"
    new_file = "2/2023_cutoffs_物理.xlsx"
    upload = {
        "file_id": 1,
        "file_name": old_file,
        "file_kind": "cutoffs",
        "uploaded_at": made_up.START,
    }
    upload["body"] = make_cutoff_workbook(500)
    data_dir = made_up.write_tables(tmp_path, workbook_files=[upload])
    drop(data_dir, old_file, upload["body"])
    drop(data_dir, new_file, make_cutoff_workbook(600))
    destination = Destination(spark, str(tmp_path / output))

    report_df = workbook_intake(spark, data_dir, to=destination).select(
        "file_name", "status", "file_id"
    )
    assert_same_rows(report_df, [(old_file, "unchanged", None), (new_file, "new", 2)])
    loaded_df = stream_cutoff_workbooks(spark, destination.uri).select(
        "file_id", "cutoff_score"
    )
    assert_same_rows(loaded_df, [(1, 500), (2, 600)])

    monkeypatch.delattr(DocumentTable, "with_bodies")
    monkeypatch.delattr(DocumentTable, "read")
    assert_same_rows(
        workbook_intake(spark, data_dir, to=destination).select("status"),
        [("unchanged",)] * 2,
    )


def test_rejects_file_id_conflict_between_source_and_destination(spark, tmp_path, to):
    drop(tmp_path, POOL_FILE_PATH, make_pool_workbook(1))
    workbook_intake(spark, str(tmp_path), to=to)
    made_up.write_tables(
        tmp_path, workbook_files=[{"file_id": 1, "file_name": "other.xlsx"}]
    )
    with pytest.raises(ValueError, match="file_id"):
        workbook_intake(spark, str(tmp_path), to=to)


def test_crawl_is_seeded_from_site_list(spark, tmp_path, to):
    # These are dummy URLs.
    urls = ["https://a.example/scores", "https://b.example/scores"]
    sites_path = tmp_path / "sites.csv"
    for n_sites in (1, 2):
        lines = [f"{url},13,2024,headed" for url in urls[:n_sites]]
        sites_path.write_text("\n".join(["url,area_id,exam_year,layout", *lines]))
        responses_df = score_page_fetch(
            spark, to.uri, sites=str(sites_path), fetch=str.encode, to=to
        )
    expected = [(2, urls[0], False), (3, urls[1], True)]
    assert_same_rows(responses_df.select("page_id", "url", "is_changed"), expected)
    assert PAGES.read(spark, to.uri).count() == 3
