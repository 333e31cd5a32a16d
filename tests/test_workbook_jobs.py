from functools import cache
from html import escape

import pyarrow.parquet as pq
import pytest

from cutline.plans import pool_workbooks, refresh, uploads
from cutline.schemas import UPLOAD_HEADERS, UPLOAD_NUMBER_TYPES
from cutline.sources.documents import PAGES, UPLOADS
from tests import made_up, plain
from tests.comparison import assert_same_rows, get_reference_rows, collect_sorted_rows

REFRESH_JOB = "yearly_refresh_from_files"
TRACKS = ["physics", "history"]
REQUIRED_UPLOADS = [("plan", "both")] + [
    (kind, t) for kind in ("schools", "cutoffs", "ranks") for t in TRACKS
]


@cache
def all_uploads(data_dir):
    files = made_up.read_rows(data_dir, "workbook_files")
    return [{**upload, "sheet": plain.parse_sheet(upload["body"])} for upload in files]


def read_latest_uploads(data_dir, **filters):
    latest = plain.get_latest_records(
        all_uploads(data_dir), ["file_name"], ["uploaded_at", "file_id"]
    )
    return [
        upload
        for upload in latest
        if upload["sheet"] and filters.items() <= upload.items()
    ]


def parse_upload_rows(upload):
    headers = UPLOAD_HEADERS[upload["file_kind"]]
    return {
        row_no: {
            name: plain.whole(cell) if name in UPLOAD_NUMBER_TYPES else cell
            for name, cell in zip(headers, cells)
        }
        for row_no, cells in upload["sheet"].under(*headers.values()).items()
    }


def check_required_uploads(data_dir):
    """Yield the key, latest upload, status and missing headers per area and required workbook."""
    files = [
        {**upload, "track": "both"} if upload["file_kind"] == "plan" else upload
        for upload in all_uploads(data_dir)
    ]
    keys = ["area_id", "file_kind", "track"]
    latest = plain.get_latest_records(
        files, keys, ["exam_year", "uploaded_at", "file_id"]
    )
    latest_by_key = {tuple(upload[key] for key in keys): upload for upload in latest}
    for area_id in {upload["area_id"] for upload in files}:
        for kind, track in REQUIRED_UPLOADS:
            upload = latest_by_key.get((area_id, kind, track), {})
            tracks = TRACKS if kind == "schools" else [track]
            sheets = [
                latest_by_key.get((area_id, kind, t), {}).get("sheet") for t in tracks
            ]
            present = {
                header for sheet in sheets if sheet for header in sheet.headers.values()
            }
            missing = ",".join(
                h for h in UPLOAD_HEADERS[kind].values() if h not in present
            )
            if not upload.get("sheet"):
                yield (area_id, kind, track), upload, (
                    "unreadable" if upload else "absent"
                ), None
            else:
                status = "missing_headers" if missing else "ok"
                yield (area_id, kind, track), upload, status, missing or None


def test_extracts_cells_and_quarantines_unreadable_workbooks(spark, data_dir, to):
    files = all_uploads(data_dir)
    expected = [
        (
            upload["file_id"],
            row,
            col,
            sheet.headers.get(col),
            text,
            (row, col) in sheet.numeric,
        )
        for upload in files
        if (sheet := upload["sheet"])
        for row, cells in sheet.rows.items()
        for col, text in cells.items()
    ]
    assert_same_rows(uploads.workbook_cells(spark, data_dir, to=to), expected)
    quarantined_df = spark.read.parquet(
        to.current("workbook_cells", "quarantine")
    ).dropna()
    unreadable_ids = [(upload["file_id"],) for upload in files if not upload["sheet"]]
    assert_same_rows(quarantined_df.select("file_id"), unreadable_ids)


def infer_column_type(sheet, col):
    non_empty = {row: cells[col] for row, cells in sheet.rows.items() if col in cells}
    if sheet.headers[col] in ("院校代码", "专业代码"):
        dtype = "text"
    elif not non_empty:
        dtype = "empty"
    elif any((row, col) not in sheet.numeric for row in non_empty):
        dtype = "text"
    else:
        dtype = (
            "integer"
            if all(float(text).is_integer() for text in non_empty.values())
            else "float"
        )
    return dtype, len(non_empty), len(sheet.rows) - len(non_empty)


def test_column_types(spark, data_dir):
    expected = [
        (upload["file_id"], col, header, *infer_column_type(sheet, col))
        for upload in all_uploads(data_dir)
        if (sheet := upload["sheet"])
        for col, header in sheet.headers.items()
    ]
    assert_same_rows(uploads.workbook_column_types(spark, data_dir), expected)


def test_delivery_check(spark, data_dir, either_size):
    expected = [
        (*key, upload.get("file_id"), status, missing)
        for key, upload, status, missing in check_required_uploads(data_dir)
    ]
    assert_same_rows(uploads.workbook_delivery_check(spark, data_dir), expected)


def test_plan_load_reports_unparsable_cells(spark, data_dir, to):
    plans = read_latest_uploads(data_dir, file_kind="plan")
    expected = [
        (
            upload["file_id"],
            row_no,
            upload["area_id"],
            upload["exam_year"],
            *row.values(),
        )
        for upload in plans
        for row_no, row in parse_upload_rows(upload).items()
    ]
    assert_same_rows(uploads.plan_workbook_load(spark, data_dir, to=to), expected)
    unparsable = [
        (upload["file_id"], row_no, text)
        for upload in plans
        for row_no, cells in upload["sheet"].under("计划数", "学费", "学制").items()
        for text in cells
        if text and plain.whole(text) is None
    ]
    reported_df = spark.read.parquet(
        to.current("plan_workbook_load", "unparsable_cells")
    )
    assert_same_rows(reported_df.select("file_id", "row_no", "cell_text"), unparsable)


def test_pool_reports(spark, data_dir, to):
    def render_report(sheet):
        rows = [
            ("th", sheet.headers),
            *(("td", cells) for cells in sheet.rows.values()),
        ]
        html = "<html><head><title>Report</title></head><body><table border='1'>"
        for tag, cells in rows:
            texts = [escape(cells.get(col, ""), quote=False) for col in sheet.headers]
            html += (
                "<tr>" + "".join(f"<{tag}>{text}</{tag}>" for text in texts) + "</tr>"
            )
        return html + "</table></body></html>"

    expected = [
        (
            upload["file_id"],
            upload["area_id"],
            len(upload["sheet"].rows),
            render_report(upload["sheet"]),
        )
        for upload in read_latest_uploads(data_dir, file_kind="pool", track="physics")
    ]
    assert_same_rows(pool_workbooks.pool_html_report(spark, data_dir, to=to), expected)
    assert plain.read_local_files(to.files("pool_html_report"), ".html") == {
        f"{area_id}/{file_id}.html": html.encode()
        for file_id, area_id, _, html in expected
    }


def test_pool_band_export(spark, data_dir, to):
    pools = read_latest_uploads(data_dir, file_kind="pool", track="history")
    expected = [
        (upload["file_id"], upload["area_id"], row_no, *list(row.values())[:-1], rank)
        for upload in pools
        for row_no, row in parse_upload_rows(upload).items()
        if 40_000 <= (rank := plain.number(row["last_year_rank"]) or 0) <= 50_000
    ]
    assert_same_rows(pool_workbooks.pool_band_export(spark, data_dir, to=to), expected)
    workbooks = plain.read_local_files(to.files("pool_band_export"), ".xlsx")
    for upload in pools:
        sheet = plain.parse_sheet(
            workbooks.pop("{area_id}/{file_id}.xlsx".format(**upload))
        )
        school_codes = [[row[3]] for row in expected if row[0] == upload["file_id"]]
        assert list(sheet.under("院校代码").values()) == school_codes
        assert list(sheet.headers.values()) == list(upload["sheet"].headers.values())
    assert not workbooks


def test_pool_table_uses_latest_workbook_per_market(spark, data_dir, to):
    pools = [
        upload
        for upload in all_uploads(data_dir)
        if upload["file_kind"] == "pool" and upload["track"]
    ]
    latest = plain.get_latest_records(
        pools, ["area_id", "track"], ["exam_year", "uploaded_at", "file_id"]
    )
    *text_headers, rank_header = UPLOAD_HEADERS["pool"].values()
    expected, invalid_ids = [], []
    for upload in sorted(
        latest, key=lambda upload: (upload["area_id"], upload["track"])
    ):
        sheet = upload["sheet"]
        market = (upload["area_id"], upload["track"])
        if not sheet or {*text_headers, rank_header} - set(sheet.headers.values()):
            invalid_ids.append((upload["file_id"],))
            continue
        for *texts, seats, fee, raw_rank in sheet.under(
            *text_headers, "计划数", "学费", rank_header
        ).values():
            expected.append(
                (
                    len(expected) + 1,
                    *market,
                    *texts,
                    *map(plain.whole, (seats, fee)),
                    raw_rank,
                )
            )
    assert expected
    assert_same_rows(
        pool_workbooks.pool_workbook_load(spark, data_dir, to=to), expected
    )
    quarantined_df = spark.read.parquet(to.current("pool_workbook_load", "quarantine"))
    assert_same_rows(quarantined_df.select("file_id"), invalid_ids)


def reference_refresh_rows(data_dir, scratch_dir):
    """Load each complete area's workbooks into tables and run the enriched plans reference SQL."""
    checks = list(check_required_uploads(data_dir))
    failed_areas = {key[0] for key, _, status, _ in checks if status != "ok"}
    table_names = ["admission_plans", "school_listings", "cutoff_scores", "score_ranks"]
    table_by_kind = dict(zip(UPLOAD_HEADERS, table_names))
    for area_id in {key[0] for key, *_ in checks} - failed_areas:
        tables = {name: [] for name in table_names}
        for (area, kind, track), upload, _, _ in checks:
            metadata = {
                "area_id": area,
                "track": track,
                "exam_year": int(kind == "plan"),
            }
            for row_no, row in (
                parse_upload_rows(upload).items() if area == area_id else []
            ):
                tables[table_by_kind[kind]].append(
                    dict(metadata, **row, plan_id=row_no, listing_id=row_no)
                )
        folder = made_up.write_tables(scratch_dir / str(area_id), **tables)
        for row_no, track, _, _, *rest in get_reference_rows(folder, "enriched_plans"):
            yield area_id, track, row_no, *rest


def test_yearly_refresh_from_raw_files(spark, data_dir, tmp_path, to):
    raw_dir = tmp_path / "loose"
    for table in (PAGES, UPLOADS):
        documents = pq.read_table(f"{data_dir}/{table.name}.parquet")
        for row in documents.to_pylist():
            folder = (
                raw_dir / table.name / f"{table.kind_column}={row[table.kind_column]}"
            )
            folder.mkdir(parents=True, exist_ok=True)
            if row["body"] is not None:
                (folder / f"{row[table.id_column]}.{table.suffix}").write_bytes(
                    row["body"]
                )
        pq.write_table(
            documents.drop_columns("body"), raw_dir / f"{table.name}.parquet"
        )

    expected = list(reference_refresh_rows(data_dir, tmp_path))
    assert_same_rows(
        refresh.yearly_refresh_from_files(spark, raw_dir.as_uri(), to=to), expected
    )
    failures_df = spark.read.parquet(to.current(REFRESH_JOB, "failed_areas")).drop(
        "file_id"
    )
    checks = [
        (*key, status, missing)
        for key, _, status, missing in check_required_uploads(data_dir)
    ]
    assert_same_rows(failures_df, [check for check in checks if "ok" not in check])
    for track in TRACKS:
        assert to.database.read(f"{track}_plan").count() == sum(
            row[1] == track for row in expected
        )


def test_yearly_refresh_output_is_unchanged_by_failure_and_rerun(
    spark, awkward_dir, to, monkeypatch
):
    def snapshot_outputs():
        tables = ["scraped_scores", "school_info", "physics_plan", "history_plan"]
        workbooks = plain.read_local_files(to.uri, ".xlsx")
        return workbooks, [
            collect_sorted_rows(to.database.read(table)) for table in tables
        ]

    def interrupt(*args):
        raise InterruptedError

    refresh.yearly_refresh_from_files(spark, awkward_dir, to=to)
    baseline = snapshot_outputs()
    assert plain.read_local_files(to.files(REFRESH_JOB, "1"), ".xlsx").keys() == {
        "院校_说明表.xlsx",
        "2024_物理_招生计划.xlsx",
        "2024_历史_招生计划.xlsx",
        "2024_物理_招生计划_更新.xlsx",
        "2024_历史_招生计划_更新.xlsx",
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_plan_workbooks", interrupt)
        refresh.yearly_refresh_from_files(spark, awkward_dir, to=to)
    assert snapshot_outputs() == baseline
    refresh.yearly_refresh_from_files(spark, awkward_dir, to=to)
    assert snapshot_outputs() == baseline
