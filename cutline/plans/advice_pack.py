"""End-to-end job that builds one student's shortlist and chart from advisers' pool workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    size,
    when,
)

from cutline.functions.text import fill_template
from cutline.functions.tracks import TRACK_SUBJECTS, resolve_track
from cutline.operators.skew import lookup_join
from cutline.plans.inputs import with_pool_rank
from cutline.plans.pool_workbooks import filter_rows_in_band
from cutline.plans.shortlists import (
    DEFAULT_GROUP,
    DEFAULT_RANK_HI,
    DEFAULT_RANK_LO,
    mean_rank_by_major,
    numbered,
    shortlist_name,
    shortlist_output,
    write_major_charts,
)
from cutline.schemas import HEADERS, get_headers
from cutline.sinks.destination import Destination
from cutline.sinks.files import read_manifest_files
from cutline.sinks.workbooks import extract_series_name, write_extracts
from cutline.sources.folders import read_sheets_strict
from cutline.sources.inbox import Inbox
from cutline.sources.workbooks import (
    read_sheets,
    get_workbook_metadata,
    extract_sheet_rows,
)
from cutline.storage import materialize

_REQUIRED_HEADERS = get_headers("major_name", "last_year_rank")


def student_advice_pack(
    spark: SparkSession,
    data_dir: str,
    *,
    student_name: str = "张三",
    group: str = DEFAULT_GROUP,
    rank_lo: int = DEFAULT_RANK_LO,
    rank_hi: int = DEFAULT_RANK_HI,
    year: int = 2023,
    inbox: str = "inbox",
    to: Destination | None = None,
) -> DataFrame:
    """Filter each pool workbook in the inbox to one student's band and publish it with a chart.

    ``<area>/2023_pool_物理.xlsx`` is written to ``<area>/志愿2023-理-<name>.xlsx`` under the
    destination root, keeping every column that has a header. The chart is written alongside it as
    ``.svg``. Invalid workbooks are recorded with a reason in the ``skipped`` table. Returns every
    cell read back from the published workbooks, with its row's rank and its major's mean rank.
    """
    to = to or Destination(spark)
    sheets = _read_pool_sheets(
        spark, data_dir, inbox, f"{year}_pool_{TRACK_SUBJECTS[resolve_track(group)]}"
    )
    file_stem = shortlist_name(lit(year), lit(group), lit(student_name))
    file_name = fill_template("{}/{}.xlsx", "area", file_stem)
    valid_sheets = sheets.filter("reason IS NULL").withColumn("file_name", file_name)
    order_by = [isnull("major_name"), "major_name", "pool_rank", "row_no"]
    rows = numbered(
        filter_rows_in_band(valid_sheets, rank_lo, rank_hi),
        "file_name",
        order_by,
        "list_pos",
    )

    output = shortlist_output(year, group, student_name, "student_advice_pack")
    with to.release(output, files=to.uri) as release:
        skipped = get_workbook_metadata(sheets).select("path", "reason").dropna()
        release.start(release.write, skipped, "skipped")
        manifest_future = release.start(
            write_extracts,
            get_workbook_metadata(valid_sheets),
            rows,
            release.files,
            "list_pos",
        )
        mean_ranks = release.write(mean_rank_by_major(rows, "file_name"), "bars")
        write_major_charts(
            mean_ranks, release.files, extract_series_name(col("file_name"))
        )
    return _explode_cells(
        read_manifest_files(manifest_future.result(), release.files), mean_ranks
    )


def _read_pool_sheets(
    spark: SparkSession, data_dir: str, inbox: str, stem: str
) -> DataFrame:
    """Read each ``area``'s workbook as sheet chunks, setting ``reason`` if it is invalid."""
    area = regexp_extract("path", r"\A([0-9]+)/[^/]+\z", 1)
    files = Inbox(spark, data_dir, inbox, f"{stem}.xlsx").files()
    sheets = read_sheets(
        files.select("path", area.alias("area"), "body").filter("area != ''")
    )
    missing_headers = array_except(lit(list(_REQUIRED_HEADERS.values())), "headers")
    reason = coalesce("problem", when(size(missing_headers) > 0, "missing_headers"))
    return materialize(sheets.withColumn("reason", reason))


def _explode_cells(workbooks: DataFrame, mean_ranks: DataFrame) -> DataFrame:
    rows = extract_sheet_rows(
        read_sheets_strict(workbooks, "file_name"), _REQUIRED_HEADERS, whole=True
    )
    rank_index = array_position("headers", HEADERS["pool_rank"]) - 1
    return (
        lookup_join(with_pool_rank(rows), mean_ranks, ["file_name", "major_name"])
        .select(
            "*",
            rank_index.alias("rank_at"),
            posexplode("headers").alias("at", "header"),
        )
        .selectExpr(
            "file_name",
            "row_no - 1 AS list_pos",
            "at + 1 AS col_no",
            "header",
            "if(at = rank_at, NULL, get(cells, at)) AS cell_text",
            "pool_rank",
            "mean_rank AS major_mean_rank",
        )
    )
