"""Load the pool workbooks uploaded by advisers, and generate reports and extracts from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from cutline.functions.text import fill_template
from cutline.functions.tracks import resolve_track
from cutline.operators.html import html_array_row, build_html_reports
from cutline.operators.ordered import with_global_row_number
from cutline.operators.selection import latest_per_key
from cutline.plans.inputs import with_pool_rank
from cutline.schemas import (
    HEADERS,
    MARKET_KEYS,
    PROGRAMME_COLUMNS,
    TABLES,
    UPLOAD_HEADERS,
    get_headers,
)
from cutline.sinks.destination import Destination
from cutline.sinks.files import write_files
from cutline.sinks.workbooks import write_extracts
from cutline.sources.documents import UPLOADS
from cutline.sources.workbooks import (
    UPLOAD_ORDER,
    read_latest_sheets,
    cast_numeric_columns,
    read_sheets,
    get_workbook_metadata,
    extract_sheet_rows,
    get_rejection_reason,
)
from cutline.storage import materialize


def _read_pool_sheets(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    return read_latest_sheets(spark, data_dir, "pool", resolve_track(group)).filter(
        isnull("problem")
    )


def pool_workbook_load(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Load each market's latest pool workbook into a ``programme_pool`` table for a new season.

    The release can serve as the data directory for the shortlist jobs. Rows are assigned new IDs
    ordered by area, track and sheet row. Workbooks that are unreadable or missing a header are
    quarantined.
    """
    to = to or Destination(spark)
    uploads = UPLOADS.catalogue(spark, data_dir).filter(
        "file_kind = 'pool' AND track IS NOT NULL"
    )
    latest_uploads = latest_per_key(uploads, MARKET_KEYS, ["exam_year", *UPLOAD_ORDER])
    sheets = read_sheets(UPLOADS.with_bodies(latest_uploads, data_dir, "pool"))
    sheets = materialize(sheets.withColumn("reason", get_rejection_reason("pool")))
    headers = get_headers(*PROGRAMME_COLUMNS, "seats", "tuition", "last_year_rank")
    raw_rows = extract_sheet_rows(sheets.filter("reason IS NULL"), headers).select(
        *MARKET_KEYS, "row_no", *headers
    )
    pool = with_global_row_number(raw_rows, [*MARKET_KEYS, "row_no"], "pool_id")
    pool = pool.withColumns(cast_numeric_columns(list(headers))).to(
        TABLES["programme_pool"]
    )
    with to.release("pool_workbook_load") as release:
        release.start(
            release.write,
            get_workbook_metadata(sheets).filter("reason IS NOT NULL"),
            "quarantine",
        )
        return release.write(pool, "programme_pool.parquet")


def pool_html_report(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "理",
    to: Destination | None = None,
) -> DataFrame:
    """Render each current pool workbook of a subject group as an HTML file."""
    to = to or Destination(spark)
    cells = transform("headers", lambda _, i: get("cells", i))
    cells_with_headers = F.filter(cells, lambda _, i: get("headers", i).isNotNull())
    reports = build_html_reports(
        _read_pool_sheets(spark, data_dir, group).select("*", inline_outer("rows")),
        keys=["file_id", "area_id", "headers"],
        order=["row_no"],
        headers=array_compact("headers"),
        row=when(isnotnull("row_no"), html_array_row(cells_with_headers)),
    )
    with to.release("pool_html_report") as release:
        reports = release.write(reports.drop("headers"))
        files = reports.withColumn(
            "file_name", fill_template("{}/{}.html", "area_id", "file_id")
        )
        write_files(files, release.files, [], col("html"))
    return reports


def filter_rows_in_band(sheets: DataFrame, rank_lo: int, rank_hi: int) -> DataFrame:
    """Return full sheet rows with ``pool_rank`` in a band, converting the rank cell to a number."""
    rows = with_pool_rank(
        extract_sheet_rows(sheets, UPLOAD_HEADERS["pool"], whole=True)
    )
    rank_index = array_position("headers", HEADERS["pool_rank"]) - 1

    def replace_rank_cell(array_column: str, value: Column) -> Column:
        return transform(
            array_column, lambda cell, i: when(i == rank_index, value).otherwise(cell)
        )

    return rows.filter(col("pool_rank").between(rank_lo, rank_hi)).withColumns(
        {
            "cells": replace_rank_cell("cells", col("pool_rank").cast("string")),
            "numeric": replace_rank_cell("numeric", lit(True)),
        }
    )


def pool_band_export(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "文科",
    rank_lo: int = 40_000,
    rank_hi: int = 50_000,
    to: Destination | None = None,
) -> DataFrame:
    """Filter each current pool workbook to a rank band and export the result as a new workbook.

    Every column with a header is preserved, including custom columns added by advisers.
    """
    to = to or Destination(spark)
    file_name = fill_template("{}/{}.xlsx", "area_id", "file_id")
    sheets = materialize(
        _read_pool_sheets(spark, data_dir, group).withColumn("file_name", file_name)
    )
    band_rows = filter_rows_in_band(sheets, rank_lo, rank_hi)
    with to.release("pool_band_export") as release:
        release.start(
            write_extracts,
            get_workbook_metadata(sheets),
            band_rows,
            release.files,
            "row_no",
        )
        return release.write(
            band_rows.select(
                "file_id", "area_id", "row_no", *PROGRAMME_COLUMNS, "pool_rank"
            )
        )
