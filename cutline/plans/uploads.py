"""Validate and load the workbooks uploaded by each area."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from cutline.functions.tracks import TRACKS
from cutline.operators.selection import latest_per_key
from cutline.schemas import CODE_HEADERS, UPLOAD_HEADERS
from cutline.sinks.destination import Destination
from cutline.sources.documents import UPLOADS
from cutline.sources.workbooks import (
    UPLOAD_ORDER,
    infer_column_types,
    read_latest_sheets,
    find_missing_headers,
    cast_numeric_columns,
    read_sheets,
    extract_sheet_cells,
    get_workbook_metadata,
    extract_sheet_rows,
    get_unreadable_files,
)
from cutline.storage import materialize

DELIVERY_KEYS = ["area_id", "file_kind", "track"]

_BOTH_TRACKS = "both"
_PER_TRACK_KINDS = ("schools", "cutoffs", "ranks")
_EXPECTED_DELIVERIES = [("plan", _BOTH_TRACKS), *product(_PER_TRACK_KINDS, TRACKS)]


def _read_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheets(UPLOADS.read(spark, data_dir).select("file_id", "body"))


def workbook_cells(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Read all workbooks, regardless of schema, into one cell table; quarantine unreadable ones."""
    to = to or Destination(spark)
    sheets = materialize(_read_all_sheets(spark, data_dir))
    with to.release("workbook_cells") as release:
        release.write(get_unreadable_files(sheets), "quarantine")
    return extract_sheet_cells(sheets)


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every named column in each workbook, to detect schema drift."""
    return infer_column_types(_read_all_sheets(spark, data_dir), CODE_HEADERS)


def read_delivered_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sheet chunks from the latest uploads of the seven workbooks expected from each area.

    A missing workbook is represented by one empty chunk with a null ``file_id``.
    """
    track = when(col("file_kind") == "plan", _BOTH_TRACKS).otherwise(col("track"))
    uploads = (
        UPLOADS.catalogue(spark, data_dir).withColumn("track", track).drop("file_name")
    )
    latest_uploads = latest_per_key(
        uploads, DELIVERY_KEYS, ["exam_year", *UPLOAD_ORDER]
    )
    expected = [
        struct(lit(kind).alias("file_kind"), lit(track).alias("track"))
        for kind, track in _EXPECTED_DELIVERIES
    ]
    deliveries = (
        uploads.select("area_id").distinct().select("area_id", inline(array(*expected)))
    )
    latest_deliveries = deliveries.join(latest_uploads, DELIVERY_KEYS, "left").drop(
        "uploaded_at"
    )
    return read_sheets(
        UPLOADS.with_bodies(latest_deliveries, data_dir, "plan", *_PER_TRACK_KINDS)
    )


def check_deliveries(sheets: DataFrame) -> DataFrame:
    """Return ``status`` and ``missing_headers`` for each workbook from ``read_delivered_sheets``.

    An area's two school files are read as one table, so a header only has to appear in one of them.
    """
    area_kind_window = Window.partitionBy("area_id", "file_kind")
    all_headers = flatten(collect_list("headers").over(area_kind_window))
    present = when(col("file_kind") == "schools", all_headers).otherwise(col("headers"))
    missing = coalesce(
        *[
            when(col("file_kind") == kind, find_missing_headers(kind, col("present")))
            for kind in UPLOAD_HEADERS
        ]
    )
    status = (
        when(isnull("file_id"), "absent")
        .when(isnotnull("problem"), "unreadable")
        .when(size("lacking") > 0, "missing_headers")
        .otherwise("ok")
    )
    missing_headers = when(status == "missing_headers", array_join("lacking", ","))
    return (
        get_workbook_metadata(sheets)
        .withColumn("present", present)
        .withColumn("lacking", missing)
        .withColumns({"status": status, "missing_headers": missing_headers})
        .select(*DELIVERY_KEYS, "file_id", "status", "missing_headers")
    )


def workbook_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every area has uploaded readable workbooks with the required columns."""
    return check_deliveries(read_delivered_sheets(spark, data_dir))


def plan_workbook_load(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Load the latest plan workbooks into one typed table, aligning their columns by header.

    Unreadable files are recorded in ``quarantine``, and cells that fail the numeric cast are
    recorded in ``unparsable_cells``.
    """
    to = to or Destination(spark)
    headers = UPLOAD_HEADERS["plan"]
    casts = cast_numeric_columns(list(headers))
    sheets = materialize(read_latest_sheets(spark, data_dir, "plan"))
    raw_df = extract_sheet_rows(sheets, headers)
    unparsable_cells = (
        raw_df.withColumns(
            {name: when(casts[name].isNull(), col(name)) for name in casts}
        )
        .unpivot(
            ["file_id", "file_name", "row_no"], list(casts), "column_name", "cell_text"
        )
        .filter(col("cell_text").isNotNull())
    )
    plans = raw_df.withColumns(casts).select(
        "file_id", "row_no", "area_id", "exam_year", *headers
    )
    with to.release("plan_workbook_load") as release:
        release.start(release.write, get_unreadable_files(sheets), "quarantine")
        release.start(release.write, unparsable_cells, "unparsable_cells")
        return release.write(plans)
