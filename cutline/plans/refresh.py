"""Yearly refresh pipeline that builds and publishes enriched plans from delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from cutline.concurrency import run_concurrently
from cutline.plans.enrichment import (
    CUTOFF_COLUMNS,
    ENRICHED_PLAN_WORKBOOK,
    TRACK_PLAN_COLUMNS,
    TRACK_PLAN_WORKBOOK,
    filter_eligible_plans,
    join_cutoff,
    join_school,
    build_plan_tables,
    select_display_columns,
    explode_tracks,
    write_plan_workbooks,
)
from cutline.plans.schools import (
    SCHOOL_HEADERS,
    SCHOOL_TABLE,
    SCHOOL_WORKBOOK,
    build_school_dimension,
)
from cutline.plans.score_pages import publish_scraped_scores
from cutline.plans.uploads import check_deliveries, read_delivered_sheets
from cutline.schemas import MARKET_KEYS
from cutline.sinks.destination import Destination, Release
from cutline.sinks.workbooks import write_workbooks
from cutline.sources.workbooks import extract_upload_rows
from cutline.storage import materialize

_ROW_KEYS = ["area_id", "exam_year", "track", "row_no"]


def yearly_refresh_from_files(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Build and publish scores, schools and enriched plans for every area that delivers files.

    Areas with a missing or invalid workbook are skipped and recorded in ``failed_areas`` without
    blocking the others. Each file is replaced atomically, and the tables are replaced only after
    every file is written, so the job is safe to rerun after an interruption.
    """
    to = to or Destination(spark)
    with to.release("yearly_refresh_from_files") as release:
        release.start(publish_scraped_scores, spark, data_dir, release.within("scores"))
        sheets = _read_complete_deliveries(spark, data_dir, release)
        track_plans = explode_tracks(
            filter_eligible_plans(extract_upload_rows(sheets, "plan"))
        )
        schools, track_plans, cutoffs, ranks = run_concurrently(
            spark,
            lambda: _publish_schools(sheets, release),
            lambda: materialize(select_display_columns(track_plans, _ROW_KEYS)),
            lambda: materialize(extract_upload_rows(sheets, "cutoffs")),
            lambda: materialize(extract_upload_rows(sheets, "ranks")),
        )
        plans = join_school(track_plans, schools, ["area_id"]).select(
            *_ROW_KEYS, *TRACK_PLAN_COLUMNS
        )
        plans = materialize(plans)
        release.start(
            write_plan_workbooks, plans, release.files, TRACK_PLAN_WORKBOOK, "row_no"
        )

        ranked = join_cutoff(plans, cutoffs, ranks, MARKET_KEYS)
        enriched = release.write(
            ranked.select(*plans.columns, *CUTOFF_COLUMNS), "enriched_plans"
        )
        release.replace_tables(build_plan_tables(enriched))
        write_plan_workbooks(enriched, release.files, ENRICHED_PLAN_WORKBOOK, "row_no")
    return enriched.drop("exam_year")


def _read_complete_deliveries(
    spark: SparkSession, data_dir: str, release: Release
) -> DataFrame:
    """Return sheet chunks for areas that pass validation; record the others in ``failed_areas``."""
    sheets = materialize(read_delivered_sheets(spark, data_dir))
    failures = check_deliveries(sheets).filter(col("status") != "ok")
    return sheets.join(release.write(failures, "failed_areas"), "area_id", "left_anti")


def _publish_schools(sheets: DataFrame, release: Release) -> DataFrame:
    """Write the per-area school dimension to the release and return it."""
    listings = extract_upload_rows(sheets, "schools").withColumnRenamed(
        "row_no", "listing_id"
    )
    schools = release.write(build_school_dimension(listings, ["area_id"]), "schools")
    release.replace_tables({SCHOOL_TABLE: schools})
    workbook_name = concat_ws("/", "area_id", lit(SCHOOL_WORKBOOK))
    release.start(
        write_workbooks,
        schools,
        release.files,
        workbook_name,
        ["school_name"],
        SCHOOL_HEADERS,
    )
    return schools
