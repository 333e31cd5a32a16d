"""Export admission plans as workbook series and SQL tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from cutline.plans.enrichment import (
    PLAN_TABLES,
    filter_eligible_plans,
    build_plan_tables,
    explode_tracks,
)
from cutline.schemas import PROGRAMME_COLUMNS, TABLES, UPLOAD_HEADERS, get_headers
from cutline.sinks.destination import Destination
from cutline.sinks.files import read_manifest_files
from cutline.sinks.workbooks import extract_workbook_number, write_workbooks
from cutline.sources.folders import read_sheets_strict
from cutline.sources.tables import read_table
from cutline.sources.workbooks import extract_sheet_rows

_PLAN_KEYS = ["plan_id", "area_id", "exam_year"]
_TABLE_COLUMNS = [*_PLAN_KEYS, *PROGRAMME_COLUMNS, "note", "seats"]


def plan_workbook_export(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_book: int = 1000,
    to: Destination | None = None
) -> DataFrame:
    """Export plans as a series of workbooks per area and year, and return the rows read back."""
    to = to or Destination(spark)
    plans = read_table(spark, data_dir, "admission_plans")
    schema = TABLES["admission_plans"]
    headers = get_headers(*schema.fieldNames())
    series_name = concat_ws("/", "area_id", "exam_year")
    with to.release("plan_workbook_export") as release:
        manifest = write_workbooks(
            plans,
            release.files,
            series_name,
            ["plan_id"],
            headers,
            rows_per_book=rows_per_book,
        )
    return (
        extract_sheet_rows(
            read_sheets_strict(
                read_manifest_files(manifest, release.files), "file_name"
            ),
            headers,
        )
        .withColumns(
            {field.name: col(field.name).cast(field.dataType) for field in schema}
        )
        .withColumn("book_no", extract_workbook_number(col("file_name")))
        .select(*_PLAN_KEYS, "book_no", "row_no", *UPLOAD_HEADERS["plan"])
    )


def plan_tables_replace(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Overwrite the per-track SQL tables with each year's plan in order, and return the final rows.

    Both tables are staged before either is replaced, so a failed load leaves both on the same year.
    """
    to = to or Destination(spark)
    plans = read_table(spark, data_dir, "admission_plans")
    track_plans = explode_tracks(filter_eligible_plans(plans)).select(
        "track", *_TABLE_COLUMNS
    )
    years = sorted(
        row.exam_year for row in plans.select("exam_year").distinct().collect()
    )
    for batch in [track_plans.filter(col("exam_year") == year) for year in years] or [
        track_plans
    ]:
        to.replace_tables(build_plan_tables(batch))
    tables = [
        to.database.read(table).select(lit(table).alias("table_name"), *_TABLE_COLUMNS)
        for table in PLAN_TABLES.values()
    ]
    return reduce(DataFrame.union, tables)
