"""Read workbooks and pages from a directory, for ad hoc work on files without a catalogue."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    format_string,
    isnull,
    lit,
    max_by,
    raise_error,
    when,
)

from cutline.formats.xlsx import MAX_SHEET_COLUMNS
from cutline.schemas import CODE_HEADERS
from cutline.sources.pages import scrape_tables
from cutline.sources.workbooks import (
    infer_column_types,
    read_sheets,
    extract_sheet_rows,
)
from cutline.storage import materialize

# Maps inferred types to Spark types, ordered from narrowest to widest.
_SPARK_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "float": "double",
    "text": "string",
}


def read_files(
    spark: SparkSession, uri: str, pattern: str, time_column: str | None = None
) -> DataFrame:
    """Recursively read the ``path`` and ``body`` of files under ``uri`` whose names match a glob.

    If ``time_column`` is given, add the file modification time under that name.
    """
    files = spark.read.load(
        uri, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    extra_columns = [col("modificationTime").alias(time_column)] if time_column else []
    return files.select("path", *extra_columns, col("content").alias("body"))


def read_pages(spark: SparkSession, uri: str, layout: str) -> DataFrame:
    """Extract the score tables from all pages under ``uri`` using ``scrape_tables``."""
    return scrape_tables(
        read_files(spark, uri, "*.*htm*").withColumn("layout", lit(layout))
    )


def read_sheets_strict(files: DataFrame, name_column: str = "path") -> DataFrame:
    """Like ``read_sheets``, but fail on an unreadable workbook, identified by ``name_column``."""
    error = raise_error(format_string("cannot read %s: %s", name_column, "problem"))
    rows = when(isnull("problem"), col("rows")).otherwise(error)
    return read_sheets(files).withColumn("rows", rows)


def read_workbooks(
    spark: SparkSession, uri: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read all workbooks as ``path``, ``row_no`` and one string column per ``headers`` entry."""
    return extract_sheet_rows(
        read_sheets_strict(read_files(spark, uri, "*.xlsx")), headers
    )


def read_workbooks_with_inferred_schema(
    spark: SparkSession, uri: str, text_headers: Sequence[str] = CODE_HEADERS
) -> DataFrame:
    """Read all workbooks into one DataFrame, naming columns by header and inferring their types.

    Columns missing from a workbook are null for its rows. Columns in ``text_headers`` stay strings.
    """
    sheets = materialize(read_sheets_strict(read_files(spark, uri, "*.xlsx")))
    type_precedence = array_position(lit(list(_SPARK_TYPES)), col("inferred_type"))
    columns = (
        infer_column_types(sheets, text_headers)
        .groupBy("header")
        .agg(
            max_by("inferred_type", type_precedence).alias("widest"),
            F.min("col_no").alias("col_no"),
        )
        .orderBy("col_no", "header")
        .take(MAX_SHEET_COLUMNS + 1)
    )
    if len(columns) > MAX_SHEET_COLUMNS:
        raise ValueError(
            f"the workbooks in {uri} have too many different headers for one table"
        )
    names = [f"column_{i}" for i in range(len(columns))]
    rows = extract_sheet_rows(
        sheets, {name: column.header for name, column in zip(names, columns)}
    )
    typed_columns = []
    for name, column in zip(names, columns):
        # Integers may be stored in scientific notation (1E3); only a decimal parses them exactly.
        value = (
            col(name).cast("decimal(38, 0)")
            if column.widest == "integer"
            else col(name)
        )
        typed_columns.append(
            value.cast(_SPARK_TYPES[column.widest]).alias(column.header)
        )
    return rows.select("path", "row_no", *typed_columns)
