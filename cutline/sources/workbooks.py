"""Read tabular data from workbooks.

A workbook is not splittable, so a single task parses it into *sheet chunks* of raw cell strings.
Header matching, type casting and file validation are DataFrame operations on the chunks.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    size,
    when,
)

from cutline.formats.xlsx import UnreadableWorkbook, read_first_sheet
from cutline.functions.numbers import parse_integer
from cutline.operators.selection import latest_per_key
from cutline.schemas import UPLOAD_HEADERS, UPLOAD_NUMBER_TYPES
from cutline.sources.documents import UPLOADS, decode_bodies

UPLOAD_ORDER = ["uploaded_at", "file_id"]

_ROWS_PER_CHUNK = 2000
_ROW_TYPE = pa.struct(
    {
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "headers": pa.list_(pa.string()),
        "is_first_chunk": pa.bool_(),
        "rows": pa.list_(_ROW_TYPE),
    }
)


def _parse_chunks(body: bytes | None) -> list[pa.RecordBatch]:
    """Parse a workbook into compact Arrow chunks, or one error chunk if any part is corrupt."""

    def build_chunk(**fields: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"headers": [], "rows": [], **fields}], _CHUNK_SCHEMA
        )

    try:
        rows = read_first_sheet(body)
        head = list(islice(rows, 1))
        headers = head.pop().cells if head and head[0].row_no == 1 else []
        rows, chunks = chain(head, rows), []
        while (chunk_rows := list(islice(rows, _ROWS_PER_CHUNK))) or not chunks:
            chunks.append(
                build_chunk(headers=headers, is_first_chunk=not chunks, rows=chunk_rows)
            )
        return chunks
    except UnreadableWorkbook as error:
        return [build_chunk(problem=str(error), is_first_chunk=True)]


def read_sheets(workbooks: DataFrame) -> DataFrame:
    """Replace ``body`` with one or more chunks of the workbook's first sheet.

    Each chunk has the sheet's ``headers`` (row 1, in column order) and a batch of data ``rows``.
    An unreadable workbook produces one empty chunk with the error in ``problem``.
    """
    return decode_bodies(workbooks, _parse_chunks, _CHUNK_SCHEMA)


def read_latest_sheets(
    spark: SparkSession, data_dir: str, kind: str, track: str | None = None
) -> DataFrame:
    """Read sheet chunks from the latest upload per file name, if it matches the kind and track."""
    latest_uploads = latest_per_key(
        UPLOADS.catalogue(spark, data_dir), ["file_name"], UPLOAD_ORDER
    )
    matching_uploads = latest_uploads.filter(col("file_kind") == kind)
    if track:
        matching_uploads = matching_uploads.filter(col("track") == track)
    return read_sheets(UPLOADS.with_bodies(matching_uploads, data_dir, kind))


def get_metadata_columns(sheets: DataFrame) -> list[str]:
    """Return the names of the file metadata columns."""
    return [name for name in sheets.columns if name not in _CHUNK_SCHEMA.names]


def get_workbook_metadata(sheets: DataFrame) -> DataFrame:
    """Return one row per workbook, with its ``problem`` and ``headers``."""
    return sheets.filter("is_first_chunk").drop("is_first_chunk", "rows")


def get_unreadable_files(sheets: DataFrame) -> DataFrame:
    """Return the unreadable workbooks, each with a ``reason``."""
    unreadable = sheets.filter(col("problem").isNotNull())
    return unreadable.select(
        *get_metadata_columns(sheets), col("problem").alias("reason")
    )


def find_missing_headers(kind: str, actual_headers: Column) -> Column:
    """Return the headers for ``kind`` missing from ``actual_headers``, in declared order."""
    return array_except(lit(list(UPLOAD_HEADERS[kind].values())), actual_headers)


def get_rejection_reason(kind: str) -> Column:
    """Return the reason a chunk's workbook cannot be loaded as ``kind``, or null if it is valid."""
    has_missing_headers = size(find_missing_headers(kind, col("headers"))) > 0
    return coalesce("problem", when(has_missing_headers, "missing_headers"))


def extract_sheet_rows(
    sheets: DataFrame, headers: Mapping[str, str], whole: bool = False
) -> DataFrame:
    """Explode chunks into data rows with ``row_no`` and one string column per ``headers`` entry.

    Columns are matched by header, in any order. Duplicate headers resolve to the leftmost column,
    and missing headers yield nulls. Set ``whole`` to keep ``headers``, ``cells`` and ``numeric``.
    """
    passthrough_columns = (
        get_metadata_columns(sheets) + ["headers", "cells", "numeric"] * whole
    )
    with_header_indexes = sheets.select(
        "*",
        *[
            (array_position("headers", header).cast("int") - 1).alias(f"_at_{name}")
            for name, header in headers.items()
        ],
    )
    return with_header_indexes.select("*", inline("rows")).select(
        *passthrough_columns,
        "row_no",
        *[get("cells", col(f"_at_{name}")).alias(name) for name in headers],
    )


def cast_numeric_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return casts for the string ``columns`` declared numeric; invalid values become null."""
    return {
        name: parse_integer(col(name), UPLOAD_NUMBER_TYPES[name])
        for name in columns
        if name in UPLOAD_NUMBER_TYPES
    }


def extract_upload_rows(sheets: DataFrame, kind: str) -> DataFrame:
    """Extract rows from uploads of ``kind`` using its declared schema. Codes stay strings."""
    headers = UPLOAD_HEADERS[kind]
    rows = extract_sheet_rows(sheets.filter(col("file_kind") == kind), headers)
    return rows.withColumns(cast_numeric_columns(list(headers)))


def extract_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per non-null cell: position, ``header``, ``cell_text`` and ``is_numeric``."""
    metadata_columns = get_metadata_columns(sheets)
    rows = sheets.select(*metadata_columns, "headers", inline("rows"))
    cells = rows.select("*", posexplode("cells").alias("at", "cell_text"))
    return cells.filter(col("cell_text").isNotNull()).select(
        *metadata_columns,
        "row_no",
        (col("at") + 1).alias("col_no"),
        get("headers", col("at")).alias("header"),
        "cell_text",
        get("numeric", col("at")).alias("is_numeric"),
    )


def infer_column_types(sheets: DataFrame, text_headers: Sequence[str]) -> DataFrame:
    """Return the ``inferred_type`` and the non-null and null counts of each column with a header.

    The type is ``empty``, ``integer``, ``float`` or ``text``, based on how the cells are stored.
    Nulls do not widen the type, and columns in ``text_headers`` are always ``text``.
    """
    metadata_columns = get_metadata_columns(sheets)
    columns = (
        sheets.select(*metadata_columns, "headers", inline_outer("rows"))
        .select("*", posexplode("headers").alias("at", "header"))
        .filter(col("header").isNotNull())
    )
    text = get("cells", col("at"))
    is_numeric = get("numeric", col("at"))
    is_fractional = when(is_numeric, text.try_cast("double") % 1 != 0)
    inferred_type = (
        when(col("header").isin(*text_headers), "text")
        .when(count(text) == 0, "empty")
        .when(bool_or(text.isNotNull() & ~is_numeric), "text")
        .when(bool_or(is_fractional), "float")
        .otherwise("integer")
    )
    return columns.groupBy(
        *metadata_columns, (col("at") + 1).alias("col_no"), "header"
    ).agg(
        inferred_type.alias("inferred_type"),
        count(text).alias("n_filled"),
        (count("row_no") - count(text)).alias("n_null"),
    )
