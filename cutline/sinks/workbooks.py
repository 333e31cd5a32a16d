"""Write tables as ``.xlsx`` workbooks, using Spark to sort the rows and render the cell XML."""

from collections.abc import Iterable, Mapping
from functools import partial
from itertools import chain
from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from cutline.formats.xlsx import MAX_SHEET_ROWS, pack_workbook
from cutline.functions.text import escape_markup
from cutline.operators.ordered import Order, with_row_number
from cutline.schemas import CODE_HEADERS
from cutline.sinks.files import FileFolder, write_files

MAX_DATA_ROWS = MAX_SHEET_ROWS - 1

_TEXT_CELL = ('<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
_NUMBER_CELL = ("<c><v>", "</v></c>")
_EMPTY_CELL = "<c/>"


def _build_cell_xml(value: Column, is_number: bool = False) -> Column:
    open_tags, close_tags = _NUMBER_CELL if is_number else _TEXT_CELL
    text = value.cast("string") if is_number else escape_markup(value.cast("string"))
    return coalesce(concat(lit(open_tags), text, lit(close_tags)), lit(_EMPTY_CELL))


def _pack_with_header(header: str, rows: Iterable[bytes]) -> bytes:
    return pack_workbook(chain([header.encode()], rows))


def extract_workbook_number(file_name: Column) -> Column:
    """Extract a workbook's 1-based number in its series from its file name or path."""
    overflow_no = regexp_extract(file_name, r"\.more/([0-9]+)\.xlsx\z", 1).try_cast(
        "int"
    )
    return coalesce(overflow_no, lit(1))


def extract_series_name(file_name: Column) -> Column:
    """Extract a workbook's series name from its file name."""
    return regexp_replace(file_name, r"(\.more/[0-9]+)?\.xlsx\z", "")


def write_workbooks(
    df: DataFrame,
    folder: str | FileFolder,
    name: Column,
    order: Order,
    headers: Mapping[str, str],
    *,
    always: DataFrame | None = None,
    row_id: Column | None = None,
    rows_per_book: int = MAX_DATA_ROWS,
    longest: int | None = None,
    is_row: Column | None = None,
    is_gathered: bool = False,
) -> DataFrame:
    """Write the rows for each ``name`` to ``<name>.xlsx``, and return the file manifest.

    ``headers`` maps output columns to their headers. String columns are written as text, so codes
    keep their leading zeros. Rows beyond ``rows_per_book`` overflow into ``<name>.more/2.xlsx`` and
    so on; each file is a separate unit of work, so a long series is written in parallel.

    ``name`` is also evaluated on ``always``, and those workbooks are written even if they contain
    only the header. The same applies to rows of ``df`` for which ``is_row`` is false.
    ``longest`` is an optional upper bound on the rows per name, used to avoid counting them.
    Set ``is_gathered`` only if the rows for each name are already in a single partition.
    """
    if not 1 <= rows_per_book <= MAX_DATA_ROWS:
        raise ValueError(f"rows_per_book must be from 1 to {MAX_DATA_ROWS}")
    rows = df.withColumns(
        {"_series": name, "_is_row": lit(True) if is_row is None else is_row}
    )
    oversized_series = (
        rows.groupBy("_series").count().filter(col("count") > rows_per_book)
    )
    suffix = lit(".xlsx")
    if (longest is None or longest > rows_per_book) and not oversized_series.isEmpty():
        rows = with_row_number(rows, ["_series"], order, "_position")
        is_gathered = False
        book_no = ceil(col("_position") / rows_per_book)
        suffix = when(book_no > 1, concat(lit(".more/"), book_no, suffix)).otherwise(
            suffix
        )
    if always is not None:
        rows = rows.unionByName(
            always.select(name.alias("_series")), allowMissingColumns=True
        )
        is_gathered = False

    cells = [
        _build_cell_xml(
            col(column), isinstance(df.schema[column].dataType, NumericType)
        )
        for column in headers
    ]
    header_xml = "".join(escape(text).join(_TEXT_CELL) for text in headers.values())
    return write_files(
        rows.withColumn("file_name", concat("_series", suffix)),
        folder,
        order,
        part=when(col("_is_row"), concat(*cells)),
        assemble=partial(_pack_with_header, header_xml),
        part_id=row_id,
        is_gathered=is_gathered,
    )


def write_grids(
    df: DataFrame, folder: FileFolder, name: Column, grid: Column
) -> DataFrame:
    """Write each row's ``grid``, a 2D string array with the header row first, as a workbook."""
    rows = df.select(
        concat(name, lit(".xlsx")).alias("file_name"),
        posexplode(grid).alias("at", "texts"),
    )
    cells = concat_ws("", transform("texts", lambda text: _build_cell_xml(text)))
    return write_files(rows, folder, ["at"], cells, pack_workbook)


def write_extracts(
    sheets: DataFrame, rows: DataFrame, folder: FileFolder, position: str
) -> DataFrame:
    """Write selected ``rows`` of ``sheets`` as new workbooks, keeping all columns with a header.

    Both DataFrames must have the output ``file_name`` and the sheet's ``headers``. ``rows`` also
    needs ``cells``, ``numeric`` and a positive ``position``. Numeric cells stay numeric, except in
    code columns.
    """

    def build_data_cell(header: Column, index: Column) -> Column:
        text = get("cells", index)
        is_number = get("numeric", index) & ~header.isin(*CODE_HEADERS)
        is_number &= text.try_cast("double").isNotNull()
        cell = when(is_number, _build_cell_xml(text, is_number=True)).otherwise(
            _build_cell_xml(text)
        )
        return when(header.isNotNull(), cell)

    header_cells = transform(
        array_compact("headers"), lambda header: _build_cell_xml(header)
    )
    xml_rows = sheets.select(
        "file_name", lit(0).alias("at"), header_cells.alias("cells")
    ).union(rows.select("file_name", position, transform("headers", build_data_cell)))
    return write_files(xml_rows, folder, ["at"], concat_ws("", "cells"), pack_workbook)
