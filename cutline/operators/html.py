"""Rendering rows as HTML table reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cutline.functions.text import escape_markup
from cutline.operators.ordered import Order

# Markup that wraps the rows of every report.
_REPORT_START = "<html><head><title>Report</title></head><body><table border='1'>"
_REPORT_END = "</table></body></html>"


def _html_cell(value: Column, tag: str) -> Column:
    text = escape_markup(value.cast("string"))
    return concat_ws("", lit(f"<{tag}>"), text, lit(f"</{tag}>"))


def html_row(*columns: str) -> Column:
    """Render columns as a table row, escaping values and leaving nulls as empty cells."""
    return concat(
        lit("<tr>"), *[_html_cell(col(name), "td") for name in columns], lit("</tr>")
    )


def html_array_row(values: Column, tag: str = "td") -> Column:
    """Render a variable-length array as a table row, like ``html_row``."""
    cells = transform(values, lambda value: _html_cell(value, tag))
    return concat_ws("", lit("<tr>"), cells, lit("</tr>"))


def build_html_reports(
    df: DataFrame, keys: Sequence[str], order: Order, headers: Column, row: Column
) -> DataFrame:
    """Build one report per key as ``html``, with its row count as ``n_rows``.

    ``headers`` is an array computed from the keys, and a null ``row`` is skipped. Each report is
    collected into a single value, so keys should identify a small group, e.g. a student or workbook.
    """
    rendered = df.withColumn("_row", row)
    sortable_row = when(col("_row").isNotNull(), struct(*order, "_row"))
    grouped = rendered.groupBy(*keys).agg(
        sort_array(collect_list(sortable_row))["_row"].alias("_rows")
    )
    html = concat_ws(
        "", lit(_REPORT_START), html_array_row(headers, "th"), "_rows", lit(_REPORT_END)
    )
    return grouped.select(
        *keys, size("_rows").cast("bigint").alias("n_rows"), html.alias("html")
    )
