"""Deduplication and top-k selection per key.

Rows are reduced map-side before the shuffle, so a hot key shuffles only a few rows per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from cutline.operators.ordered import Order


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key by ``order``. Nulls are not filled from other rows."""
    return _select_one_per_key(df, keys, order, min_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _select_one_per_key(df, keys, order, max_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    row = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(agg_func(row, struct(*order)).alias("_row"))
    return deduplicated.select(*keys, "_row.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, output_col: str
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based row number as ``output_col``.

    For ``k`` up to 1000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)
