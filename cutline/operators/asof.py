"""As-of join on a low-cardinality ordered column, such as exam score."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, when


def asof_join_best(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """For each left row, aggregate ``offer`` over same-key right rows at or above its ``on`` value.

    ``right`` has the columns ``keys``, ``on`` and ``offer``, and ``agg_func`` is an aggregate such
    as ``F.min``. Both sides are unioned and scanned once in order, which avoids a pairwise join.
    Each key is a single window partition, so first reduce both sides to one row per key and ``on``
    value.
    """
    combined = left.withColumn("_is_probe", lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    window = Window.partitionBy(*keys).orderBy(desc(on))
    best_match = when(col(on).isNotNull(), agg_func("offer").over(window))
    return (
        combined.withColumn("offer", best_match).filter("_is_probe").drop("_is_probe")
    )
