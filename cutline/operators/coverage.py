"""Approximate distinct counts of the members whose intervals cover a set of points.

To avoid a range join, each key's positions are grouped into dyadic blocks of size 1, 2, 4, ...
An interval is the union of at most two blocks of each size, and a point falls in one block of each
size. Both sides therefore grow only logarithmically with interval length, and are joined through
one HyperLogLog sketch per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
)

from cutline.operators.skew import lookup_join
from cutline.sizing import repartition_if_small
from cutline.storage import materialize


def estimate_distinct_coverage(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    group_col: str,
    sketch_bits: int,
) -> DataFrame:
    """Return an ``estimate`` per ``group_col`` of the distinct members covering any of its points.

    An interval's ``member`` covers the points with the same key and ``start <= place < stop``.
    Groups with no coverage are omitted.
    """
    block_keys = [*keys, "level", "block"]
    sketches = materialize(
        _split_into_dyadic_blocks(intervals.filter("start < stop"))
        .groupBy(*block_keys)
        .agg(hll_sketch_agg("member", sketch_bits).alias("members"))
    )
    max_level = sketches.agg(F.max("level")).first()[0] or 0
    point_blocks = (
        repartition_if_small(points, *keys, "place")
        .withColumn("level", explode(sequence(lit(0), lit(max_level))))
        .selectExpr(group_col, *keys, "level", "shiftright(place, level) AS block")
        .distinct()
    )
    return (
        lookup_join(materialize(point_blocks), sketches, block_keys, "inner")
        .groupBy(group_col)
        .agg(hll_sketch_estimate(hll_union_agg("members")).alias("estimate"))
    )


def _split_into_dyadic_blocks(intervals: DataFrame) -> DataFrame:
    """Split each interval into its maximal dyadic blocks, one row per ``level`` and ``block``."""
    return (
        intervals.selectExpr(
            "*", "explode(sequence(0, length(bin(stop - start)) - 1)) AS level"
        )
        .withColumn("first", expr("-shiftright(-start, level)"))
        .withColumn("last", expr("shiftright(stop, level) - 1"))
        .filter("first <= last")
        .selectExpr(
            "*",
            "stack(2, first, first % 2 = 1, last, last % 2 = 0) AS (block, is_edge)",
        )
        .filter("is_edge")
    )
