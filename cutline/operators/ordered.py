"""Skew-tolerant row numbers and running aggregates over ordered groups.

A window function processes a whole group in one task, so it is applied directly only to non-skewed
keys. Hot keys are range-partitioned, the window runs within each partition, and the results are
combined with the totals of the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from cutline.operators.skew import HotKeys, find_hot_keys
from cutline.sizing import get_task_count
from cutline.storage import materialize

Order = Sequence[str | Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before a row or, if ``backward``, strictly after it.

    ``combine`` merges two results of ``aggregate``, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over the following rows; 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, backward=True)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value`` over the preceding rows; null if they have no value."""
    return RunningAggregate(value, F.max, greatest)


def previous_row(order: Sequence[str], *columns: str) -> RunningAggregate:
    """Define a lag that returns the previous row's ``order`` and ``columns`` values as a struct."""
    return max_before(struct(*order, *columns))


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value`` over the following rows; null if they have no value."""
    return RunningAggregate(value, F.min, least, backward=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, RunningAggregate],
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column for each of the running ``aggregates``, partitioned by ``keys``.

    ``order`` is ascending with nulls first, and should be unique within a group. Hot keys are
    detected by counting rows, unless the caller has found them more cheaply and passes ``hot``.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    non_skewed = hot.without(df).withColumns(
        {
            name: agg.combine(
                _aggregate_over_window(agg, agg.value, keys, order), lit(None)
            )
            for name, agg in aggregates.items()
        }
    )
    if not hot:
        return non_skewed
    return non_skewed.unionByName(
        _with_partitioned_running_aggregates(hot.only(df), keys, order, aggregates)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as the bigint ``output_col``."""
    numbered = with_running_aggregates(
        df, keys, order, {output_col: sum_before(lit(1))}, hot=hot
    )
    return numbered.withColumn(output_col, col(output_col) + 1)


def with_global_row_number(
    df: DataFrame, order: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add a global row number starting at ``after`` + 1 as the bigint ``output_col``."""
    partitioned = _range_partition(df, order)
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=after
    )
    offset = lit(list(offsets))[col("_slice")].cast("bigint")
    local_row_number = row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return partitioned.withColumn(output_col, offset + local_row_number).drop("_slice")


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition id as ``_slice``.

    Spark resamples the range bounds on every evaluation, so the result is materialized before use.
    """
    partitioned = df.repartitionByRange(get_task_count(df.sparkSession), *order)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _aggregate_over_window(
    agg: RunningAggregate, value: Column, keys: Sequence[str], order: Order
) -> Column:
    return agg.aggregate(value).over(_preceding_rows_window(keys, order, agg.backward))


def _preceding_rows_window(
    keys: Sequence[str], order: Order, backward: bool
) -> WindowSpec:
    direction = desc if backward else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_partitioned_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    partitioned = _range_partition(df, [*keys, *order])
    join_key = struct(*keys, "_slice").alias("_piece")
    partition_totals = partitioned.groupBy(*keys, "_slice").agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    prefix_totals = partition_totals.select(
        join_key,
        *[
            _aggregate_over_window(agg, col(name), keys, ["_slice"]).alias(
                f"_carried_{name}"
            )
            for name, agg in aggregates.items()
        ],
    )
    # Safe to broadcast: there is at most one hot key per task and each range bound splits one of
    # them, so ``prefix_totals`` has fewer than two rows per task.
    joined = partitioned.select("*", join_key).join(broadcast(prefix_totals), "_piece")
    results = {
        name: agg.combine(
            _aggregate_over_window(agg, agg.value, [*keys, "_slice"], order),
            col(f"_carried_{name}"),
        )
        for name, agg in aggregates.items()
    }
    return joined.withColumns(results).drop("_slice", *prefix_totals.columns)
