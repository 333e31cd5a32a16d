"""Exact medians computed without loading a whole group into memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from cutline.operators.ordered import sum_after, sum_before, with_running_aggregates
from cutline.operators.skew import materialise_with_stats


def median_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median non-null ``value_col`` per key, averaging the middle two for even counts."""
    histogram = materialise_with_stats(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    count = col("count")
    cumulative_counts = with_running_aggregates(
        histogram,
        keys,
        [value_col],
        {"_below": sum_before(count), "_above": sum_after(count)},
    )
    # A middle value has at most half of the rows on either side of it.
    middle_values = cumulative_counts.filter(
        F.abs(col("_below") - col("_above")) <= count
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))
