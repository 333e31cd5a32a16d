"""Hot key detection and skew-aware joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and it detects skew by input bytes, not by a key's output rows. The joins in this module
choose between three strategies:

* If the right side is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast. The left
  side is not shuffled by key, so key skew has no effect.
* Otherwise, rows are counted per key. If there are no hot keys, a regular join is used.
* Otherwise, only the hot keys are salted.

Every strategy returns the same result as a regular join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cutline.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_hot_key_threshold,
    get_input_bytes,
    is_small,
    repartition_for_compute,
    get_task_count,
)
from cutline.storage import materialize

_TILES_PER_TASK = 4
_SALT_COLUMNS = ["_left_part", "_right_part"]


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have too many rows for one task. Falsy if there are none.

    ``splits`` holds a 64-bit hash of each hot key and its number of left and right salt buckets.
    To bound its size, it lists only the largest keys, at most one per task. Any omitted key is no
    larger than an average task and is joined without salting.
    """

    keys: Sequence[str]
    splits: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.splits is not None

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have a hot key."""
        return self._join(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that do not have a hot key."""
        return self._join(df, "left_anti") if self else df

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket counts ``_left_parts`` and ``_right_parts`` (1 for non-hot keys)."""
        return self._join(df, "left").fillna(1, ["_left_parts", "_right_parts"])

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn("_key", xxhash64(*self.keys))
        return hashed.join(broadcast(self.splits), "_key", how).drop("_key")


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    other: DataFrame | None = None,
    weight: str = "1",
) -> HotKeys:
    """Find the keys with too many rows in ``df``, or in its join with ``other`` if given.

    ``weight`` is a SQL expression that gives each ``df`` row's contribution to the row count.
    """
    spark = df.sparkSession
    threshold = get_hot_key_threshold(spark)
    n_tasks = get_task_count(spark)
    if other is None and weight == "1" and is_small(df):
        return HotKeys(keys)
    key_hash = xxhash64(*keys).alias("_key")
    weighted_keys = df.select(key_hash, expr(weight).alias("weight"))
    if other is not None:
        weighted_keys = weighted_keys.union(other.select(key_hash, lit(None)))
    key_counts = weighted_keys.groupBy("_key").agg(
        expr("sum(weight) AS n_left"),
        expr("greatest(count_if(weight IS NULL), 1D) AS n_right"),
    )
    # Split each hot key's n_left x n_right output into tiles, one per pair of salt buckets.
    # Near-square tiles minimize row replication, and tiles well below the threshold keep the load
    # balanced even when two of them hash to the same task.
    splits = (
        key_counts.withColumn("n_pairs", expr("n_left * n_right"))
        .filter(col("n_pairs") > threshold)
        .orderBy(desc("n_pairs"))
        .limit(n_tasks)
        .selectExpr(
            "*",
            f"least({n_tasks}, ceil({_TILES_PER_TASK} * n_pairs / {threshold})) AS tiles",
        )
        .selectExpr(
            "*", "least(tiles, ceil(sqrt(tiles * n_left / n_right))) AS _left_parts"
        )
        .selectExpr("*", "ceil(least(tiles / _left_parts, n_right)) AS _right_parts")
        .select("_key", "_left_parts", "_right_parts")
        .toArrow()
    )
    return HotKeys(keys, spark.createDataFrame(splits) if splits.num_rows else None)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast ``df`` automatically."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_broadcast_by_file_size(df: DataFrame) -> bool:
    """Return whether both the size estimate and the input files fit the broadcast threshold."""
    return _fits_broadcast(df) and get_input_bytes(df) <= get_broadcast_threshold(
        df.sparkSession
    )


def materialise_with_stats(aggregated: DataFrame) -> DataFrame:
    """Materialize an aggregate to get accurate size statistics, unless already broadcastable.

    Spark estimates an aggregate to be as large as its input even when it is far smaller, and would
    shuffle a large table to join it. Once materialized, it is broadcast if its actual size allows.
    """
    return aggregated if _fits_broadcast(aggregated) else materialize(aggregated)


def materialise_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is small, so counting and then joining it computes it once."""
    return df if is_small(df) else materialize(df)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    *,
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    If ``facts`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as
    ``count_on`` to use for hot key detection.
    """
    if is_small(facts) or _fits_broadcast(dimension):
        return facts.join(dimension, list(keys), how)
    hot_keys = find_hot_keys(facts if count_on is None else count_on, keys)
    facts, dimension, join_keys = _salt_both_sides(facts, dimension, hot_keys)
    return facts.join(dimension, join_keys, how).drop(*_SALT_COLUMNS)


def shuffle_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup_join`` on exploded inputs as a sort-merge join, never broadcasting.

    Spark's size estimates ignore the rows added by an explode, so it would underestimate both sides.
    """
    facts, dimension, join_keys = _salt_both_sides(
        facts, dimension, find_hot_keys(facts, keys)
    )
    return facts.join(dimension.hint("merge"), join_keys).drop(*_SALT_COLUMNS)


def skew_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Run a left join that handles skew on either side. See ``lookup_join`` for ``count_on``."""
    if (is_small(left) and is_small(right)) or _fits_broadcast(right):
        return left.join(right, list(keys), "left")
    right = right.dropna(subset=list(keys))
    if not (
        hot_keys := find_hot_keys(left if count_on is None else count_on, keys, right)
    ):
        return left.join(right, list(keys), "left")
    # A left row is replicated across salt buckets only if its key has multiple right rows. At least
    # one replica is then guaranteed to match, so the unmatched replicas are dropped.
    flagged_left = hot_keys.with_parts(left).select(
        *left.columns, expr("_right_parts > 1 AS _is_copied")
    )
    left, right, join_keys = _salt_both_sides(
        flagged_left, right.withColumn("_is_match", lit(True)), hot_keys
    )
    joined = left.join(right, join_keys, "left").filter("_is_match OR NOT _is_copied")
    return joined.drop(*_SALT_COLUMNS, "_is_match", "_is_copied")


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], partition_key: str
) -> DataFrame:
    """Run an inner join at full parallelism, for joins that output far more rows than they read.

    ``partition_key`` is a left column with few rows per value. If the right side is broadcast, the
    result is partitioned by that column, so grouping by it needs no further shuffle.
    """
    spark = left.sparkSession
    if fits_broadcast_by_file_size(right):
        return repartition_for_compute(left, partition_key).join(
            broadcast(right), list(keys)
        )
    left, right, join_keys = _salt_both_sides(
        left, right, find_hot_keys(left, keys, right)
    )
    # Prevent an automatic broadcast: Spark's size estimates ignore the rows added by an explode.
    joined = left.repartition(get_task_count(spark), *join_keys).join(
        right.hint("merge"), join_keys
    )
    return joined.drop(*_SALT_COLUMNS)


def salted_join(left: DataFrame, right: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Inner join on ``hot_keys.keys``, for loops that detect hot keys once and join repeatedly."""
    left, right, join_keys = _salt_both_sides(left, right, hot_keys)
    return left.join(right, join_keys).drop(*_SALT_COLUMNS)


def _salt_both_sides(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys on both sides and return the two DataFrames and their join keys."""
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in hot_keys.keys):
        raise TypeError(
            f"join keys {list(hot_keys.keys)} need the same types on both sides"
        )
    if not hot_keys:
        return left, right, list(hot_keys.keys)
    join_keys = [*hot_keys.keys, *_SALT_COLUMNS]
    return (
        _salt_and_replicate(left, hot_keys, "_left", "_right"),
        _salt_and_replicate(right, hot_keys, "_right", "_left"),
        join_keys,
    )


def _salt_and_replicate(
    df: DataFrame, hot_keys: HotKeys, side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt bucket on ``side`` and replicate it to all ``other_side`` buckets."""
    # The salt must be deterministic across task retries, which rules out random numbers and
    # floating-point sums. The partition id preserves the input distribution of duplicate rows.
    stable_columns = [
        name for name, dtype in df.dtypes if dtype not in ("float", "double")
    ]
    salt = xxhash64(spark_partition_id(), *stable_columns)
    return hot_keys.with_parts(df).select(
        *df.columns,
        pmod(salt, col(f"{side}_parts")).alias(f"{side}_part"),
        explode(sequence(lit(0), col(f"{other_side}_parts") - 1)).alias(
            f"{other_side}_part"
        ),
    )
