"""DataFrame size estimation and partition sizing. Nothing here triggers a Spark job."""

from pyspark.sql import Column, DataFrame, SparkSession

HOT_KEY_ROWS_CONF = "spark.cutline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_BYTES_PER_EXPENSIVE_TASK = 1 << 20
_STORED_BYTES_PER_ROW = 32


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that uses the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its input file sizes.

    Filters do not reduce the estimate, and joins are estimated as if all rows matched.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` fits in one task, making skew handling unnecessary."""
    return (
        get_input_bytes(df)
        <= get_hot_key_threshold(df.sparkSession) * _STORED_BYTES_PER_ROW
    )


def get_expensive_task_count(df: DataFrame) -> int:
    """Like ``get_task_count``, but limit small inputs to one task per core."""
    spark = df.sparkSession
    num_tasks = get_task_count(spark)
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks > num_cores and not df.isStreaming:
        return min(
            num_tasks, max(num_cores, get_input_bytes(df) // _BYTES_PER_EXPENSIVE_TASK)
        )
    return num_tasks


def repartition_for_compute(
    df: DataFrame, *keys: str | Column, min_tasks: int = 1
) -> DataFrame:
    """Repartition ``df`` for work dominated by per-row processing cost rather than data size.

    By default, Spark would put a few megabytes of workbooks or requests in a single partition.
    """
    # Spark removes a repartition that matches an aggregation's shuffle, then coalesces that shuffle
    # into few partitions. Repeating a key keeps the grouping but makes it a distinct shuffle.
    return df.repartition(
        max(get_expensive_task_count(df), min_tasks), *keys, *keys[:1]
    )


def repartition_if_small(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Like ``repartition_for_compute``, but skip the shuffle if the scan already uses all cores."""
    spark = df.sparkSession
    split_bytes = _get_sql_conf(spark).filesMaxPartitionBytes()
    min_bytes = split_bytes * spark.sparkContext.defaultParallelism
    return (
        df
        if not df.isStreaming and get_input_bytes(df) >= min_bytes
        else repartition_for_compute(df, *keys)
    )


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM ``SQLConf``, which parses sizes such as ``10MB`` into numbers."""
    return spark._jsparkSession.sessionState().conf()
