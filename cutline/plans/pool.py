"""Maintain the advisers' programme pool: typed storage, upserts and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from cutline.functions.tracks import resolve_track
from cutline.operators.ordered import min_after, sum_before, with_running_aggregates
from cutline.operators.selection import latest_per_key, top_per_key
from cutline.plans.inputs import UPDATE_ORDER, read_pool
from cutline.schemas import MARKET_KEYS, POOL_COLUMNS, TABLES
from cutline.sinks.destination import Destination
from cutline.sinks.tables import UpsertTable
from cutline.sources.tables import read_table

_TYPED_POOL_SCHEMA = (
    "pool_id bigint, area_id bigint, school_code string, school_name string, major_code string, "
    "major_name string, seats int, tuition int, pool_rank double, track string"
)
_TYPED_POOL_COLUMNS = ["pool_id", *POOL_COLUMNS[:-1], "pool_rank"]
_MERGE_METADATA_SCHEMA = (
    "origin string, update_id bigint, changed_at timestamp, withdrawn boolean"
)


def scan_track(spark: SparkSession, store: Destination, group: str) -> DataFrame:
    """Read the published pool for a subject group, scanning only its track's partition."""
    track = resolve_track(group)
    path = store.current("pool_store_by_track", "rows")
    pool = spark.read.schema(_TYPED_POOL_SCHEMA).parquet(path)
    return pool.filter(col("track") == track).select(*_TYPED_POOL_COLUMNS)


def pool_store_by_track(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "理",
    to: Destination | None = None,
) -> DataFrame:
    """Publish the pool partitioned by track, and return the rows for one subject group.

    Ranks are stored as numbers rather than free text, so band filters can push down to Parquet.
    """
    resolve_track(group)
    to = to or Destination(spark)
    with to.release("pool_store_by_track") as release:
        pool = read_pool(spark, data_dir).select(*_TYPED_POOL_COLUMNS)
        pool.write.partitionBy("track").parquet(release.path("rows"))
    return scan_track(spark, to, group)


def top_schools_per_major(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the ``k`` most selective schools for each major in each area and track."""
    major_keys = [*MARKET_KEYS, "major_name"]
    schools = (
        read_pool(spark, data_dir)
        .dropna(subset=["pool_rank", "school_name", "major_name"])
        .groupBy(*major_keys, "school_name")
        .agg(F.min("pool_rank").alias("best_rank"))
    )
    counts = schools.groupBy(*major_keys).agg(count("best_rank").alias("n_schools"))
    return (
        top_per_key(schools, major_keys, ["best_rank", "school_name"], k, "list_pos")
        .join(counts, major_keys)
        .select(*major_keys, "list_pos", "school_name", "best_rank", "n_schools")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each pool row, by event time rather than arrival time."""
    return latest_per_key(updates, ["pool_id"], UPDATE_ORDER)


def _batch_by_arrival_time(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the updates into batches covering equal intervals of arrival time."""
    arrival_micros = unix_micros("received_at")
    earliest, latest = updates.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    if earliest is None:
        return []
    interval = (latest - earliest) // n_batches + 1
    starts = range(earliest, latest + 1, interval)
    return [
        updates.filter(arrival_micros.between(start, start + interval - 1))
        for start in starts
    ]


def pool_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = 3,
    to: Destination | None = None,
) -> DataFrame:
    """Upsert the season's corrections, additions and withdrawals into the stored pool.

    The table stores the event time of each row's latest update and keeps withdrawals as tombstones,
    so stale late-arriving updates are ignored and replaying a batch is idempotent.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    to = to or Destination(spark)
    pool = read_table(spark, data_dir, "programme_pool")
    schema = f"{TABLES['programme_pool'].toDDL()}, {_MERGE_METADATA_SCHEMA}"
    table = UpsertTable(
        spark, to.path("pool_upsert"), schema, ["pool_id"], UPDATE_ORDER
    )
    if table.next_batch_no() == 0:
        table.merge(
            pool.withColumns({"origin": lit("kept"), "withdrawn": lit(False)}), 0
        )

    existing_ids = pool.select("pool_id", lit("updated").alias("origin"))
    for batch in _batch_by_arrival_time(
        read_table(spark, data_dir, "pool_updates"), n_batches
    ):
        changes = (
            get_latest_updates(batch)
            .join(existing_ids, "pool_id", "left")
            .fillna({"origin": "added"})
        )
        table.merge(changes, table.next_batch_no())
    return table.read().filter("NOT withdrawn").drop("changed_at", "withdrawn")


def pool_version_history(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Publish each pool row's versions and validity intervals (SCD Type 2) to audit past advice."""
    to = to or Destination(spark)
    originals = read_table(spark, data_dir, "programme_pool").withColumn(
        "withdrawn", lit(False)
    )
    updates = read_table(spark, data_dir, "pool_updates").drop("received_at").distinct()
    # An original row has a null ``changed_at``, so it sorts before all its updates.
    changelog = with_running_aggregates(
        updates.unionByName(originals, allowMissingColumns=True),
        ["pool_id"],
        UPDATE_ORDER,
        {
            "n_earlier": sum_before((~col("withdrawn")).cast("int")),
            "valid_to": min_after(col("changed_at")),
        },
    )
    versions = changelog.filter("NOT withdrawn").select(
        "pool_id",
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        "update_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
        *POOL_COLUMNS,
    )
    with to.release("pool_version_history") as release:
        return release.write(versions)
