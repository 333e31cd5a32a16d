"""Streaming jobs that process updates to the programme pool."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    sequence,
    struct,
    when,
)

from cutline.concurrency import side_by_side
from cutline.functions.times import micros, micros_between, utc_date
from cutline.operators.bands import band_join
from cutline.plans.inputs import BAND_COLUMNS, UPDATE_ORDER, read_pool, with_pool_rank
from cutline.schemas import MARKET_KEYS
from cutline.sinks.destination import Destination
from cutline.sinks.tables import DEFAULT_COMPACT_EVERY, AppendTable, UpsertTable
from cutline.sources.tables import DEFAULT_BATCH_BYTES, stream_table
from cutline.storage import join_uri, scratch_folder, write_table
from cutline.streaming.deliveries import deduplicate_stream
from cutline.streaming.request_feed import stream_requests
from cutline.streaming.runner import process_available_batches

_ALERT_DAYS = 1
_MAJOR_KEY = [*MARKET_KEYS, "major_name"]
_POOL_ROWS_SCHEMA = (
    "pool_id bigint, area_id bigint, track string, major_name string, pool_rank double"
)
_MAJOR_RANKS_SCHEMA = "area_id bigint, track string, major_name string, n_programmes bigint, mean_rank double"
_EVENTS_SCHEMA = (
    "area_id bigint, track string, day date, request_id bigint, student_id bigint, rank_lo bigint, "
    "rank_hi bigint, submitted_at timestamp, update_id bigint, pool_id bigint, pool_rank double, "
    "changed_at timestamp"
)
_REQUEST_COLUMNS = ["request_id", "student_id", *BAND_COLUMNS, "submitted_at"]
_UPDATE_COLUMNS = ["update_id", "pool_id", *MARKET_KEYS, "pool_rank", "changed_at"]
_ALERTS_SCHEMA = (
    "request_id bigint, update_id bigint, student_id bigint, pool_id bigint, pool_rank double, "
    "changed_at timestamp"
)


def _stream_updates(spark: SparkSession, data_dir: str, batch_bytes: int) -> DataFrame:
    """Stream pool updates with their ``pool_rank``, which is null for a withdrawal."""
    updates = with_pool_rank(stream_table(spark, data_dir, "pool_updates", batch_bytes))
    return updates.withColumn("pool_rank", when(~col("withdrawn"), col("pool_rank")))


def _aggregate_major_ranks(pool: DataFrame) -> DataFrame:
    n_programmes = count("pool_rank").alias("n_programmes")
    return pool.groupBy(*_MAJOR_KEY).agg(
        n_programmes, avg("pool_rank").alias("mean_rank")
    )


def stream_pool_major_ranks(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    to: Destination | None = None,
) -> DataFrame:
    """Incrementally maintain the mean cutoff rank per major from pool updates.

    Each batch recomputes only the old and new majors of its rows. Majors are re-aggregated from
    their rows rather than adjusted by deltas, so an extreme mistyped rank leaves no residual error
    once corrected. The pool is bucketed by id and by major, and a batch reads only affected buckets.
    """
    output_dir = (to or Destination(spark)).path("stream_pool_major_ranks")
    by_id, by_major = (
        UpsertTable(
            spark,
            join_uri(output_dir, name),
            _POOL_ROWS_SCHEMA,
            keys,
            bucket_by=bucket_by,
        )
        for name, keys, bucket_by in [
            ("pool_by_id", ["pool_id"], ["pool_id"]),
            ("pool_by_major", [*_MAJOR_KEY, "pool_id"], _MAJOR_KEY),
        ]
    )
    summary = UpsertTable(
        spark, join_uri(output_dir, "rows"), _MAJOR_RANKS_SCHEMA, _MAJOR_KEY
    )
    pool = read_pool(spark, data_dir)
    with side_by_side(spark) as submit:
        submit(by_id.merge, pool, 0)
        submit(by_major.merge, pool.dropna(subset=_MAJOR_KEY), 0)
        submit(summary.merge, _aggregate_major_ranks(pool.dropna(subset=_MAJOR_KEY)), 0)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        # Keep a null-rank tombstone in a row's previous major, so an emptied major gets a count of 0.
        previous_majors = by_id.read(touching=updates).drop("pool_rank")
        combined = updates.unionByName(
            previous_majors, allowMissingColumns=True
        ).dropna(subset=_MAJOR_KEY)
        upserts = combined.groupBy(*_MAJOR_KEY, "pool_id").agg(
            F.max("pool_rank").alias("pool_rank")
        )
        with scratch_folder(spark) as scratch_dir:
            upserts = write_table(upserts, scratch_dir)
            by_major.merge(upserts, batch_id + 1)
            summary.merge(
                _aggregate_major_ranks(by_major.read(touching=upserts)), batch_id + 1
            )
        # Merge this table last: a replayed batch needs to read each row's previous major.
        by_id.merge(updates, batch_id + 1)

    latest_update = F.max(struct(*UPDATE_ORDER, *_MAJOR_KEY, "pool_rank")).alias(
        "deciding"
    )
    latest = (
        _stream_updates(spark, data_dir, batch_bytes)
        .groupBy("pool_id")
        .agg(latest_update)
    )
    process_available_batches(
        latest.select("pool_id", "deciding.*").drop(*UPDATE_ORDER),
        output_dir,
        upsert_batch,
        "update",
    )
    return summary.read().filter("n_programmes > 0")


def stream_update_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    to: Destination | None = None,
) -> DataFrame:
    """Alert students when a programme in their band is updated or added within a day of a request.

    Either side may arrive late, so a stream-stream join could never evict state. Instead, both
    streams are appended to an event log. Each batch is joined with itself and with logged events
    from the same and adjacent days, so a pair is emitted exactly once: in the batch where its second
    event arrives. The log is bucketed by market and day, and a batch reads only relevant buckets.
    """
    output_dir = (to or Destination(spark)).path("stream_update_alerts")
    alerts = AppendTable(spark, join_uri(output_dir, "rows"), _ALERTS_SCHEMA)
    event_log = AppendTable(
        spark,
        join_uri(output_dir, "log"),
        _EVENTS_SCHEMA,
        DEFAULT_COMPACT_EVERY,
        [*MARKET_KEYS, "day"],
    )

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        day_range = sequence(col("day") - _ALERT_DAYS, col("day") + _ALERT_DAYS)
        history = event_log.read(touching=batch.withColumn("day", explode(day_range)))
        new_alerts = _build_alerts(batch, history.unionByName(batch)).unionByName(
            _build_alerts(history, batch)
        )
        # Write alerts first: recomputing them on replay requires the log's state before this batch.
        alerts.append(new_alerts, batch_id)
        event_log.append(batch, batch_id)

    requests = stream_requests(spark, data_dir, batch_bytes, *_REQUEST_COLUMNS[1:])
    updates = _stream_updates(spark, data_dir, batch_bytes).select(*_UPDATE_COLUMNS)
    events = requests.unionByName(
        deduplicate_stream(updates, "update_id"), allowMissingColumns=True
    )
    day = utc_date(coalesce("submitted_at", "changed_at"))
    process_available_batches(events.withColumn("day", day), output_dir, emit_alerts)
    return alerts.read()


def _build_alerts(request_events: DataFrame, update_events: DataFrame) -> DataFrame:
    """Join the requests in ``request_events`` to the matching updates in ``update_events``."""
    requests = request_events.filter("request_id IS NOT NULL").select(
        *_REQUEST_COLUMNS, "day"
    )
    request_days = explode(sequence(col("day") - _ALERT_DAYS, col("day"))).alias("day")
    updates = update_events.filter("update_id IS NOT NULL").select(
        *_UPDATE_COLUMNS, request_days
    )
    delay = micros_between(col("submitted_at"), col("changed_at"))
    matches = band_join(requests, "request_id", updates, [*MARKET_KEYS, "day"])
    return matches.filter(delay.between(1, micros(timedelta(days=_ALERT_DAYS))))
