"""Streaming jobs that process and track shortlist requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    when,
)

from cutline.functions.times import micros, micros_between, period_start
from cutline.functions.tracks import TRACKS
from cutline.operators.bands import RankedProgrammes
from cutline.operators.skew import lookup_join
from cutline.plans.inputs import BAND_COLUMNS, REQUEST_ORDER, read_pool, with_track
from cutline.plans.requests import request_validation_error
from cutline.plans.shortlists import match_requests
from cutline.schemas import MARKET_KEYS, TABLES
from cutline.sinks.destination import Destination
from cutline.sinks.tables import AppendTable, UpsertTable
from cutline.sources.tables import DEFAULT_BATCH_BYTES, stream_table
from cutline.storage import join_uri, scratch_folder, write_table
from cutline.streaming.deliveries import deduplicate_stream
from cutline.streaming.runner import process_available_batches

LATENESS_THRESHOLD = timedelta(minutes=60)
SESSION_GAP = timedelta(minutes=30)

_SHORTLISTS_SCHEMA = "request_id bigint, pool_id bigint, student_id bigint, list_pos int, pool_rank double"
_CURRENT_REQUESTS_SCHEMA = (
    "student_id bigint, request_id bigint, area_id bigint, track string, student_rank bigint, "
    "rank_lo bigint, rank_hi bigint, submitted_at timestamp, n_requests bigint"
)
_HOURLY_LOAD_SCHEMA = (
    "area_id bigint, hour_start timestamp, n_requests bigint, n_physics bigint, n_history bigint, "
    "n_late bigint"
)
_SLOTS_SCHEMA = (
    "student_id bigint, slot timestamp, band struct<rank_lo: bigint, rank_hi: bigint>, "
    "first_at timestamp, last struct<submitted_at: timestamp, request_id: bigint>, "
    "n_requests bigint"
)
_SESSIONS_SCHEMA = (
    "student_id bigint, session_start timestamp, session_end timestamp, n_requests bigint, "
    "n_bands bigint, last_request_id bigint"
)


def stream_requests(
    spark: SparkSession, data_dir: str, batch_bytes: int, *columns: str
) -> DataFrame:
    """Stream the ``request_id`` and ``columns`` of each request, deduplicated by ``request_id``."""
    requests = with_track(
        stream_table(spark, data_dir, "student_requests", batch_bytes)
    )
    return deduplicate_stream(requests.select("request_id", *columns), "request_id")


def stream_request_shortlists(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    to: Destination | None = None,
) -> DataFrame:
    """Append each request's shortlist to a table exactly once; quarantine invalid requests."""
    output_dir = (to or Destination(spark)).path("stream_request_shortlists")
    schema = TABLES["student_requests"]
    shortlists = AppendTable(spark, join_uri(output_dir, "rows"), _SHORTLISTS_SCHEMA)
    quarantine = AppendTable(
        spark, join_uri(output_dir, "quarantine"), f"{schema.toDDL()}, reason string"
    )
    pool = read_pool(spark, data_dir).select(
        "pool_id", *MARKET_KEYS, "major_name", "pool_rank"
    )
    programmes = RankedProgrammes(pool)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(batch.filter("reason IS NOT NULL"), batch_id)
        valid_requests = batch.filter("reason IS NULL").select(
            "request_id", "student_id", *BAND_COLUMNS
        )
        shortlists.append(match_requests(valid_requests, programmes), batch_id)

    requests = stream_requests(spark, data_dir, batch_bytes, *schema.names[1:], "track")
    process_available_batches(
        requests.withColumn("reason", request_validation_error()),
        output_dir,
        process_batch,
    )
    return shortlists.read()


def stream_current_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    to: Destination | None = None,
) -> DataFrame:
    """Maintain a table of each student's latest request and total request count."""
    output_dir = (to or Destination(spark)).path("stream_current_requests")
    table = UpsertTable(
        spark, join_uri(output_dir, "rows"), _CURRENT_REQUESTS_SCHEMA, ["student_id"]
    )
    detail_columns = [*BAND_COLUMNS, "student_rank"]
    students = (
        stream_requests(
            spark, data_dir, batch_bytes, "student_id", "submitted_at", *detail_columns
        )
        .groupBy("student_id")
        .agg(
            F.max(struct(*REQUEST_ORDER, *detail_columns)).alias("latest"),
            count("*").alias("n_requests"),
        )
    )
    process_available_batches(
        students.select("student_id", "latest.*", "n_requests"),
        output_dir,
        table.merge,
        "update",
    )
    return table.read()


def stream_request_load(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    to: Destination | None = None,
) -> DataFrame:
    """Maintain request and late-arrival counts per area and UTC hour of submission."""
    output_dir = (to or Destination(spark)).path("stream_request_load")
    table = UpsertTable(
        spark,
        join_uri(output_dir, "rows"),
        _HOURLY_LOAD_SCHEMA,
        ["area_id", "hour_start"],
    )
    submitted_at = col("submitted_at")
    is_late = micros_between(submitted_at, col("received_at")) > micros(
        LATENESS_THRESHOLD
    )
    hourly_counts = (
        stream_requests(
            spark, data_dir, batch_bytes, *MARKET_KEYS, "submitted_at", "received_at"
        )
        .groupBy(
            "area_id",
            period_start(submitted_at, timedelta(hours=1)).alias("hour_start"),
        )
        .agg(
            count("*").alias("n_requests"),
            *[count_if(col("track") == track).alias(f"n_{track}") for track in TRACKS],
            count_if(is_late).alias("n_late"),
        )
    )
    process_available_batches(hourly_counts, output_dir, table.merge, "update")
    return table.read()


def stream_advice_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    to: Destination | None = None,
) -> DataFrame:
    """Maintain a table of each student's sessions: runs of requests at most 30 minutes apart.

    Spark's session windows emit a session only once a watermark has closed it, and then drop late
    requests. This job aggregates into 30-minute slots instead. A session gap cannot fit within a
    slot, so each batch can recompute the sessions of the affected students from their slots.
    """
    output_dir = (to or Destination(spark)).path("stream_advice_sessions")
    slot_keys = ["student_id", "slot", "band"]
    slots = UpsertTable(
        spark,
        join_uri(output_dir, "slots"),
        _SLOTS_SCHEMA,
        slot_keys,
        bucket_by=["student_id"],
    )
    sessions = UpsertTable(
        spark, join_uri(output_dir, "rows"), _SESSIONS_SCHEMA, ["student_id"]
    )

    def update_sessions(changed_slots: DataFrame, batch_id: int) -> None:
        slots.merge(changed_slots, batch_id)
        with scratch_folder(spark) as scratch_dir:
            student_slots = write_table(slots.read(touching=changed_slots), scratch_dir)
            sessions.merge(_sessionize_slots(student_slots), batch_id)

    columns = ["student_id", "submitted_at", "rank_lo", "rank_hi"]
    slot_aggregates = (
        stream_requests(spark, data_dir, batch_bytes, *columns)
        .groupBy(
            "student_id",
            period_start(col("submitted_at"), SESSION_GAP).alias("slot"),
            struct("rank_lo", "rank_hi").alias("band"),
        )
        .agg(
            F.min("submitted_at").alias("first_at"),
            F.max(struct(*REQUEST_ORDER)).alias("last"),
            count("*").alias("n_requests"),
        )
    )
    process_available_batches(slot_aggregates, output_dir, update_sessions, "update")
    return sessions.read()


def _sessionize_slots(slots: DataFrame) -> DataFrame:
    """Merge each student's slots into sessions.

    The window runs over one row per student and slot, so it is bounded at 48 rows per student per
    day regardless of request volume.
    """
    slot_keys = ["student_id", "slot"]
    student_window = Window.partitionBy("student_id").orderBy("slot")
    gap_micros = micros_between(lag("last_at").over(student_window), col("first_at"))
    new_session_start = when(
        gap_micros.isNull() | (gap_micros > micros(SESSION_GAP)), col("first_at")
    )
    session_starts = (
        slots.groupBy(*slot_keys)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last.submitted_at").alias("last_at"),
        )
        .withColumn("opens_at", new_session_start)
        .select(
            *slot_keys, F.max("opens_at").over(student_window).alias("session_start")
        )
    )
    return (
        lookup_join(slots, session_starts, slot_keys)
        .groupBy("student_id", "session_start")
        .agg(
            F.max("last.submitted_at").alias("session_end"),
            F.sum("n_requests").alias("n_requests"),
            count_distinct("band").alias("n_bands"),
            F.max("last")["request_id"].alias("last_request_id"),
        )
    )
