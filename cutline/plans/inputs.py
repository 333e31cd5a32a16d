"""Shared readers for the programme pool and student requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.functions.numbers import to_number
from cutline.functions.tracks import group_to_track
from cutline.operators.selection import latest_per_key
from cutline.schemas import MARKET_KEYS
from cutline.sources.tables import read_table

BAND_COLUMNS = [*MARKET_KEYS, "rank_lo", "rank_hi"]
REQUEST_ORDER = ["submitted_at", "request_id"]
UPDATE_ORDER = ["changed_at", "update_id"]
CHOICE_ORDER = ["choice_no", "choice_id"]


def with_pool_rank(pool: DataFrame) -> DataFrame:
    """Add ``pool_rank``: last year's cutoff rank parsed as a number, or null if non-numeric."""
    return pool.withColumn("pool_rank", to_number(col("last_year_rank")))


def with_track(requests: DataFrame) -> DataFrame:
    """Add ``track``, derived from each request's subject group."""
    return requests.withColumn("track", group_to_track(col("subject_group")))


def read_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the programme pool and add ``pool_rank``."""
    return with_pool_rank(read_table(spark, data_dir, "programme_pool"))


def read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``request_id`` and ``columns`` for every request, deduplicating redelivered rows."""
    requests = with_track(read_table(spark, data_dir, "student_requests"))
    return requests.select("request_id", *columns).distinct()


def read_latest_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``student_id`` and ``columns`` for each student's latest request, even if invalid."""
    requests = with_track(read_table(spark, data_dir, "student_requests"))
    projected = requests.select(
        *dict.fromkeys(["student_id", *columns, *REQUEST_ORDER])
    )
    return latest_per_key(projected, ["student_id"], REQUEST_ORDER).select(
        "student_id", *columns
    )
