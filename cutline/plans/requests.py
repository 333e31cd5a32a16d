"""Validate and aggregate shortlist requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    when,
)

from cutline.functions.times import utc_date
from cutline.operators.bands import has_band, in_band
from cutline.operators.skew import lookup_join, materialise_with_stats
from cutline.plans.inputs import with_track
from cutline.schemas import MARKET_KEYS
from cutline.sinks.destination import Destination
from cutline.sources.tables import read_table

# 2**13 registers per HyperLogLog sketch give a standard error of about 1% on distinct students.
SKETCH_BITS = 13


def request_validation_error() -> Column:
    """Return a request's validation error, or null if it is valid. Requires a ``track`` column."""
    return (
        when(isnull("track"), "unknown_group")
        .when(has_band().isNull(), "missing_bound")
        .when(~has_band(), "inverted_band")
    )


def request_validation(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Validate requests and quarantine the invalid ones with a rejection reason.

    The output is deduplicated and partitioned into ``outcome=usable`` and ``outcome=quarantined``.
    """
    to = to or Destination(spark)
    raw_requests = with_track(read_table(spark, data_dir, "student_requests"))
    requests = raw_requests.groupBy(*raw_requests.columns).agg(
        count("*").alias("n_copies")
    )
    pool_markets = materialise_with_stats(
        read_table(spark, data_dir, "programme_pool").select(*MARKET_KEYS).distinct()
    )
    validated = (
        lookup_join(
            requests,
            pool_markets.withColumn("status", lit("ok")),
            MARKET_KEYS,
            count_on=raw_requests,
        )
        .withColumn(
            "status", coalesce(request_validation_error(), "status", lit("no_pool"))
        )
        .withColumn(
            "rank_in_band", when(has_band().isNotNull(), in_band("student_rank"))
        )
        .withColumn(
            "outcome", when(col("status") == "ok", "usable").otherwise("quarantined")
        )
    )
    with to.release("request_validation") as release:
        validated = release.write(validated, partition_by=["outcome"])
    return validated.select("request_id", "track", "status", "rank_in_band", "n_copies")


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students per area and day, with totals that avoid double counting.

    The totals are unions of the daily sketches, so the requests are read and shuffled only once.
    """
    return (
        read_table(spark, data_dir, "student_requests")
        .groupBy("area_id", utc_date(col("submitted_at")).alias("request_day"))
        .agg(hll_sketch_agg("student_id", SKETCH_BITS).alias("students"))
        .cube("area_id", "request_day")
        .agg(hll_sketch_estimate(hll_union_agg("students")).alias("approx_students"))
    )
