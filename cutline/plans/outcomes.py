"""Shortlist adoption and outcome metrics for an admissions season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from cutline.operators.bands import (
    BAND_BOUNDARIES,
    band_join,
    has_band,
    with_cumulative_totals,
)
from cutline.operators.skew import lookup_join, materialise_for_reuse
from cutline.plans.inputs import (
    BAND_COLUMNS,
    read_latest_requests,
    read_pool,
    with_track,
)
from cutline.schemas import MARKET_KEYS
from cutline.sources.tables import read_table

_CHOICE_KIND_FILTERS = {"advised": "is_advised", "other": "NOT is_advised"}


def advice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students who received and followed a shortlist, and compute their choices' reach rates.

    Students are grouped by the area and track of their latest request. A choice is advised if it is
    on the shortlist of any of their requests. Shortlists are never materialised: cumulative totals
    identify the non-empty bands, and each student's bands are joined only to their own choices.
    """
    requests = with_track(read_table(spark, data_dir, "student_requests"))
    bands = materialise_for_reuse(
        requests.select("student_id", *BAND_COLUMNS)
        .filter(has_band())
        .dropna()
        .distinct()
    )
    pool = read_pool(spark, data_dir).select("pool_id", *MARKET_KEYS, "pool_rank")
    non_empty_bands = with_cumulative_totals(
        bands, "student_id", pool, BAND_BOUNDARIES
    ).filter("n_hi > n_lo")
    shortlisted = non_empty_bands.selectExpr(
        "student_id", "true AS is_shortlisted"
    ).distinct()
    choice_counts = _count_choices(
        read_table(spark, data_dir, "filed_choices"), bands, pool
    )
    return (
        read_latest_requests(spark, data_dir, *MARKET_KEYS)
        .join(shortlisted, "student_id", "left")
        .join(choice_counts, "student_id", "left")
        .groupBy(*MARKET_KEYS)
        .agg(
            count("*").alias("n_students"),
            count("is_shortlisted").alias("n_shortlisted"),
            count("advised").alias("n_filed"),
            expr("count_if(advised.n > 0) AS n_followed"),
            *[
                expr(f"zeroifnull(sum({kind}.n)) AS n_{kind}")
                for kind in _CHOICE_KIND_FILTERS
            ],
            *[
                expr(
                    f"try_divide(sum({kind}.reached), sum({kind}.known)) AS {kind}_reach_rate"
                )
                for kind in _CHOICE_KIND_FILTERS
            ],
        )
    )


def _count_choices(
    filed_choices: DataFrame, bands: DataFrame, pool: DataFrame
) -> DataFrame:
    """Count each student's ``advised`` and ``other`` choices: total, reached and known-outcome."""
    choice_keys = ["student_id", "pool_id"]
    reached = F.max("reached").alias("reached")
    choices = materialise_for_reuse(
        filed_choices.dropna(subset="pool_id").groupBy(choice_keys).agg(reached)
    )
    ranked = materialise_for_reuse(lookup_join(choices, pool, ["pool_id"], "inner"))
    advised = band_join(bands, "student_id", ranked, ["student_id", *MARKET_KEYS])
    advised_flags = advised.selectExpr(*choice_keys, "true AS is_advised").distinct()
    counts = [
        struct(
            expr(f"count_if({predicate}) AS n"),
            expr(f"count_if({predicate} AND reached) AS reached"),
            expr(f"count_if({predicate} AND reached IS NOT NULL) AS known"),
        ).alias(kind)
        for kind, predicate in _CHOICE_KIND_FILTERS.items()
    ]
    flagged = choices.join(advised_flags, choice_keys, "left").fillna(
        False, ["is_advised"]
    )
    return flagged.groupBy("student_id").agg(*counts)
