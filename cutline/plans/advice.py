"""Shortlist metrics computed without generating the shortlists themselves."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)

from cutline.operators.bands import (
    BAND_BOUNDARIES,
    below,
    has_band,
    with_neighbours,
    with_rank_order,
    with_cumulative_totals,
)
from cutline.operators.coverage import estimate_distinct_coverage
from cutline.operators.ordered import sum_before, with_running_aggregates
from cutline.operators.selection import top_per_key
from cutline.plans.inputs import (
    BAND_COLUMNS,
    read_latest_requests,
    read_pool,
    read_requests,
)
from cutline.plans.requests import SKETCH_BITS
from cutline.schemas import MARKET_KEYS
from cutline.storage import materialize

_LOWEST_BOUND = -(2**63)
_HIGHEST_BOUND = 2**63 - 1


def _read_ranked_pool(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    pool = read_pool(spark, data_dir).select(
        "pool_id", *MARKET_KEYS, "pool_rank", *columns
    )
    return pool.filter(col("pool_rank").isNotNull())


def _band_total(measure: str) -> Column:
    """Return the band's total from the cumulative totals at its bounds, or 0 if it is invalid."""
    return when(has_band(), col(f"{measure}_hi") - col(f"{measure}_lo")).otherwise(0)


def reach_and_safety_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reach programmes, safety programmes and total seats in each request's band.

    A programme is a reach if its cutoff rank is better than the student's rank.
    """
    totals = with_cumulative_totals(
        read_requests(spark, data_dir, *BAND_COLUMNS, "student_rank"),
        "request_id",
        _read_ranked_pool(spark, data_dir, "seats"),
        {**BAND_BOUNDARIES, "own": below("student_rank")},
        sums=["seats"],
    )
    n_programmes = _band_total("n")
    n_better_ranked = greatest(col("n_own") - col("n_lo"), lit(0))
    n_reach = when(isnotnull("student_rank"), least(n_better_ranked, n_programmes))
    return totals.select(
        "request_id",
        n_programmes.alias("n_programmes"),
        _band_total("seats").alias("total_seats"),
        n_reach.alias("n_reach"),
        (n_programmes - n_reach).alias("n_safety"),
    )


def programme_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students whose current shortlist includes each programme, in total and per seat.

    Uses a sweep line over each market's ranks: the running count is incremented at the start of a
    band and decremented after its end.
    """
    bands = read_latest_requests(spark, data_dir, *BAND_COLUMNS).filter(has_band())
    boundary_events = (
        bands.selectExpr(
            *MARKET_KEYS,
            "stack(2, double(rank_lo), -1, 1, double(rank_hi), 1, -1) AS (pool_rank, side, step)",
        )
        .groupBy(*MARKET_KEYS, "pool_rank", "side")
        .agg(F.sum("step").alias("step"))
    )
    programmes = read_pool(spark, data_dir).selectExpr(
        "pool_id", *MARKET_KEYS, "seats", "pool_rank", "0 AS side"
    )
    running_counts = with_running_aggregates(
        programmes.unionByName(boundary_events, allowMissingColumns=True),
        MARKET_KEYS,
        ["pool_rank", "side", "pool_id"],
        {"n_students": sum_before(col("step"))},
    )
    students_per_seat = when(col("seats") > 0, col("n_students") / col("seats"))
    return running_counts.filter("side = 0").select(
        "pool_id",
        *MARKET_KEYS,
        "n_students",
        students_per_seat.alias("students_per_seat"),
    )


def nearest_programmes(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the ``k`` programmes whose cutoff rank is nearest to each student's rank."""
    # Only the first k programmes tied on a rank can be returned. After this cap, the k nearest below
    # a student's rank, including any ties with the farthest one, are within 2k positions.
    rank_keys = [*MARKET_KEYS, "pool_rank"]
    pool = materialize(
        top_per_key(
            _read_ranked_pool(spark, data_dir), rank_keys, ["pool_id"], k, "tie_no"
        )
    )
    students = read_latest_requests(
        spark, data_dir, *MARKET_KEYS, "student_rank"
    ).dropna()
    student_positions = with_cumulative_totals(
        students, "student_id", pool, {"own": below("student_rank")}
    )

    def distance_sort_key(programme: Column) -> Column:
        gap = programme["pool_rank"] - col("student_rank")
        return struct(F.abs(gap), programme.alias("programme"), gap.alias("rank_gap"))

    nearest = F.slice(sort_array(transform("around", distance_sort_key)), 1, k)
    return (
        with_neighbours(
            student_positions,
            "student_id",
            pool,
            {"around": col("n_own") - 2 * k},
            3 * k,
        )
        .select("student_id", posexplode(nearest).alias("at", "found"))
        .selectExpr(
            "student_id",
            "at + 1 AS list_pos",
            "found.programme.pool_id",
            "found.rank_gap",
        )
    )


def band_widening(
    spark: SparkSession,
    data_dir: str,
    *,
    min_programmes: int = 20,
    step: int = 1000,
    max_steps: int = 100,
) -> DataFrame:
    """Widen each student's band at both ends, in steps, until it contains enough programmes.

    The step count is computed from the nearest programmes outside the band, without iterating.
    Bounds are clamped to the bigint range.
    """
    pool = materialize(_read_ranked_pool(spark, data_dir))
    bands = read_latest_requests(spark, data_dir, "request_id", *BAND_COLUMNS)
    bands = bands.filter(has_band() & isnotnull("track"))
    bands_with_neighbours = with_neighbours(
        with_cumulative_totals(bands, "student_id", pool, BAND_BOUNDARIES),
        "student_id",
        pool,
        {"harder": col("n_lo") - min_programmes, "easier": col("n_hi")},
        length=min_programmes,
    )
    gaps = concat(
        transform("harder.pool_rank", lambda rank: col("rank_lo") - rank),
        transform("easier.pool_rank", lambda rank: rank - col("rank_hi")),
    )
    n_missing = min_programmes - _band_total("n")
    required_gap = get(sort_array(gaps), (n_missing - 1).cast("int"))
    n_steps = when(
        n_missing > 0, ceil(least(required_gap / step, lit(max_steps)))
    ).otherwise(0)
    margin = col("n_rounds").cast("bigint") * step
    widened = bands_with_neighbours.withColumn("n_rounds", n_steps.cast("int")).select(
        "student_id",
        "request_id",
        "n_rounds",
        *MARKET_KEYS,
        coalesce(try_subtract("rank_lo", margin), lit(_LOWEST_BOUND)).alias("rank_lo"),
        coalesce(try_add("rank_hi", margin), lit(_HIGHEST_BOUND)).alias("rank_hi"),
    )
    return with_cumulative_totals(
        materialize(widened), "student_id", pool, BAND_BOUNDARIES
    ).select(
        "student_id",
        "request_id",
        "n_rounds",
        col("rank_lo").alias("final_lo"),
        col("rank_hi").alias("final_hi"),
        _band_total("n").alias("n_programmes"),
    )


def approx_school_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students who had each school on any of their shortlists."""
    pool = _read_ranked_pool(spark, data_dir, "school_code")
    requests = read_requests(spark, data_dir, "student_id", *BAND_COLUMNS).filter(
        has_band()
    )
    intervals = with_cumulative_totals(
        requests, "request_id", pool, BAND_BOUNDARIES
    ).selectExpr(*MARKET_KEYS, "n_lo AS start", "n_hi AS stop", "student_id AS member")
    programmes = with_rank_order(pool).filter(col("school_code").isNotNull())
    student_counts = estimate_distinct_coverage(
        intervals, programmes, MARKET_KEYS, "school_code", SKETCH_BITS
    )
    return student_counts.withColumnRenamed("estimate", "approx_students")
