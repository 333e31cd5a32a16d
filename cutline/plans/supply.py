"""Seat supply analysis: totals, eligibility, tuition and year-over-year changes."""

from itertools import combinations, permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cutline.functions.numbers import total
from cutline.operators.medians import median_per_key
from cutline.operators.skew import lookup_join, materialise_with_stats
from cutline.plans.enrichment import (
    join_school,
    read_eligible_plans,
    read_prior_year_table,
    read_schools,
)
from cutline.plans.score_sheets import read_track_lines, with_bucket
from cutline.schemas import MARKET_YEAR_KEYS, PROGRAMME_KEYS
from cutline.sources.tables import read_table

# Elective subjects (each student takes two) and the keywords used in a plan's subject requirement.
ELECTIVES = ("化学", "生物", "地理", "思想政治")
_ANY, _AND, _OR = "不限", "和", "或"


def plan_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return programmes that were added, dropped or resized since the area's prior-year plan."""
    plans = read_table(spark, data_dir, "admission_plans")
    area_year_keys = ["area_id", "exam_year"]
    # Emit each row as "now" for its own year and "before" for the next, to avoid a self-join.
    stacked = plans.selectExpr(
        "area_id",
        *PROGRAMME_KEYS,
        "stack(2, exam_year, NULL, ifnull(seats, 0), try_add(exam_year, 1), ifnull(seats, 0), NULL)"
        " AS (exam_year, seats_before, seats_now)",
    )
    seat_sums = [F.sum(name).alias(name) for name in ("seats_before", "seats_now")]
    comparable_years = (
        stacked.groupBy(*area_year_keys)
        .agg(*seat_sums)
        .dropna()
        .select(*area_year_keys)
    )
    previous = col("seats_before")
    current = col("seats_now")
    changed = (
        stacked.groupBy(*area_year_keys, *PROGRAMME_KEYS)
        .agg(*seat_sums)
        .filter(~previous.eqNullSafe(current))
    )
    change_type = (
        when(previous.isNull(), "new")
        .when(current.isNull(), "dropped")
        .when(current > previous, "more_seats")
        .otherwise("fewer_seats")
    )
    return lookup_join(
        changed,
        materialise_with_stats(comparable_years),
        area_year_keys,
        "inner",
        count_on=stacked,
    ).select(
        *area_year_keys,
        *PROGRAMME_KEYS,
        change_type.alias("change_type"),
        previous,
        current,
    )


def seat_supply_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seats by year, track, school province and school level, with subtotals."""
    dimensions = ["exam_year", "track", "province", "school_level"]
    school_totals = (
        read_eligible_plans(spark, data_dir)
        .groupBy("exam_year", "track", "school_code", "school_name")
        .agg(count("*").alias("n_plans"), total("seats").alias("seats"))
    )
    enriched = join_school(school_totals, read_schools(spark, data_dir))
    rollup_level = (
        when(grouping("province") == 1, "track")
        .when(grouping("school_level") == 1, "province")
        .otherwise("level")
    )
    return (
        enriched.groupingSets([dimensions, dimensions[:3], dimensions[:2]], *dimensions)
        .agg(
            rollup_level.alias("detail"),
            F.sum("n_plans").alias("n_plans"),
            count_distinct("school_code").alias("n_schools"),
            F.sum("seats").alias("total_seats"),
        )
        .select("detail", *dimensions, "n_plans", "n_schools", "total_seats")
    )


def _requirements_met_by(pair: tuple[str, str]) -> list[str]:
    alternatives = [
        subjects for subjects in permutations(ELECTIVES, 2) if set(subjects) & set(pair)
    ]
    return [
        _ANY,
        *pair,
        *map(_AND.join, permutations(pair)),
        *map(_OR.join, alternatives),
    ]


def subject_choice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of seats a student is eligible for with each pair of elective subjects."""
    pairs = [
        struct(
            lit("+".join(pair)).alias("subject_pair"),
            col("second_subject").isin(_requirements_met_by(pair)).alias("is_open"),
        )
        for pair in combinations(ELECTIVES, 2)
    ]
    open_seats = total(when(col("is_open"), col("seats")))
    return (
        read_eligible_plans(spark, data_dir)
        .groupBy(*MARKET_YEAR_KEYS, "second_subject")
        .agg(count("*").alias("n_plans"), total("seats").alias("seats"))
        .select("*", inline(array(*pairs)))
        .groupBy(*MARKET_YEAR_KEYS, "subject_pair")
        .agg(
            total(when(col("is_open"), col("n_plans"))).alias("n_open"),
            open_seats.alias("open_seats"),
            try_divide(open_seats, F.sum("seats")).alias("seat_share"),
        )
    )


def tuition_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 5.0
) -> DataFrame:
    """Flag fees more than ``factor`` times above or below their school's median fee."""
    fees = (
        read_table(spark, data_dir, "admission_plans")
        .select("plan_id", "school_name", "tuition")
        .dropna()
    )
    medians = materialise_with_stats(
        median_per_key(fees, ["school_name"], "tuition", "median_tuition")
    )
    fee = col("tuition")
    median = col("median_tuition")
    direction = when(fee > median * factor, "high").when(
        fee * float(factor) < median, "low"
    )
    return (
        lookup_join(fees, medians, ["school_name"], "inner")
        .select("plan_id", "school_name", fee, median, direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def seats_versus_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidates with seats per score bucket, bucketing seats by prior-year cutoff."""
    join_keys = [*MARKET_YEAR_KEYS, *PROGRAMME_KEYS]
    bucket_keys = [*MARKET_YEAR_KEYS, "bucket"]
    prior_cutoffs = (
        read_prior_year_table(spark, data_dir, "cutoff_scores")
        .groupBy(*join_keys)
        .agg(F.min("cutoff_score").alias("score"))
    )
    plans = read_eligible_plans(spark, data_dir).select(*join_keys, "seats")
    seats = lookup_join(plans, with_bucket(prior_cutoffs), join_keys, "inner").select(
        *bucket_keys, "seats"
    )
    candidates = with_bucket(read_track_lines(spark, data_dir)).select(
        *bucket_keys, "candidates"
    )
    cumulative_window = Window.partitionBy(*MARKET_YEAR_KEYS).orderBy(desc("bucket"))
    return (
        candidates.unionByName(seats, allowMissingColumns=True)
        .groupBy(*bucket_keys)
        .agg(
            total("candidates").alias("candidates"), total("seats").alias("total_seats")
        )
        .withColumn("cum_candidates", F.sum("candidates").over(cumulative_window))
        .withColumn("cum_seats", F.sum("total_seats").over(cumulative_window))
    )
