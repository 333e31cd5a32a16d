"""Decompose cutoff scores into school and major effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from cutline.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    materialise_with_stats,
    salted_join,
)
from cutline.schemas import MARKET_YEAR_KEYS, PROGRAMME_KEYS
from cutline.sources.tables import read_table
from cutline.storage import materialize

# Passes between lineage truncations. Passes in one plan reuse the programme aggregates' shuffles.
_CHECKPOINT_INTERVAL = 2


def school_major_effects(
    spark: SparkSession, data_dir: str, *, passes: int = 10
) -> DataFrame:
    """Score schools and majors on one scale, each adjusted for the other and for the exam.

    Cutoffs are centred on the mean for their area, year and track, then decomposed into school and
    major effects by backfitting: each effect is set in turn to the mean residual given the other.
    """
    if passes < 1:
        raise ValueError("passes must be at least 1")
    cutoffs = read_table(spark, data_dir, "cutoff_scores")
    cutoffs = cutoffs.dropna(subset=[*PROGRAMME_KEYS, "cutoff_score"])
    exam_means = cutoffs.groupBy(*MARKET_YEAR_KEYS).agg(
        avg("cutoff_score").alias("exam_mean")
    )
    # Pre-aggregate across areas and years: backfitting needs only one row per school and major.
    residuals = materialize(
        lookup_join(cutoffs, materialise_with_stats(exam_means), MARKET_YEAR_KEYS)
        .groupBy(*PROGRAMME_KEYS)
        .agg(
            count("*").alias("n_rows"),
            expr("sum(cutoff_score - exam_mean) AS residual"),
        )
    )
    hot_schools, hot_majors = (
        find_hot_keys(residuals, [factor]) for factor in PROGRAMME_KEYS
    )

    majors = None
    for pass_no in range(1, passes + 1):
        schools = _fit_factor_effects(residuals, "school_name", majors, hot_majors)
        if pass_no % _CHECKPOINT_INTERVAL == 0 or pass_no == passes:
            schools = materialize(schools)
        majors = _fit_factor_effects(residuals, "major_name", schools, hot_schools)

    overall_mean = lit(cutoffs.agg(avg("cutoff_score")).first()[0]).cast("double")
    effects = schools.selectExpr("*", "'school' AS factor").union(
        majors.selectExpr("*", "'major'")
    )
    return effects.select(
        "factor",
        col("school_name").alias("factor_name"),
        "n_rows",
        (col("effect") + overall_mean).alias("adjusted_score"),
    )


def _fit_factor_effects(
    residuals: DataFrame,
    factor: str,
    other_effects: DataFrame | None,
    hot_keys: HotKeys,
) -> DataFrame:
    """Fit an ``effect`` per level of ``factor``, given the other factor's effects (0 if None)."""
    if other_effects is None:
        with_effects = residuals.withColumn("effect", lit(0.0))
    else:
        with_effects = salted_join(residuals, other_effects.drop("n_rows"), hot_keys)
    return with_effects.groupBy(factor).agg(
        F.sum("n_rows").alias("n_rows"),
        expr("sum(residual - n_rows * effect) / sum(n_rows) AS effect"),
    )
