"""Forecast next year's cutoff ranks.

Programme ranks tend to revert to the mean after an unusual year. The model predicts the change in
log rank from two features: the gap to the programme's historical mean, and the gap to the mean of
its school's programmes in the same year.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    hypot,
    lead,
    lit,
    log,
    try_add,
    when,
)

from cutline.operators.skew import lookup_join
from cutline.plans.cutoffs import read_programme_ranks
from cutline.schemas import MARKET_KEYS, MARKET_YEAR_KEYS, PROGRAMME_KEYS
from cutline.sources.tables import read_table
from cutline.storage import materialize

# Prior coefficient for each gap feature. The ``own_gap`` prior lies halfway between predicting
# last year's rank (0) and predicting the historical mean (1).
_PRIOR_WEIGHTS = {"own_gap": 0.5, "school_gap": 0.0}
_PRIOR_STRENGTH = 1.0

# Rows are downweighted the further their log-rank changes exceed this, as most outliers are typos.
_MAX_PLAUSIBLE_CHANGE = 1.0


def cutoff_rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each programme's rank for next year, and backtest on the latest known year.

    Each forecast is trained only on the years before its ``target_year``.
    """
    latest_year = (
        read_table(spark, data_dir, "cutoff_scores").agg(F.max("exam_year")).first()[0]
        or 0
    )
    features_df = materialize(
        _with_gaps(materialize(read_programme_ranks(spark, data_dir)))
    )
    predicted_change = coalesce(
        *[
            when(
                col("target_year") == year,
                sum(
                    col(gap) * weight
                    for gap, weight in _fit_ridge_regression(
                        features_df, before=year
                    ).items()
                ),
            )
            for year in (latest_year, latest_year + 1)
        ]
    )
    return features_df.filter(col("target_year") >= latest_year).select(
        *MARKET_KEYS,
        *PROGRAMME_KEYS,
        "target_year",
        "last_rank",
        "actual_rank",
        (col("last_rank") * exp(predicted_change)).alias("predicted_rank"),
    )


def _with_gaps(ranks: DataFrame) -> DataFrame:
    """Build gap features per programme and ranked year, with the following year as the target."""
    school_keys = [*MARKET_YEAR_KEYS, "school_name"]
    log_rank = log("score_rank")
    school_means = ranks.groupBy(*school_keys).agg(avg(log_rank).alias("school_level"))
    window = Window.partitionBy(*MARKET_KEYS, *PROGRAMME_KEYS).orderBy("exam_year")
    target_year = try_add("exam_year", lit(1))
    has_next_year = lead("exam_year").over(window) == target_year
    return lookup_join(ranks, school_means, school_keys).select(
        *MARKET_KEYS,
        *PROGRAMME_KEYS,
        target_year.alias("target_year"),
        col("score_rank").alias("last_rank"),
        when(has_next_year, lead("score_rank").over(window)).alias("actual_rank"),
        (avg(log_rank).over(window) - log_rank).alias("own_gap"),
        (col("school_level") - log_rank).alias("school_gap"),
    )


def _fit_ridge_regression(features_df: DataFrame, before: int) -> dict[str, float]:
    """Fit a weighted ridge regression that shrinks the coefficients towards the prior.

    The normal equations are aggregated in Spark and solved on the driver.
    """
    gaps = list(_PRIOR_WEIGHTS)
    outlier_score = hypot("step", 2 * col("own_gap")) / _MAX_PLAUSIBLE_CHANGE
    train_df = (
        features_df.filter(col("target_year") < before)
        .withColumn("step", log("actual_rank") - log("last_rank"))
        .withColumn("weight", 1 / (1 + outlier_score**4))
    )
    pairs = [(gap, other) for gap in gaps for other in [*gaps, "step"]]
    products = [f"ifnull(sum(weight * {gap} * {other}), 0)" for gap, other in pairs]
    moments = np.reshape(train_df.selectExpr(*products).first(), (len(gaps), -1))
    coefficients = np.linalg.solve(
        moments[:, :-1] + _PRIOR_STRENGTH * np.eye(len(gaps)),
        moments[:, -1] + _PRIOR_STRENGTH * np.array(list(_PRIOR_WEIGHTS.values())),
    )
    return dict(zip(gaps, coefficients.round(6).tolist()))
