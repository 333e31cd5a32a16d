"""Estimate the probability that a student's rank meets a programme's cutoff."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    log,
    rint,
    tanh,
    when,
    zeroifnull,
)

from cutline.functions.numbers import logistic
from cutline.models.holdout import TRAIN, holdout_split
from cutline.operators.skew import lookup_join
from cutline.plans.inputs import read_pool
from cutline.sources.tables import read_table
from cutline.storage import materialize

# Cutoff ranks drift by about 10% per year. The effect of a margin saturates well beyond that.
YEARLY_DRIFT = 0.1

_GRID_STEP = 0.01
_REGULARISATION = 1e-4
_MAX_ITERATIONS = 25


def _build_features() -> dict[str, Column]:
    """Build the feature expressions from the log-rank margin.

    If either rank is missing, fall back to list position, since ambitious choices come first.
    """
    margin = log("pool_rank") - log("student_rank")
    is_missing = margin.isNull().cast("double")
    return {
        "near_margin": zeroifnull(tanh(margin / (2 * YEARLY_DRIFT))),
        "far_margin": zeroifnull(tanh(margin)),
        "unknown": is_missing,
        "unknown_place": is_missing * log(greatest("choice_no", lit(1))),
    }


def admission_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each filed choice's admission probability by logistic regression on known outcomes.

    The holdout is split by student, so the ``test`` rows measure performance on unseen students.
    """
    features = _build_features()
    choices = read_table(spark, data_dir, "filed_choices")
    pool = read_pool(spark, data_dir).select("pool_id", "pool_rank")
    split = when(isnull("reached"), "unknown").otherwise(holdout_split("student_id"))
    features_df = lookup_join(choices, pool, ["pool_id"]).withColumns(
        {"split": split, **features}
    )
    probability = _fit_probability_model(
        features_df.filter(col("split") == TRAIN), list(features)
    )
    return features_df.select(
        "choice_id", "split", "reached", probability.alias("chance")
    )


def _fit_probability_model(train_df: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Features are binned and aggregated into weighted rows, so the choices are scanned only once
    regardless of the number of iterations.
    """
    rounded = [
        (rint(col(name) / _GRID_STEP) * _GRID_STEP).alias(name) for name in features
    ]
    label = col("reached").cast("double").alias("label")
    binned_df = materialize(train_df.groupBy(*rounded, label).count())
    positive_rate = binned_df.selectExpr("sum(label * count) / sum(count)").first()[0]
    if positive_rate in (None, 0, 1):
        return lit(0.5 if positive_rate is None else positive_rate)
    regression = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = regression.fit(assembler.transform(binned_df))
    terms = [
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    ]
    return logistic(sum(terms, lit(model.intercept)))
