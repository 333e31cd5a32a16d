"""Cluster schools by selectivity, tuition and track mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from cutline.concurrency import run_concurrently
from cutline.functions.tracks import PHYSICS
from cutline.plans.inputs import read_pool
from cutline.storage import materialize

_FEATURES = ["mean_log_rank", "mean_log_tuition", "physics_share"]

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-9


def school_segments(
    spark: SparkSession, data_dir: str, *, n_segments: int = 6, n_starts: int = 3
) -> DataFrame:
    """Cluster schools with k-means on standardised features, keeping the lowest-cost run."""
    schools = materialize(
        read_pool(spark, data_dir)
        .filter("school_code IS NOT NULL AND pool_rank >= 1 AND tuition > 0")
        .groupBy("school_code")
        .agg(
            avg(log("pool_rank")).alias("mean_log_rank"),
            avg(log("tuition")).alias("mean_log_tuition"),
            avg((col("track") == PHYSICS).cast("double")).alias("physics_share"),
        )
    )
    moments = schools.agg(
        *[array(avg(name), stddev_pop(name)) for name in _FEATURES]
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, moments)
        if stddev is not None and stddev > _MIN_SPREAD
    ]
    if not scaled:
        return schools.withColumn("segment", lit(0))
    features_df = schools.withColumn("features", array_to_vector(array(*scaled)))
    fit_tasks = [
        partial(
            KMeans(k=n_segments, seed=seed, tol=0.01, predictionCol="segment").fit,
            features_df,
        )
        for seed in range(n_starts)
    ]
    models = run_concurrently(spark, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
