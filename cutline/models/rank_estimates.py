"""Impute missing programme cutoff ranks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    when,
    xxhash64,
)

from cutline.models.holdout import TRAIN, holdout_split
from cutline.operators.skew import lookup_join
from cutline.plans.inputs import read_pool
from cutline.schemas import MARKET_KEYS
from cutline.storage import materialize

# Ordered from coarsest to finest. Tags in the school name and the magnitude of tuition identify
# branch campuses and joint programmes, which are far less selective than the rest of the school.
_FACTORS = [MARKET_KEYS, ["school_code"], ["major_name"], ["school_name", "fee_class"]]

# Pseudo-count added to each factor level to shrink the effects of rare levels towards zero.
_SHRINKAGE = 1.0
_MAX_LOG_RANK = 700.0


def missing_rank_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rank for every pool row, so that new or malformed rows can be shortlisted.

    Log rank is modelled as a sum of effects, fitted one factor at a time. The effects are stored
    as DataFrames, so the model stays distributed as the number of schools grows.
    """
    split = when(col("pool_rank") >= 1, holdout_split("pool_id")).otherwise("missing")
    pool = read_pool(spark, data_dir).withColumn("fee_class", floor(log2("tuition")))
    # Hash each factor level into a compact, null-safe join key.
    level_keys = {f"level_{i}": xxhash64(*factor) for i, factor in enumerate(_FACTORS)}
    df = pool.withColumns(level_keys).select(
        "pool_id",
        split.alias("split"),
        "pool_rank",
        when(split == TRAIN, log("pool_rank")).alias("target"),
        *level_keys,
    )
    df = df.withColumn("estimate", lit(df.agg(avg("target")).first()[0] or 0.0))
    for level_key in level_keys:
        df = _add_effect(materialize(df), level_key)
    clipped = least(greatest("estimate", lit(0.0)), lit(_MAX_LOG_RANK))
    return df.select(
        "pool_id", "split", "pool_rank", exp(clipped).alias("estimated_rank")
    )


def _add_effect(df: DataFrame, level_key: str) -> DataFrame:
    effect = F.sum(col("target") - col("estimate")) / (count("target") + _SHRINKAGE)
    effects = df.groupBy(level_key).agg(coalesce(effect, lit(0.0)).alias("effect"))
    adjusted = lookup_join(df, effects, [level_key]).withColumn(
        "estimate", expr("estimate + effect")
    )
    return adjusted.drop(level_key, "effect")
