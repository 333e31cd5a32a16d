"""Data quality checks, summaries and trends for published cutoff scores and rank tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lag,
    lit,
    max_by,
    median,
    min_by,
    percentile_approx,
    struct,
    try_add,
    when,
)

from cutline.functions.text import strip_brackets
from cutline.operators.asof import asof_join_best
from cutline.operators.skew import lookup_join, materialise_with_stats
from cutline.schemas import MARKET_KEYS, MARKET_YEAR_KEYS, PROGRAMME_KEYS, TABLES
from cutline.sources.tables import read_table
from cutline.storage import materialize

_SCORE_JOIN_KEYS = [*MARKET_YEAR_KEYS, "cutoff_score"]
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_QUANTILE_ACCURACY = 1000


def _get_best_rank_per_score(ranks: DataFrame) -> DataFrame:
    """Return the minimum published rank for each score in each market and year."""
    valid_ranks = ranks.dropna(subset=["score", "score_rank"])
    return valid_ranks.groupBy(*MARKET_YEAR_KEYS, "score").agg(
        F.min("score_rank").alias("score_rank")
    )


def read_programme_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each programme's yearly ``score_rank``: the best positive rank of its lowest cutoff."""
    ranks = _get_best_rank_per_score(
        read_table(spark, data_dir, "score_ranks").filter("score_rank > 0")
    )
    cutoffs = read_table(spark, data_dir, "cutoff_scores").dropna(
        subset=PROGRAMME_KEYS + _SCORE_JOIN_KEYS
    )
    min_cutoffs = cutoffs.groupBy(*MARKET_YEAR_KEYS, *PROGRAMME_KEYS).agg(
        F.min("cutoff_score").alias("cutoff_score")
    )
    ranks = ranks.withColumnRenamed("score", "cutoff_score")
    return lookup_join(min_cutoffs, ranks, _SCORE_JOIN_KEYS, "inner", count_on=cutoffs)


def cutoff_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cutoff keys and flag whether their scores are identical or conflicting."""
    score = col("cutoff_score")
    all_equal = (count(score) == count("*")) & (F.min(score) == F.max(score))
    return (
        read_table(spark, data_dir, "cutoff_scores")
        .dropna(subset=PROGRAMME_KEYS)
        .groupBy(*MARKET_YEAR_KEYS, *PROGRAMME_KEYS)
        .agg(
            count("*").alias("n_rows"),
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            ((count(score) == 0) | all_equal).alias("is_copy"),
        )
        .filter(col("n_rows") > 1)
    )


def cutoff_rank_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cutoff by the nearest score at or above it, to handle gaps in the rank table."""
    cutoffs = read_table(spark, data_dir, "cutoff_scores")
    candidates = _get_best_rank_per_score(
        read_table(spark, data_dir, "score_ranks")
    ).select(
        *MARKET_YEAR_KEYS,
        col("score").alias("cutoff_score"),
        struct(col("score").alias("matched_score"), "score_rank").alias("offer"),
    )
    scores = cutoffs.select(*_SCORE_JOIN_KEYS).distinct()
    matches = materialise_with_stats(
        asof_join_best(scores, candidates, MARKET_YEAR_KEYS, "cutoff_score", F.min)
    )
    return lookup_join(cutoffs, matches, _SCORE_JOIN_KEYS).select(
        *TABLES["cutoff_scores"].names, "offer.*"
    )


def equivalent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each score to the prior year's highest score with an equal or worse rank.

    Exam difficulty varies by year, so a score is comparable with past cutoffs only through its
    rank.
    """
    ranks = _get_best_rank_per_score(read_table(spark, data_dir, "score_ranks"))
    equivalent = struct(
        col("score").alias("equivalent_score"),
        col("score_rank").alias("equivalent_rank"),
    )
    candidates = ranks.select(
        *MARKET_KEYS,
        try_add("exam_year", lit(1)).alias("exam_year"),
        "score_rank",
        equivalent.alias("offer"),
    )
    matches = asof_join_best(ranks, candidates, MARKET_YEAR_KEYS, "score_rank", F.max)
    return matches.select(*ranks.columns, "offer.*")


def cutoff_rank_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each programme's cutoff rank trend, since a single year can be misleading."""
    rank = col("score_rank")
    change = col("change")
    year_window = Window.partitionBy(*MARKET_KEYS, *PROGRAMME_KEYS).orderBy("exam_year")
    trend = (
        when(F.max(change) < 0, "harder")
        .when(F.min(change) > 0, "easier")
        .otherwise("mixed")
    )
    return (
        read_programme_ranks(spark, data_dir)
        .withColumn("change", rank - lag(rank).over(year_window))
        .groupBy(*MARKET_KEYS, *PROGRAMME_KEYS)
        .agg(
            count("*").cast("int").alias("n_years"),
            F.min(rank).alias("best_rank"),
            F.max(rank).alias("worst_rank"),
            F.max("exam_year").alias("last_year"),
            max_by(rank, "exam_year").alias("last_rank"),
            max_by(change, "exam_year").alias("last_change"),
            trend.alias("trend"),
        )
        .filter(col("n_years") > 1)
    )


def school_entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's min, median and max cutoff, easiest major and rank by min cutoff."""
    score = col("cutoff_score")
    difficulty_key = struct(score, isnull("major_name"), "major_name")
    # Spark's exact median keeps one counter per distinct score, regardless of the row count.
    schools = materialize(
        read_table(spark, data_dir, "cutoff_scores")
        .dropna(subset=["school_name", "cutoff_score"])
        .groupBy(
            *MARKET_YEAR_KEYS, strip_brackets(col("school_name")).alias("clean_name")
        )
        .agg(
            count("*").alias("n_cutoffs"),
            F.min(score).alias("min_score"),
            median(score).alias("median_score"),
            F.max(score).alias("max_score"),
            min_by("major_name", difficulty_key).alias("easiest_major"),
        )
    )
    score_keys = [*MARKET_YEAR_KEYS, "min_score"]
    score_window = Window.partitionBy(*MARKET_YEAR_KEYS).orderBy(desc("min_score"))
    school_rank = F.sum("count").over(score_window) - col("count") + 1
    rankings = (
        schools.groupBy(*score_keys)
        .count()
        .select(*score_keys, school_rank.cast("int").alias("standing"))
    )
    return lookup_join(schools, rankings, score_keys).select(
        *schools.columns, "standing"
    )


def approx_cutoff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each major's p10, p50 and p90 cutoff across all areas (relative rank error 0.001)."""
    keys = ["exam_year", "track", "major_name"]
    quantiles = percentile_approx(
        "cutoff_score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "cutoff_scores")
        .dropna(subset=["major_name", "cutoff_score"])
        .groupBy(*keys)
        .agg(count("*").alias("n_cutoffs"), quantiles.alias("quantiles"))
        .withColumns({name: col("quantiles")[i] for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )
