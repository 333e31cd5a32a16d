"""Recommend additional majors based on students' filed choices.

Each choice yields two categorical features (the ``cues`` column): its market, and its cutoff-rank
tier within that market. A feature's weight for a major is the share of choices with that feature
that list the major. A student's score for a major sums these weights over their whole list. No
self-join of choices is needed, so the cost is linear in list length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from cutline.operators.ordered import (
    sum_after,
    sum_before,
    with_global_row_number,
    with_running_aggregates,
)
from cutline.operators.selection import first_per_key, top_per_key
from cutline.operators.skew import lookup_join, fan_out_join
from cutline.plans.inputs import CHOICE_ORDER, read_pool
from cutline.schemas import MARKET_KEYS
from cutline.sources.tables import read_table
from cutline.storage import materialize

_MIN_MAJORS_FOR_HOLDOUT = 3

# Cutoff-rank tiers are log-spaced: each boundary is about 1.65 times the previous one.
_TIERS_PER_LOG_UNIT = 2

# Added to each feature's frequency to downweight rare features.
_SMOOTHING = 10


def major_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Recommend ``k`` majors that each student has not listed.

    The last major of each sufficiently long list is held out and returned as ``hidden_major``,
    so the model can be evaluated by hit rate.
    """
    tier = floor(log(greatest("pool_rank", lit(1))) * _TIERS_PER_LOG_UNIT)
    features = array(xxhash64(*MARKET_KEYS), xxhash64(*MARKET_KEYS, tier)).alias("cues")
    pool = read_pool(spark, data_dir).select("pool_id", "major_name", features).dropna()
    choices = read_table(spark, data_dir, "filed_choices").drop(
        "student_rank", "reached"
    )
    chosen_majors = materialize(
        _rank_chosen_majors(lookup_join(choices, pool, ["pool_id"], "inner"))
    )
    train_df = chosen_majors.filter("NOT is_hidden")
    already_listed = train_df.select(
        "student_id", "major_name", lit(True).alias("is_own")
    )
    candidates = (
        _score_candidate_majors(train_df)
        .unionByName(_get_popular_majors(train_df, k), allowMissingColumns=True)
        .unionByName(already_listed, allowMissingColumns=True)
        .groupBy("student_id", "major_name")
        .agg(
            F.sum("score").alias("score"),
            F.min("popularity").alias("popularity"),
            count("is_own").alias("n_own"),
        )
        .filter("n_own = 0")
    )
    order = [desc_nulls_last("score"), asc_nulls_last("popularity"), "major_name"]
    holdout_df = chosen_majors.filter("is_hidden").selectExpr(
        "student_id", "major_name AS hidden_major"
    )
    return (
        top_per_key(candidates, ["student_id"], order, k, "list_pos")
        .join(holdout_df, "student_id", "left")
        .select("student_id", "list_pos", "major_name", "hidden_major")
    )


def _rank_chosen_majors(choices: DataFrame) -> DataFrame:
    """Deduplicate each student's majors and assign a zero-based ``place`` by first appearance."""
    deduplicated = first_per_key(choices, ["student_id", "major_name"], CHOICE_ORDER)
    counts = {"place": sum_before(lit(1)), "n_later": sum_after(lit(1))}
    is_holdout = (col("n_later") == 0) & (col("place") + 1 >= _MIN_MAJORS_FOR_HOLDOUT)
    return with_running_aggregates(
        deduplicated, ["student_id"], CHOICE_ORDER, counts
    ).select("student_id", "major_name", "place", is_holdout.alias("is_hidden"), "cues")


def _score_candidate_majors(train_df: DataFrame) -> DataFrame:
    """Return the ``score`` that each of a student's features contributes to each related major."""
    features = train_df.select("student_id", "major_name", explode("cues").alias("cue"))
    cooccurrences = features.groupBy("cue", "major_name").agg(
        count("*").alias("n_seen")
    )
    weights = materialize(
        lookup_join(cooccurrences, features.groupBy("cue").count(), ["cue"]).selectExpr(
            "cue", "major_name", f"n_seen / (count + {_SMOOTHING}) AS pull"
        )
    )
    joined = fan_out_join(
        features.groupBy("student_id", "cue").count(), weights, ["cue"], "student_id"
    )
    # Integer sums are order-independent, which keeps ties and rankings deterministic.
    return joined.selectExpr(
        "student_id", "major_name", "count * ceil(pull * 1e9) AS score"
    )


def _get_popular_majors(train_df: DataFrame, k: int) -> DataFrame:
    """Return enough popular majors per student to leave ``k`` after excluding those they listed."""
    counts = train_df.groupBy("major_name").count()
    ranked_majors = with_global_row_number(
        counts, [-col("count"), "major_name"], "popularity"
    )
    max_rank = col("place") + k + 1
    ranks = sequence(when(col("place") == 0, 1).otherwise(max_rank), max_rank)
    candidate_ranks = train_df.select("student_id", explode(ranks).alias("popularity"))
    return lookup_join(
        candidate_ranks, ranked_majors.drop("count"), ["popularity"], "inner"
    )
