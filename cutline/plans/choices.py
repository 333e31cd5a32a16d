"""Validation, seat allocation and preference analysis for students' submitted choice lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from cutline.concurrency import run_concurrently
from cutline.functions.numbers import total
from cutline.operators.allocation import allocate_seats
from cutline.operators.graph import page_rank
from cutline.operators.ordered import max_before, previous_row, with_running_aggregates
from cutline.operators.selection import first_per_key
from cutline.operators.skew import find_hot_keys, lookup_join, fan_out_join
from cutline.plans.inputs import CHOICE_ORDER, read_pool
from cutline.schemas import MARKET_KEYS
from cutline.sources.tables import read_table
from cutline.storage import materialize


def read_chosen_programmes(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read submitted choices joined to the pool's ``columns``, dropping unmatched or null ones."""
    choices = read_table(spark, data_dir, "filed_choices")
    pool = (
        read_table(spark, data_dir, "programme_pool")
        .select("pool_id", *columns)
        .dropna()
    )
    entries = choices.select("student_id", *CHOICE_ORDER, "pool_id")
    return lookup_join(entries, pool, ["pool_id"], "inner").drop("pool_id")


def choice_list_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each list for unknown, duplicate or out-of-order entries and a missing safety choice.

    A harder programme listed after an easier one is out of order, as it is almost never allocated.
    """
    choices = read_table(spark, data_dir, "filed_choices")
    pool = read_pool(spark, data_dir).select(
        "pool_id", "pool_rank", lit(True).alias("is_known")
    )
    rank = col("pool_rank")
    enriched_choices = with_running_aggregates(
        lookup_join(choices, pool, ["pool_id"]),
        ["student_id"],
        CHOICE_ORDER,
        {"easiest_before": max_before(rank)},
        hot=find_hot_keys(choices, ["student_id"]),
    )
    return enriched_choices.groupBy("student_id").agg(
        count("*").alias("n_choices"),
        count_if(isnull("is_known")).alias("n_unknown"),
        (count("pool_id") - count_distinct("pool_id")).alias("n_repeats"),
        count_if(rank < col("easiest_before")).alias("n_out_of_order"),
        F.min(when(rank >= col("student_rank"), col("choice_no"))).alias(
            "first_safe_no"
        ),
    )


def seat_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate seats by processing the choice lists in student rank order."""
    choices = read_table(spark, data_dir, "filed_choices")
    positive_rank = when(col("student_rank") > 0, col("student_rank"))
    students = choices.groupBy("student_id").agg(
        F.min(positive_rank).alias("student_rank")
    )
    programmes = (
        read_table(spark, data_dir, "programme_pool")
        .filter("seats > 0")
        .select("pool_id", "seats", xxhash64(*MARKET_KEYS).alias("region"))
    )
    dedup_keys = ["student_id", "pool_id"]
    unique_choices = materialize(
        first_per_key(
            choices.select(*dedup_keys, *CHOICE_ORDER), dedup_keys, CHOICE_ORDER
        )
    )
    ranked_choices = lookup_join(
        unique_choices, students.dropna(), ["student_id"], "inner"
    )
    allocations = allocate_seats(
        lookup_join(
            ranked_choices, programmes, ["pool_id"], "inner", count_on=unique_choices
        )
    )
    return students.join(allocations, "student_id", "left")


def projected_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each programme's cutoff rank for this year from the lists submitted so far.

    The projected cutoff is the rank of the last admitted student, or null if seats remain.
    """
    intakes = (
        seat_allocation(spark, data_dir)
        .groupBy("pool_id")
        .agg(count("*").alias("n_seated"), F.max("student_rank").alias("last_rank"))
    )
    is_full = col("n_seated") == col("seats")
    return (
        read_pool(spark, data_dir)
        .join(intakes, "pool_id", "left")
        .select(
            "pool_id",
            *MARKET_KEYS,
            "seats",
            zeroifnull("n_seated").alias("n_seated"),
            "pool_rank",
            when(is_full, col("last_rank")).alias("projected_rank"),
        )
    )


def school_preference_scores(
    spark: SparkSession, data_dir: str, *, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score schools by PageRank, with an edge from each choice to the one listed before it."""
    lag_aggregates = {"previous": previous_row(CHOICE_ORDER, "school_code")}
    choices = read_chosen_programmes(spark, data_dir, "school_code")
    transitions = materialize(
        with_running_aggregates(choices, ["student_id"], CHOICE_ORDER, lag_aggregates)
        .groupBy(
            col("school_code").alias("src"), col("previous.school_code").alias("dst")
        )
        .agg(count("*").alias("weight"))
    )
    edges = transitions.filter("src != dst")
    schools = materialize(
        transitions.selectExpr("src AS node", "0L AS weight")
        .union(edges.select("dst", "weight"))
        .groupBy("node")
        .agg(total("weight").alias("n_votes"))
    )
    scores = page_rank(edges, schools, passes, damping)
    return schools.join(scores, "node").toDF(
        "school_code", "n_votes", "preference_score"
    )


def majors_chosen_together(
    spark: SparkSession, data_dir: str, *, min_students: int = 5
) -> DataFrame:
    """Find the pairs of majors that co-occur on at least ``min_students`` students' lists.

    Two pruning rules reduce the candidate pairs without changing the result. First, a major below
    the minimum support cannot be in a frequent pair. Second, every frequent pair appears on some
    list other than the ``min_students - 1`` longest. Those lists are the most expensive to expand,
    so they generate no candidates and only add to the counts of pairs found on other lists.
    """
    student_majors = materialize(
        read_chosen_programmes(spark, data_dir, "major_name")
        .select("student_id", "major_name")
        .distinct()
    )
    list_sizes = student_majors.groupBy("student_id").count()
    n_students, longest_lists = run_concurrently(
        spark,
        list_sizes.count,
        lambda: list_sizes.orderBy(desc("count")).take(max(min_students - 1, 0)),
    )
    is_long_list = col("student_id").isin([row.student_id for row in longest_lists])
    frequent_majors = (
        student_majors.groupBy("major_name")
        .agg(
            count("*").alias("n"),
            sort_array(collect_list(when(is_long_list, col("student_id")))).alias(
                "long"
            ),
        )
        .filter(col("n") >= min_students)
    )
    candidates = materialize(
        lookup_join(
            student_majors.filter(~is_long_list),
            frequent_majors,
            ["major_name"],
            "inner",
        )
    )
    left, right = (
        candidates.selectExpr(
            "student_id",
            f"major_name major_{suffix}",
            f"n n_{suffix}",
            f"long long_{suffix}",
        )
        for suffix in "ab"
    )
    n_both = count("*") + size(array_intersect("long_a", "long_b"))
    confidence = col("n_both") / col("n_a")
    return (
        fan_out_join(
            left.withColumn("wish", F.hash("*")), right, ["student_id"], "wish"
        )
        .filter("major_a < major_b")
        .groupBy("major_a", "major_b", "n_a", "n_b", "long_a", "long_b")
        .agg(n_both.alias("n_both"))
        .filter(col("n_both") >= min_students)
        .withColumn("lift", confidence * n_students / col("n_b"))
        .selectExpr(
            "stack(2, major_a, major_b, n_a, major_b, major_a, n_b) AS (major_a, major_b, n_a)",
            "n_both",
            "lift",
        )
        .select("major_a", "major_b", "n_both", confidence.alias("confidence"), "lift")
    )
