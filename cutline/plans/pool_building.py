"""Derive the programme pool from published plans, and audit the manually maintained pool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_add, when

from cutline.functions.text import fill_template
from cutline.functions.tracks import track_to_subject
from cutline.operators.selection import latest_per_key
from cutline.operators.skew import lookup_join, materialise_with_stats
from cutline.plans.cutoffs import read_programme_ranks
from cutline.plans.enrichment import read_eligible_plans
from cutline.plans.inputs import read_pool
from cutline.schemas import (
    MARKET_KEYS,
    MARKET_YEAR_KEYS,
    PROGRAMME_KEYS,
    PROGRAMME_COLUMNS,
    get_headers,
)
from cutline.sinks.destination import Destination
from cutline.sinks.workbooks import write_workbooks
from cutline.sources.tables import read_table


def pool_from_plans(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Build a draft pool from each area's latest plan and export it as workbooks for advisers.

    Unlike in ``enriched_plans``, duplicate cutoffs do not fan out the join: each programme gets the
    rank of its lowest cutoff. Programmes that are new this year have a null rank.
    """
    to = to or Destination(spark)
    plan_columns = [*PROGRAMME_COLUMNS, "seats", "tuition"]
    output_columns = [*plan_columns, "last_year_rank"]
    latest_years = materialise_with_stats(
        read_table(spark, data_dir, "admission_plans")
        .groupBy("area_id")
        .agg(F.max("exam_year").alias("exam_year"))
    )
    plans = read_eligible_plans(spark, data_dir).select(
        "plan_id", *MARKET_YEAR_KEYS, *plan_columns
    )
    plans = lookup_join(plans, latest_years, latest_years.columns, "inner")
    ranks = read_programme_ranks(spark, data_dir).withColumns(
        {"exam_year": try_add("exam_year", lit(1)), "last_year_rank": col("score_rank")}
    )
    pool = lookup_join(plans, ranks, [*MARKET_YEAR_KEYS, *PROGRAMME_KEYS])
    with to.release("pool_from_plans") as release:
        pool = release.write(pool.select("plan_id", *MARKET_YEAR_KEYS, *output_columns))
        workbook_name = fill_template(
            "{}/{}_pool_{}", "area_id", "exam_year", track_to_subject(col("track"))
        )
        write_workbooks(
            pool,
            release.files,
            workbook_name,
            ["plan_id"],
            get_headers(*output_columns),
        )
    return pool


def pool_rank_audit(
    spark: SparkSession, data_dir: str, *, factor: float = 1.5
) -> DataFrame:
    """Return pool rows whose manually entered rank is invalid or far from the published rank.

    These rows appear on the wrong shortlists, or on none. ``published_rank`` is the programme's
    most recent published rank and is the suggested correction. It is null if the programme never
    had one, in which case the row can only be flagged as ``not_a_number``.
    """
    join_keys = [*MARKET_KEYS, *PROGRAMME_KEYS]
    latest_ranks = latest_per_key(
        read_programme_ranks(spark, data_dir), join_keys, ["exam_year"]
    )
    entered_rank = col("pool_rank")
    published_rank = col("score_rank").cast("double")
    finding = (
        when(entered_rank.isNull(), "not_a_number")
        .when(entered_rank > published_rank * factor, "too_easy")
        .when(entered_rank * factor < published_rank, "too_hard")
    )
    return (
        lookup_join(read_pool(spark, data_dir), latest_ranks, join_keys)
        .select(
            "pool_id",
            *join_keys,
            "last_year_rank",
            col("exam_year").alias("published_year"),
            col("score_rank").alias("published_rank"),
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )
