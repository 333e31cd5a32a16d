"""Enrichment of raw admission plans with school attributes, cutoff scores and ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    try_add,
    when,
)

from cutline.functions.labels import tuition_label
from cutline.functions.numbers import total
from cutline.functions.text import fill_template, strip_brackets
from cutline.functions.tracks import TRACKS, category_to_tracks, track_to_subject
from cutline.operators.skew import (
    lookup_join,
    skew_left_join,
    materialise_with_stats,
    materialise_for_reuse,
)
from cutline.plans.schools import build_school_dimension
from cutline.schemas import (
    MARKET_YEAR_KEYS,
    PROGRAMME_KEYS,
    PROGRAMME_COLUMNS,
    get_headers,
)
from cutline.sinks.destination import Destination
from cutline.sinks.files import FileFolder
from cutline.sinks.workbooks import write_workbooks
from cutline.sources.tables import read_table

# Plan type and batch for general admission: undergraduate places not tied to an employer.
OPEN_PLAN_TYPE = "非定向"
UNDERGRADUATE_BATCH = "本科批"

# File name suffixes, following the year and subject, for the track and enriched plan workbooks.
TRACK_PLAN_WORKBOOK = "招生计划"
ENRICHED_PLAN_WORKBOOK = "招生计划_更新"

PLAN_TABLES = {track: f"{track}_plan" for track in TRACKS}
PLACE_COLUMNS = [*PROGRAMME_COLUMNS, "note", "second_subject", "seats", "tuition_label"]
TRACK_PLAN_COLUMNS = [*PLACE_COLUMNS, "province", "city", "school_level"]
CUTOFF_COLUMNS = ["cutoff_score", "score_rank"]

_PLAN_KEYS = ["plan_id", "track", "area_id", "exam_year"]


def filter_eligible_plans(plans: DataFrame) -> DataFrame:
    """Filter to general-admission undergraduate plans."""
    is_open = col("plan_type") == OPEN_PLAN_TYPE
    return plans.filter(is_open & (col("batch") == UNDERGRADUATE_BATCH))


def explode_tracks(plans: DataFrame) -> DataFrame:
    """Explode each plan into one row per ``track`` in its category."""
    return plans.withColumn("track", explode(category_to_tracks(col("category"))))


def read_eligible_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eligible admission plans, with one row per plan and track."""
    return explode_tracks(
        filter_eligible_plans(read_table(spark, data_dir, "admission_plans"))
    )


def read_prior_year_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a yearly table with ``exam_year`` incremented, so its rows join as prior-year values."""
    df = read_table(spark, data_dir, table_name)
    return df.withColumn("exam_year", try_add("exam_year", lit(1)))


def select_display_columns(plans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select ``keys`` and the student-facing columns, with tuition and duration as one label."""
    label = tuition_label(col("tuition"), col("duration_years"))
    return plans.withColumn("tuition_label", label).select(*keys, *PLACE_COLUMNS)


def _with_clean_name(plans: DataFrame) -> DataFrame:
    return plans.withColumn("clean_name", strip_brackets(col("school_name")))


def join_school(
    plans: DataFrame,
    schools: DataFrame,
    scope_keys: Sequence[str] = (),
    names: DataFrame | None = None,
) -> DataFrame:
    """Join school attributes on each plan's school name, with its bracketed tags stripped.

    Names in the school table are not cleaned, so a school with brackets in its official name never
    matches. ``names`` is an optional, cheaper DataFrame of the plans' keys for hot key detection.
    """
    schools = schools.withColumnRenamed("school_name", "clean_name")
    hot_key_source = None if names is None else _with_clean_name(names)
    joined = lookup_join(
        _with_clean_name(plans),
        schools,
        [*scope_keys, "clean_name"],
        count_on=hot_key_source,
    )
    return joined.drop("clean_name")


def join_rank(
    cutoffs: DataFrame, ranks: DataFrame, scope_keys: Sequence[str]
) -> DataFrame:
    """Left join each cutoff to every ``score_rank`` matching its exact score and ``scope_keys``."""
    ranks = ranks.select(*scope_keys, col("score").alias("cutoff_score"), "score_rank")
    return skew_left_join(cutoffs, ranks, [*scope_keys, "cutoff_score"])


def join_cutoff(
    plans: DataFrame,
    cutoffs: DataFrame,
    ranks: DataFrame,
    scope_keys: Sequence[str],
    names: DataFrame | None = None,
) -> DataFrame:
    """Left join plans to cutoffs and their ranks on ``scope_keys`` and exact programme names.

    Duplicate cutoff keys duplicate the plan row; ``cutoff_key_conflicts`` reports such keys. Ranks
    are joined to the narrow cutoffs table first, so the wide plan rows are shuffled only once.
    """
    join_keys = [*scope_keys, *PROGRAMME_KEYS]
    ranked_cutoffs = materialise_for_reuse(
        join_rank(cutoffs.select(*join_keys, "cutoff_score"), ranks, scope_keys)
    )
    return skew_left_join(plans, ranked_cutoffs, join_keys, count_on=names)


def write_plan_workbooks(
    plans: DataFrame, folder: FileFolder, title: str, order: str
) -> None:
    """Write one workbook per area, year and track, as ``<area>/<year>_<subject>_<title>.xlsx``."""
    workbook_name = fill_template(
        "{}/{}_{}_" + title, "area_id", "exam_year", track_to_subject(col("track"))
    )
    cutoff_columns = [column for column in CUTOFF_COLUMNS if column in plans.columns]
    headers = get_headers(*TRACK_PLAN_COLUMNS, *cutoff_columns)
    write_workbooks(plans, folder, workbook_name, [order, *cutoff_columns], headers)


def build_plan_tables(plans: DataFrame) -> dict[str, DataFrame]:
    """Split plans by track into ``physics_plan`` and ``history_plan``, keyed by SQL table name."""
    return {
        table_name: plans.filter(col("track") == track).drop("track")
        for track, table_name in PLAN_TABLES.items()
    }


def read_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the school dimension, materializing it if needed for accurate join size statistics."""
    return materialise_with_stats(
        build_school_dimension(read_table(spark, data_dir, "school_listings"))
    )


def enrich_plans(
    plans: DataFrame, data_dir: str, year_filter: Column | None = None
) -> DataFrame:
    """Add school attributes and prior-year cutoffs and ranks to plans with a ``track`` column.

    ``year_filter`` is an optional predicate on the plans' ``exam_year``.
    """
    spark = plans.sparkSession
    cutoffs = read_prior_year_table(spark, data_dir, "cutoff_scores")
    ranks = read_prior_year_table(spark, data_dir, "score_ranks")
    if year_filter is not None:
        plans, cutoffs, ranks = (
            df.filter(year_filter) for df in (plans, cutoffs, ranks)
        )
    hot_key_source = materialise_for_reuse(
        plans.select(*MARKET_YEAR_KEYS, *PROGRAMME_KEYS)
    )
    ranked_plans = join_cutoff(plans, cutoffs, ranks, MARKET_YEAR_KEYS, hot_key_source)
    return join_school(
        ranked_plans, read_schools(spark, data_dir), names=hot_key_source
    )


def track_plans(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Split the eligible undergraduate plans by track, add school attributes and publish them."""
    to = to or Destination(spark)
    eligible_plans = select_display_columns(
        read_eligible_plans(spark, data_dir), _PLAN_KEYS
    )
    plans = join_school(eligible_plans, read_schools(spark, data_dir))
    with to.release("track_plans") as release:
        plans = release.write(plans.select(*_PLAN_KEYS, *TRACK_PLAN_COLUMNS))
        write_plan_workbooks(plans, release.files, TRACK_PLAN_WORKBOOK, "plan_id")
    return plans


def enriched_plans(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Add last year's cutoff score and rank to the track plans; publish workbooks and tables."""
    to = to or Destination(spark)
    plans = enrich_plans(
        select_display_columns(read_eligible_plans(spark, data_dir), _PLAN_KEYS),
        data_dir,
    )
    with to.release("enriched_plans") as release:
        plans = release.write(
            plans.select(*_PLAN_KEYS, *TRACK_PLAN_COLUMNS, *CUTOFF_COLUMNS)
        )
        release.replace_tables(build_plan_tables(plans))
        write_plan_workbooks(plans, release.files, ENRICHED_PLAN_WORKBOOK, "plan_id")
    return plans


def _left_join_row_count(count_column: str) -> Column:
    """Return the match count, defaulting to 1 because a left join keeps unmatched rows."""
    return coalesce(count_column, lit(1))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the programmes and seats with no matching school, cutoff or rank after enrichment.

    Duplicate keys are aggregated before joining, so the job stays cheap even when they would cause
    a row explosion in ``enriched_plans``. Run this check first.
    """
    ranks = (
        read_prior_year_table(spark, data_dir, "score_ranks")
        .groupBy(*MARKET_YEAR_KEYS, col("score").alias("cutoff_score"))
        .agg(count("*").alias("n_ranks"), F.max("score_rank").alias("score_rank"))
    )
    cutoffs = read_prior_year_table(spark, data_dir, "cutoff_scores")
    cutoff_summary = (
        lookup_join(cutoffs, ranks, [*MARKET_YEAR_KEYS, "cutoff_score"])
        .groupBy(*MARKET_YEAR_KEYS, *PROGRAMME_KEYS)
        .agg(
            F.sum(_left_join_row_count("n_ranks")).alias("n_rows"),
            *[F.max(name).alias(name) for name in CUTOFF_COLUMNS],
        )
    )
    plans = read_eligible_plans(spark, data_dir).select(
        *MARKET_YEAR_KEYS, *PROGRAMME_KEYS, "seats"
    )
    plans_with_school = join_school(plans, read_schools(spark, data_dir))
    no_cutoff = isnull("cutoff_score")
    no_rank = isnull("score_rank")
    return (
        lookup_join(
            plans_with_school,
            cutoff_summary,
            [*MARKET_YEAR_KEYS, *PROGRAMME_KEYS],
            count_on=plans,
        )
        .groupBy(*MARKET_YEAR_KEYS)
        .agg(
            F.sum(_left_join_row_count("n_rows")).alias("n_rows"),
            count("*").alias("n_plans"),
            count_if(isnull("school_level")).alias("n_no_school"),
            count_if(no_cutoff).alias("n_no_cutoff"),
            count_if(no_rank & ~no_cutoff).alias("n_no_rank"),
            total(when(no_rank, col("seats"))).alias("seats_unranked"),
        )
    )
