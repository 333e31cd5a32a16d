"""Recommend majors based on student interests, strengths and employment prospects.

The fit score is a weighted mean of component scores in [0, 1]. Only the requests and the programme
pool are required. The ``student_profiles``, ``filed_choices`` and ``graduate_surveys`` tables are
optional and are used when present in the data directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    greatest,
    length,
    lit,
    log,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    trim,
    when,
    zeroifnull,
)

from cutline.concurrency import run_concurrently
from cutline.functions.numbers import logistic, total
from cutline.functions.text import strip_brackets
from cutline.models.chance import YEARLY_DRIFT
from cutline.operators.bands import BLOCK, band_join_in_blocks
from cutline.operators.selection import top_per_key
from cutline.operators.skew import (
    lookup_join,
    materialise_with_stats,
    materialise_for_reuse,
)
from cutline.plans.inputs import BAND_COLUMNS, read_latest_requests, read_pool
from cutline.plans.job_market import filter_valid_surveys
from cutline.schemas import MARKET_KEYS, STRENGTHS
from cutline.sources.tables import read_table_or_empty
from cutline.storage import materialize

# Each score component maps to (weight, default used when the score is null).
_NEUTRAL_SCORE = 0.5
_SCORE_COMPONENTS = {
    "interest": (0.35, 0.0),
    "aptitude": (0.15, _NEUTRAL_SCORE),
    "chance": (0.15, _NEUTRAL_SCORE),
    "prospects": (0.2, _NEUTRAL_SCORE),
    "peers": (0.15, 0.0),
}

# Number of filed choices for a major in a market at which ``peers`` reaches 0.5.
_MIN_SIGNIFICANT_CHOICES = 5

# Pseudo-count of graduates that smooths small-sample employment rates towards the neutral score.
_PRIOR_GRADUATES = 20

# The log-rank premium that indicates clearly good prospects, and the pseudo-count of zero-premium
# programmes added to each major to shrink the estimates for rare majors.
_SIGNIFICANT_PREMIUM = 0.25
_SHRINKAGE = 5


def career_fit_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return each student's top ``k`` shortlisted majors by fit, with the component scores.

    * ``interest``: weighted term overlap of the major's name with the student's stated interests
      and filed majors. Null if the student has neither.
    * ``aptitude``: similarity of the student's self-rated strengths to those of students who state
      an interest in similar majors. Null if the student has no ratings.
    * ``chance``: probability that the student's rank meets the cutoff of the major's least
      selective shortlisted programme.
    * ``prospects``: the major's graduate employment rate, falling back to
      ``estimate_market_prospects`` if it has no survey data.
    * ``peers``: increases with how often the major was filed in the student's area and track.

    ``is_filed`` flags majors that are already on the student's filed list.
    """
    named_pool = read_pool(spark, data_dir).dropna(subset="major_name")
    pool = named_pool.dropna(subset="pool_rank")
    profiles, choices, surveys = (
        read_table_or_empty(spark, data_dir, name)
        for name in ("student_profiles", "filed_choices", "graduate_surveys")
    )
    enriched_choices = lookup_join(
        choices.select("student_id", "pool_id"), named_pool, ["pool_id"], "inner"
    )
    students, programmes = run_concurrently(
        spark,
        lambda: materialise_for_reuse(
            _build_student_features(spark, data_dir, profiles, enriched_choices)
        ),
        lambda: materialize(
            _build_programme_features(pool, profiles, enriched_choices, surveys)
        ),
    )

    def add_matching_weight(acc: Column, term: Column) -> Column:
        return acc + when(
            array_contains("liked", term["term"]), term["weight"]
        ).otherwise(0)

    def score_aptitude(strengths: Column) -> Column:
        return logistic(
            sum(strengths[s] * zeroifnull(f"typical_{s}") for s in STRENGTHS)
        )

    # Both sides already carry their features, so the large join output needs no further join or shuffle.
    interest = zeroifnull(aggregate("terms", lit(0.0), add_matching_weight))
    margin = log(F.max("pool_rank")) - log(F.max("student_rank"))
    match_features = {
        "interest": when(size("liked") > 0, interest),
        "aptitudes": transform("leanings", score_aptitude),
        "is_filed": array_contains("filed", col("major_name")).eqNullSafe(True),
    }
    candidates = (
        band_join_in_blocks(students, "student_id", programmes)
        .withColumns(match_features)
        .groupBy(
            "student_id", BLOCK, "major_name", "prospects", "peers", *match_features
        )
        .agg(
            count("*").alias("n_programmes"),
            logistic(margin / YEARLY_DRIFT).alias("chance"),
        )
        .withColumn("aptitude", explode_outer("aptitudes"))
    )
    fit = sum(
        coalesce(name, lit(default)) * weight
        for name, (weight, default) in _SCORE_COMPONENTS.items()
    )
    # Round so that floating-point noise does not break ties between equal fit scores.
    order = [-rint(col("fit") * 1e9), "major_name"]
    detail_columns = ["n_programmes", *_SCORE_COMPONENTS, "fit", "is_filed"]
    top_majors = top_per_key(
        candidates.withColumn("fit", fit), ["student_id", BLOCK], order, k, "list_pos"
    )
    return top_majors.select("student_id", "list_pos", "major_name", *detail_columns)


def _build_student_features(
    spark: SparkSession, data_dir: str, profiles: DataFrame, choices: DataFrame
) -> DataFrame:
    """Return each student's rank band, centred strengths, filed majors and interest terms."""
    profile_features = profiles.groupBy("student_id").agg(
        flatten(collect_list("interests")).alias("interests"),
        collect_list(struct(*_centred_strengths())).alias("leanings"),
    )
    filed_majors = choices.groupBy("student_id").agg(
        collect_set("major_name").alias("filed")
    )
    texts = flatten(array_compact(array("interests", "filed")))
    cleaned_texts = F.filter(transform(texts, _clean_text), lambda text: text != "")
    return (
        read_latest_requests(spark, data_dir, "student_rank", *BAND_COLUMNS)
        .join(profile_features, "student_id", "left")
        .join(filed_majors, "student_id", "left")
        .withColumn(
            "liked", array_distinct(flatten(transform(cleaned_texts, _char_bigrams)))
        )
        .drop("interests")
    )


def _build_programme_features(
    pool: DataFrame, profiles: DataFrame, choices: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Return programmes with their major's terms, typical strengths, prospects and peer score."""
    topics = profiles.select(
        "student_id", explode("interests").alias("topic"), *_centred_strengths()
    )
    interest_terms = _explode_terms(topics, "topic").drop("topic").distinct()
    term_strengths = materialise_with_stats(
        interest_terms.groupBy("term").agg(*[avg(s).alias(s) for s in STRENGTHS])
    )
    majors = (
        lookup_join(_compute_major_term_weights(pool), term_strengths, ["term"])
        .groupBy("major_name")
        .agg(
            sort_array(collect_list(struct("term", "weight"))).alias("terms"),
            *[total(col("weight") * col(s)).alias(f"typical_{s}") for s in STRENGTHS],
        )
        .join(_estimate_prospects(pool, surveys), "major_name", "full")
    )
    programmes = _with_peers(
        pool.select(*MARKET_KEYS, "major_name", "pool_rank"), choices
    )
    return lookup_join(programmes, materialize(majors), ["major_name"], count_on=pool)


def _centred_strengths() -> list[Column]:
    """Centre the 1-5 ratings on zero. Missing or invalid ones become 0, or null if none is valid."""
    raw_ratings = (col("strengths")[name] for name in STRENGTHS)
    centred = [when(rating.between(1, 5), rating - 3) for rating in raw_ratings]
    default = coalesce(*centred) * 0
    return [
        coalesce(rating, default).alias(name)
        for name, rating in zip(STRENGTHS, centred)
    ]


def _with_peers(programmes: DataFrame, choices: DataFrame) -> DataFrame:
    join_keys = [*MARKET_KEYS, "major_name"]
    peer_score = count("*") / (count("*") + _MIN_SIGNIFICANT_CHOICES)
    peers = choices.groupBy(join_keys).agg(peer_score.alias("peers"))
    return lookup_join(programmes, materialise_with_stats(peers), join_keys).fillna(
        0, ["peers"]
    )


def _estimate_prospects(pool: DataFrame, surveys: DataFrame) -> DataFrame:
    smoothed_employed = F.sum("employed") + _NEUTRAL_SCORE * _PRIOR_GRADUATES
    employment_rate = (
        smoothed_employed / (F.sum("graduates") + _PRIOR_GRADUATES)
    ).alias("in_work")
    survey_rates = (
        filter_valid_surveys(surveys).groupBy("major_name").agg(employment_rate)
    )
    joined = survey_rates.join(estimate_market_prospects(pool), "major_name", "full")
    return joined.selectExpr("major_name", "coalesce(in_work, prospects) AS prospects")


def estimate_market_prospects(pool: DataFrame) -> DataFrame:
    """Estimate each major's ``prospects`` from its selectivity relative to the school average.

    Selectivity is a proxy: applicants compete for majors that they expect to lead to good jobs.
    """
    school_keys = [*MARKET_KEYS, "school_code"]
    log_rank = log("pool_rank")
    ranked = (
        pool.select(*school_keys, "major_name", "pool_rank")
        .dropna()
        .filter("pool_rank >= 1")
    )
    school_means = ranked.groupBy(*school_keys).agg(avg(log_rank).alias("level"))
    premium = F.sum(col("level") - log_rank) / (count("*") + _SHRINKAGE)
    by_major = lookup_join(ranked, school_means, school_keys).groupBy("major_name")
    return by_major.agg(logistic(premium / _SIGNIFICANT_PREMIUM).alias("prospects"))


def _compute_major_term_weights(pool: DataFrame) -> DataFrame:
    """Weight the terms in each major's name by inverse frequency, normalised to sum to 1.

    Common terms, such as 工程 (engineering), are less informative and get lower weights.
    """
    terms = materialize(
        _explode_terms(pool.select("major_name").distinct(), "major_name").distinct()
    )
    inverse_frequencies = terms.groupBy("term").agg((1 / count("*")).alias("rarity"))
    scored_terms = lookup_join(terms, inverse_frequencies, ["term"])
    totals = scored_terms.groupBy("major_name").agg(F.sum("rarity").alias("total"))
    with_totals = scored_terms.join(totals, "major_name")
    return with_totals.selectExpr("major_name", "term", "rarity / total AS weight")


def _explode_terms(df: DataFrame, text: str) -> DataFrame:
    """Tokenise the column named by ``text`` and return one row per ``term``."""
    cleaned = df.withColumn("_wording", _clean_text(col(text))).filter("_wording != ''")
    return cleaned.select(
        *df.columns, explode(_char_bigrams(col("_wording"))).alias("term")
    )


def _clean_text(text: Column) -> Column:
    return trim(strip_brackets(text))


def _char_bigrams(wording: Column) -> Column:
    """Tokenise text into character bigrams, since Chinese has no spaces between words."""
    starts = sequence(lit(1), greatest(length(wording) - 1, lit(1)))
    return transform(starts, lambda start: substr(wording, start, lit(2)))
