"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

This follows "Learn then Test" (Angelopoulos et al., 2021). In each stratum, a third of the labelled
documents are used to fit candidate cutoffs from lenient to strict. The rest form the holdout set.
Candidates are tested on it in that order until one fails, using the exact binomial bound on the
combined false rejection rate of all rules. Fixed-sequence testing needs no correction within a
stratum, and the significance level is divided among the strata (Bonferroni correction).
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
    map_from_entries,
    pandas_udf,
    posexplode,
    row_number,
    size,
    try_divide,
)

from cutline.llm import corpus
from cutline.llm.signals import COUNTS, compute_text_counts
from cutline.operators.skew import lookup_join

# Each rule is a ratio from 0 to 1 that is higher for low-quality text, or null if there are no words.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "punctuation": "try_divide(n_punctuation, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
    "top_word": "try_divide(n_top_word, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
}
BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

_N_HISTOGRAM_BINS = 1000
_N_CUTOFF_LEVELS = 5
# To propose a rule, its true positives minus false positives must exceed this fraction of the bad documents.
_MIN_GAIN = 0.1


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | Column = "lang",
    max_false_rejection: float = 0.05,
    error_chance: float = 0.05,
    rules: Mapping[str, str] = RULES,
) -> tuple[DataFrame, DataFrame]:
    """Evaluate every row against the fixed ``BASE_RULE`` and ``rules`` with certified cutoffs.

    ``labels`` has ``doc_id`` and ``quality``: 1 is good, 0 is bad, and anything else is unlabelled.
    Conflicting labels resolve to good, and identical texts are deduplicated for calibration. With
    probability at least ``1 - error_chance``, the ``rules`` reject at most ``max_false_rejection``
    of the good texts that pass the base rule, in every stratum. Null is treated as its own stratum.
    If a stratum has too few labels to certify this bound, only the base rule applies.

    Returns the verdicts (``doc_id``, ``stratum``, the counts, ``base_failed``, ``failed_rules`` and
    ``kept``) and the certificates (``stratum``, ``cutoffs`` by rule, ``n_good``, ``n_rejected``
    and ``false_rejection_bound``). A ratio equal to its cutoff passes.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_chance < 1):
        raise ValueError(
            "max_false_rejection and error_chance must lie between 0 and 1"
        )
    # Wrap the stratum in an array to make it a null-safe join key.
    stratum_col = col(stratum) if isinstance(stratum, str) else stratum
    counts = compute_text_counts(
        docs, corpus.doc(), array(stratum_col.cast("string")).alias("stratum")
    )
    ratios = map_from_arrays(lit(list(rules)), array(*map(expr, rules.values())))
    metrics = corpus.keep_result(counts).selectExpr(
        "*", "doc.*", f"{BASE_RULE} AS base_failed"
    )

    with corpus.scratch_tables(docs.sparkSession) as materialise:
        examples = materialise(
            _build_labelled_examples(metrics.where("NOT base_failed"), labels)
        )
        is_train = expr("pmod(text_hash, 3) = 0")
        candidates = materialise(
            _propose_cutoffs(examples.where(is_train).withColumn("shares", ratios))
        )
        holdout = lookup_join(
            examples.where(~is_train), candidates, ["stratum"], "inner"
        )
        trials = materialise(_evaluate_cutoffs(holdout.withColumn("shares", ratios)))
        certificates = corpus.keep_result(
            _select_certified_cutoffs(trials, max_false_rejection, error_chance)
        )

    with_cutoffs = lookup_join(metrics, certificates, ["stratum"]).withColumn(
        "shares", ratios
    )
    unwrapped_stratum = col("stratum")[0].alias("stratum")
    cutoffs_by_rule = map_from_entries("cutoffs")
    verdicts = with_cutoffs.select(
        "doc_id", unwrapped_stratum, *COUNTS, "base_failed", _failed_rules()
    )
    return (
        verdicts.withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0")),
        certificates.withColumns(
            {"stratum": unwrapped_stratum, "cutoffs": cutoffs_by_rule}
        ),
    )


def binomial_upper_bound(n_events: int, n_trials: int, error_chance: float) -> float:
    """Return the exact Clopper-Pearson upper bound on the event rate at level ``error_chance``."""
    if n_events >= n_trials:
        return 1.0
    events = np.arange(n_events + 1)
    log_binomial_coeffs = np.append(
        0, np.cumsum(np.log((n_trials - events[:-1]) / events[1:]))
    )
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_binomial_coeffs
            + events * math.log(rate)
            + (n_trials - events) * math.log1p(-rate)
        )
        low, high = (
            (rate, high) if np.exp(log_pmf).sum() > error_chance else (low, rate)
        )
    return high


def _failed_rules() -> Column:
    failed = "filter(cutoffs, each -> shares[each.rule] > each.cutoff)"
    return expr(f"coalesce({failed}.rule, array()) AS failed_rules")


def _build_labelled_examples(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    parsed_labels = labels.select(
        corpus.doc_id(), col("quality").try_cast("int").alias("quality")
    )
    labelled = metrics.join(
        parsed_labels.where("quality IN (0, 1)").distinct(), "doc_id"
    )
    return labelled.groupBy("stratum", "text_hash", *COUNTS).agg(
        expr("max(quality) = 1 AS good")
    )


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Build each stratum's candidate cutoff lists (``ladder``) from histograms of the rule ratios.

    A rule's strictest cutoff is the midpoint of the range that best separates the labels. Its most
    lenient cutoff is the mean ratio of the bad documents above that point.
    """
    histograms = (
        examples.select("stratum", "good", explode("shares").alias("rule", "share"))
        .groupBy(
            "stratum", "rule", ceil(col("share") * _N_HISTOGRAM_BINS).alias("cell")
        )
        .agg(count_if("good").alias("n_good"), expr("count_if(NOT good) AS n_bad"))
    )
    desc_window = Window.partitionBy("stratum", "rule").orderBy(desc("cell"))
    true_positives = F.sum("n_bad").over(desc_window)
    splits = histograms.select(
        "stratum",
        "rule",
        (true_positives - F.sum("n_good").over(desc_window)).alias("gain"),
        (
            (col("cell") - 1 + lead("cell").over(desc_window)) / 2 / _N_HISTOGRAM_BINS
        ).alias("strict"),
        try_divide(
            expr("sum(n_bad * cell)").over(desc_window),
            true_positives * _N_HISTOGRAM_BINS,
        ).alias("lenient"),
        F.sum("n_bad").over(Window.partitionBy("stratum", "rule")).alias("n_bad"),
    )
    best_splits = (
        splits.where(f"gain > {_MIN_GAIN} * n_bad AND strict IS NOT NULL")
        .groupBy("stratum", "rule")
        .agg(expr("max(struct(gain, strict, lenient, rule)) AS split"))
    )
    cutoff = f"s.lenient + (s.strict - s.lenient) * rung / {_N_CUTOFF_LEVELS - 1}"
    cutoffs = f"sort_array(transform(collect_list(split), s -> struct(s.rule, {cutoff} AS cutoff)))"
    cutoff_levels = f"transform(sequence(0, {_N_CUTOFF_LEVELS - 1}), rung -> {cutoffs})"
    return best_splits.groupBy("stratum").agg(expr(cutoff_levels).alias("ladder"))


def _evaluate_cutoffs(holdout: DataFrame) -> DataFrame:
    return (
        holdout.select("*", posexplode("ladder").alias("rung", "cutoffs"))
        .withColumn("rejected", size(_failed_rules()) > 0)
        .groupBy("stratum", "rung", "cutoffs")
        .agg(
            expr("count_if(good) AS n_good"),
            expr("count_if(good AND rejected) AS n_rejected"),
            expr("count_if(good = rejected) AS n_wrong"),
        )
    )


def _select_certified_cutoffs(
    trials: DataFrame, max_false_rejection: float, error_chance: float
) -> DataFrame:
    """Select each stratum's most accurate cutoff level among those before the first failed test."""
    stratum_alpha = error_chance / max(trials.select("stratum").distinct().count(), 1)

    @pandas_udf("double")
    def upper_bound(n_events: pd.Series, n_trials: pd.Series) -> pd.Series:
        return pd.Series(
            [
                binomial_upper_bound(*counts, stratum_alpha)
                for counts in zip(n_events, n_trials)
            ]
        )

    with_bounds = trials.withColumn(
        "false_rejection_bound", upper_bound("n_rejected", "n_good")
    )
    stratum_window = Window.partitionBy("stratum")
    running_max_bound = F.max("false_rejection_bound").over(
        stratum_window.orderBy("rung")
    )
    return (
        with_bounds.withColumn("holds", running_max_bound <= max_false_rejection)
        .where("holds")
        .withColumn(
            "place", row_number().over(stratum_window.orderBy("n_wrong", desc("rung")))
        )
        .where("place = 1")
        .select("stratum", "cutoffs", "n_good", "n_rejected", "false_rejection_bound")
    )
