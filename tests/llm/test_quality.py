from collections import Counter

import pytest

from cutline.llm import quality, queries
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    words_of,
)

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_base_metrics(doc_id, text):
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    chars = "".join(words)
    metrics = (
        len(chars),
        sum(char in "#*$%&|<>" for char in chars),
        len(lines) - len(set(lines)),
    )
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return doc_id, len(words), *metrics, len(repeated_positions), failed


def test_only_base_rule_applies_without_labels(spark):
    boundary_text = (
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(3, 19),
        generate_text(3, 20),
        boundary_text,
        "a " * 9,
        "x\n \n \nx\nx \nX",
        "#|é " * 3,
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    docs = table(spark, [(*row, None) for row in rows], DOCS)
    labels = table(spark, [(1, None), (None, 1)], LABELS)
    verdicts, certificates = quality.evaluate_quality(docs, labels)
    expected = [
        (*metrics, not metrics[-1])
        for metrics in (reference_base_metrics(*row) for row in rows)
    ]
    assert_same_rows(verdicts.select(*BASE_COLUMNS, "base_failed", "kept"), expected)
    assert certificates.isEmpty()


def test_retains_high_quality_sample_documents(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        verdicts.select(*BASE_COLUMNS, "base_failed"),
        [reference_base_metrics(*row) for row in rows],
    )
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    base_passed_rows = verdicts.filter("NOT base_failed").collect()
    good_kept_flags = [row.kept for row in base_passed_rows if labels.get(row.doc_id)]
    assert sum(good_kept_flags) >= 0.95 * len(good_kept_flags)


def test_cutoffs_are_certified_for_each_stratum_with_enough_labels(spark, as_if_large):
    """Symbols indicate low quality in prose but also appear in high-quality code."""
    rows, labels = [], []
    for lang, size in {"prose": 600, None: 600, "code": 600, "rare": 60}.items():
        for n in range(len(rows), len(rows) + size):
            is_low_quality = n % 5 == 0
            has_symbols = is_low_quality or (lang == "code" and n % 7 == 0)
            rows.append(
                (
                    n,
                    generate_text(n, 60).replace(" ", "## " if has_symbols else " "),
                    lang,
                )
            )
            labels += [(n, int(not is_low_quality))] * (n % 2 * 2)
    docs = table(spark, rows, DOCS)
    verdicts, certificates_df = quality.evaluate_quality(
        docs, table(spark, labels, LABELS)
    )

    certificates = {row.stratum: row for row in certificates_df.collect()}
    for lang in ("prose", None):
        assert "symbols" in certificates[lang].cutoffs
    for _, _, n_good, n_rejected, bound in certificates.values():
        assert bound <= 0.05
        assert bound > quality.binomial_upper_bound(n_rejected, n_good, 0.05 / 2)
    unlabelled = verdicts.filter("doc_id % 2 = 0").collect()
    rejected = Counter(
        (row.stratum, row.doc_id % 5 == 0) for row in unlabelled if not row.kept
    )
    assert rejected["prose", True] == rejected[None, True] == 60
    assert all(rejected[lang, False] <= 0.05 * 240 for lang in ("prose", None, "code"))
    assert rejected["rare", True] == rejected["rare", False] == 0


def test_rejects_zero_error_probability(spark):
    with pytest.raises(ValueError):
        quality.evaluate_quality(
            table(spark, [], DOCS), table(spark, [], LABELS), error_chance=0
        )
