"""Tests for toxicity filtering. "grexnok" is an invented placeholder for a toxic word."""

import pyarrow as pa
import pytest

from cutline.llm import queries, toxicity
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed, n_before, n_after, suffix=""):
    return f"{generate_text(seed, n_before)} grexnok{suffix} {generate_text(-seed, n_after)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_text(n, 90)
            if n % 4
            else make_toxic_text(n, n % 70, 30, generate_text(n, 1))
        )
        for n in range(240)
    ]
    docs = table(spark, [*enumerate(texts), *make_edge_case_rows()])
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    labels += [(0, 0), (1, None), (None, 1), (1001, 1), (1002, 0), (1007, 0), (5000, 1)]
    return toxicity.fit_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))


def test_detects_toxic_word_at_any_position_and_with_unseen_suffix(model):
    texts = [make_toxic_text(1000 + pos, pos, 150 - pos, "ish") for pos in range(151)]
    assert model.scores(pa.array([*texts, make_toxic_text(1, 50_000, 0)])).min() > 0.5


def test_only_toxic_rows_are_dropped(spark, model):
    docs = table(
        spark,
        [
            *make_edge_case_rows(),
            (None, make_toxic_text(1, 5, 5)),
            (1007, make_toxic_text(2, 0, 200)),
        ],
    )
    assert_same_rows(
        toxicity.drop_toxic(docs, model),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in make_edge_case_rows()],
    )
    scores = toxicity.score_toxicity(docs, model).filter("doc_id BETWEEN 1001 AND 1003")
    assert [row.score for row in scores.collect()] == [0, 0, 0]


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs = table(spark, [(1, "grexnok"), (2, "other")])
    negative_only_model = toxicity.fit_toxicity_model(
        docs, table(spark, [(2, 0)], LABELS_SCHEMA)
    )
    assert_same_rows(
        toxicity.score_toxicity(docs, negative_only_model), [(1, 0.0), (2, 0.0)]
    )


def test_held_out_accuracy_on_the_sample(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    n_misclassified = sum(predicted != label for predicted, label in pairs)
    assert n_misclassified <= sum(label for _, label in pairs) / 2
