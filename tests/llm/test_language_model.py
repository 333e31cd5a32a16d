import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from cutline.llm import language_model, queries
from tests.llm.texts import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    words_of,
)

SMALL_MODEL_SETTINGS = language_model.Settings(
    n_states=3, n_frequent_words=20, n_spelling_classes=16, passes=2
)


def assert_unigram_metrics(scores, rows, is_held_out):
    tokenized_docs = [[*words_of(text), ""] for _, text in rows]
    counts = Counter(
        t
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for t in tokens
    )
    total = counts.total()
    expected = sorted(
        (
            repr(
                (
                    doc_id,
                    is_held_out(doc_id),
                    len(tokens),
                    sum(t in counts for t in tokens),
                    total,
                )
            ),
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    )
    actual = sorted((repr(row[:5]), row.base_score) for row in scores)
    assert actual == [(metrics, pytest.approx(score)) for metrics, score in expected]


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_unigram_metrics(
        scores, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    held_out = [row for row in scores if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.3 * sum(row.n_tokens for row in held_out)


def test_edge_case_rows_get_finite_scores(spark, as_if_large):
    docs = table(spark, make_edge_case_rows())
    scores = language_model.fit_and_score(
        docs, expr("doc_id = 1005"), SMALL_MODEL_SETTINGS
    ).collect()
    assert_unigram_metrics(scores, make_edge_case_rows(), lambda doc_id: doc_id == 1005)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_hidden_states_learn_language_consistency(spark):
    rows = [
        (seed, generate_text(seed, 80, ["ab", "xy"][seed % 2])) for seed in range(60)
    ]
    model = language_model.fit_language_model(table(spark, rows))
    ab_words = generate_text(100, 30, "ab").split()
    xy_words = generate_text(101, 30, "xy").split()
    interleaved_words = [word for pair in zip(ab_words, xy_words) for word in pair]
    docs = table(
        spark, [(1, " ".join(ab_words + xy_words)), (2, " ".join(interleaved_words))]
    )
    concatenated, interleaved = (
        language_model.score_documents(docs, model).orderBy("doc_id").collect()
    )
    assert concatenated.base_score == pytest.approx(interleaved.base_score)
    assert concatenated.score > interleaved.score + 20

    words, counts = zip(*model.word_counts.collect())
    symbols = model.alphabet.symbols(pa.array(words))
    weights = np.bincount(symbols, np.array(counts) + 1, model.alphabet.size)
    weights[len(model.alphabet.frequent) :] += 1
    assert model.chain.emissions @ (weights / model.symbol_totals) == pytest.approx(1)
