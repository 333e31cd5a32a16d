"""Test batched text comparisons against their pairwise equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cutline.llm import edits, linking
from tests.llm.texts import edited, levenshtein, generate_text

TEXTS = st.text("ab é\0𠀀", max_size=70)


@settings(deadline=None)
@given(TEXTS, st.lists(TEXTS, min_size=1, max_size=5))
def test_one_to_many_distances_are_exact_and_respect_lower_bound(text, candidates):
    distances = [levenshtein(text, candidate) for candidate in candidates]
    assert edits.edit_distances(text, candidates).tolist() == distances
    counts = edits.character_counts([text, *candidates])
    assert (edits.edit_distance_lower_bound(counts[0], counts[1:]) <= distances).all()


def test_character_count_bound_distinguishes_repetitive_lines():
    counts = edits.character_counts(["la " * 800, "lakeomf " * 300])
    assert edits.edit_distance_lower_bound(counts[0], counts[1:]).tolist() == [1500]


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS, st.integers(0, 70)), min_size=1, max_size=6))
def test_batched_distances_are_exact_up_to_limits(cases):
    texts, candidates, limits = zip(*cases)
    expected = [
        min(levenshtein(text, candidate), limit + 1) for text, candidate, limit in cases
    ]
    assert (
        edits.edit_distances(texts, candidates, np.array(limits)).tolist() == expected
    )


def test_batched_similarity_matches_pairwise_for_mixed_lengths():
    # The reworded, rotated and partially overlapping lines are synthetic test data.
    left_texts, right_texts = [], []
    for seed, n_words in enumerate([10, 30, 100, 450, 1000] * 6):
        line = generate_text(seed, n_words)
        percent = 3 + seed
        split_at = len(line) * percent // 100
        reworded = edited(line, seed, n_words * percent // 100)
        left_texts += [line] * 3
        right_texts += [
            reworded,
            line[split_at:] + line[:split_at],
            generate_text(99, n_words)[:split_at] + line[split_at:],
        ]
    expected = [edits.are_similar(*pair, 80) for pair in zip(left_texts, right_texts)]
    assert edits.are_similar_batch(left_texts, right_texts, 80).tolist() == expected
    assert 20 < sum(expected) < len(expected) - 20


def test_groups_are_linked_across_batch_boundaries():
    groups = np.arange(40).repeat(np.arange(1, 41) * 10)
    nodes = np.arange(len(groups))
    rows = pa.record_batch({"group": groups, "node": nodes, "payload": nodes})
    linker = linking.make_batched_linker(
        lambda _, offsets: offsets[:-1].repeat(np.diff(offsets))
    )
    expected = {
        pair for pair in zip(groups.searchsorted(groups), nodes) if pair[0] != pair[1]
    }
    for batch_size in (97, len(rows)):
        links = linker(
            rows[i : i + batch_size] for i in range(0, len(rows), batch_size)
        )
        assert {
            pair for a, b in links for pair in zip(a.to_pylist(), b.to_pylist())
        } == expected
