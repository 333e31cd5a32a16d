"""Test that lines are shuffled in batches without losing links. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cutline.llm import edits, line_dedup, simhash
from cutline.llm.minhash import compute_signatures, sketch_distances
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    edited,
    find_connected_components,
    levenshtein,
    generate_text,
    table,
)
from tests.traffic import traffic

# Synthetic test data: valid characters mixed with deliberately invalid UTF-8 sequences.
BYTE_FRAGMENTS = [
    *map(str.encode, "aB1 .\n\réÉİ—好の🙂"),
    b"\xff",
    b"\xe4\xb8",
    b"\xa9",
    b"\xed\xa0\x80",
]


def test_shuffle_rows_and_bytes_are_bounded_for_unrelated_lines(spark):
    n_lines = 40_000
    lines = [generate_text(seed, 12) for seed in range(n_lines)]
    rows = [(n, "\n".join([*lines[n::20], lines[0]])) for n in range(20)]
    with traffic(spark) as metrics:
        actual = line_dedup.find_repeated_lines(table(spark, rows)).select(
            "doc.doc_id", "repeated"
        )
        assert_same_rows(actual, [(n, [n_lines // 20]) for n in range(20)])
    assert metrics["rows"] + metrics["stored"] < n_lines / 4
    assert metrics["bytes"] < 800 * n_lines


@pytest.mark.parametrize("max_hamming, min_percent", [(3, 80), (9, 60)])
def test_similar_candidate_pairs_are_linked_across_blocks(
    spark, as_if_large, max_hamming, min_percent
):
    originals = [generate_text(seed, 8 + seed * 3) for seed in range(60)]
    truncated = [
        line[: -(len(line) * (100 - min_percent) // 100)] for line in originals
    ]
    reworded = [
        edited(line, seed, 1 + seed // 4) for seed, line in enumerate(originals)
    ]
    cluster = [edited(originals[9], seed, 1 + seed % 6) for seed in range(240)]
    texts = originals + truncated + reworded + cluster
    lines = simhash.normalise_lines(pa.array(texts))
    normal_forms = [form.decode() for form in lines.normal_forms().to_pylist()]
    fingerprints, (keys, sketches) = simhash.compute_fingerprints(
        lines.words
    ), compute_signatures(pa.array(normal_forms))
    is_candidate = (keys[:, None] == keys).any(axis=2)
    is_candidate &= sketch_distances(sketches[:, None], sketches) <= 65
    is_candidate |= (
        simhash.hamming_distance(fingerprints[:, None], fingerprints) <= max_hamming
    )

    def are_linked(a, b):
        return is_candidate[a, b] and edits.are_similar(
            normal_forms[a], normal_forms[b], min_percent
        )

    groups = find_connected_components(range(len(normal_forms)), are_linked)
    docs = table(spark, list(enumerate(texts)))
    actual = line_dedup.find_repeated_lines(docs, max_hamming, min_percent)
    assert_same_rows(
        actual.select("doc.doc_id"),
        [(n,) for n, group in enumerate(groups) if n != group],
    )


def test_duplicate_rows_keep_first_occurrences_and_invalid_utf8_splits_words(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    rows = [(1, b"one two\nthree\nthree")] * 2 + [
        (2, b"one\xfftwo\xe4\nfour"),
        (None, b"four"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, raw binary")
    actual = line_dedup.find_repeated_lines(
        docs.selectExpr("doc_id", "string(raw) AS text")
    )
    expected = [(1, 3, [2]), (2, 2, [0]), (None, 1, [0])]
    assert_same_rows(actual.select("doc.doc_id", "n_worded", "repeated"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "--\n--")]])
def test_input_without_words_has_no_repeated_lines(spark, rows):
    assert line_dedup.find_repeated_lines(table(spark, rows)).isEmpty()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=20).map(b"".join), max_size=4
    )
)
def test_normalise_lines_matches_regex_reference(texts):
    expected = []
    for row, text in enumerate(texts):
        lowercased = pc.utf8_lower(text.decode(errors="replace")).as_py()
        for line_number, line in enumerate(lowercased.split("\n")):
            spaced = regex.sub(r"[\p{Han}\p{Hiragana}]", r" \g<0> ", line)
            if words := regex.findall(r"[\pL\pN\pM]+", spaced):
                expected.append((row, line_number, " ".join(words).encode()))
    lines = simhash.normalise_lines(pa.array(texts, pa.binary()).view(pa.string()))
    assert (
        list(zip(lines.row, lines.number, lines.normal_forms().to_pylist())) == expected
    )
    vocabulary, codes, offsets = lines.words
    words = [
        vocabulary.take(codes[a:b]).to_pylist() for a, b in zip(offsets, offsets[1:])
    ]
    assert words == [form.split() for *_, form in expected]


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.text("ab é𠀀", max_size=40)] * 3), max_size=5),
    st.integers(0, 100),
)
def test_narrow_band_fast_path_preserves_similarity_results(parts, percent):
    left_texts = [a + b + c + a for a, b, c in parts]
    right_texts = [a + c + b[1:] + a for a, b, c in parts]
    pairs = zip(left_texts, right_texts)
    expected = [levenshtein(a, b) <= len(a) * (100 - percent) // 100 for a, b in pairs]
    assert (
        edits.are_similar_batch(
            left_texts, right_texts, percent, are_likely=True
        ).tolist()
        == expected
    )


def test_batched_edit_distance_does_not_leak_between_adjacent_pairs():
    for n in range(1, 70):
        assert edits.edit_distances("a", ["a", "a" * n]).tolist() == [0, n - 1]
