"""Test document, line and substring deduplication against brute-force references."""

import hashlib
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from cutline.llm import jaccard_join, line_dedup, queries, simhash, substring_dedup
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    edited,
    find_connected_components,
    levenshtein,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    words_of,
)


def reference_shingle_sets(rows, n):
    return [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in (words_of(text) for _, text in rows)
    ]


def reference_components(rows, n, percent):
    shingle_sets = reference_shingle_sets(rows, n)
    groups = find_connected_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= percent * len(a | b)
    )
    ids = [(group, row[0]) for group, row in zip(groups, rows) if row[0] is not None]
    min_id_by_group = dict(sorted(ids, reverse=True))
    return [
        (row[0], len(shingles), min_id_by_group.get(group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def make_near_duplicates():
    """Build a near-duplicate cluster, a chain of small edits, and texts sharing only a passage."""
    chain = [generate_text(2, 200)]
    for step in range(12):
        chain.append(edited(chain[-1], step, 2))
    cluster = [edited(generate_text(1, 200), seed, seed % 6) for seed in range(60)]
    overlapping = [
        f"{generate_text(3, 100)} {generate_text(seed, seed)}" for seed in range(4, 24)
    ]
    short_texts = ["a b", "A  b", "a b c", "b a", "a", "a a", "a a a", "a a a a a a"]
    return list(
        enumerate([*cluster, *chain[::2], *chain[1::2], *overlapping, *short_texts])
    )


@pytest.mark.parametrize("n, percent, slice_weight", [(3, 90, 512), (5, 80, 6)])
def test_similar_groups_match_brute_force(spark, as_if_large, n, percent, slice_weight):
    rows = make_near_duplicates() + make_edge_case_rows()
    groups = jaccard_join.similar_groups(table(spark, rows), n, percent, slice_weight)
    actual = groups.selectExpr("doc.doc_id", "n_shingles", "leader.doc_id AS lowest")
    assert_same_rows(actual, reference_components(rows, n, percent))


def test_similar_pairs_lists_and_counts_all_links(spark):
    rows = [*make_near_duplicates(), (500, None)]
    shingle_sets = {
        doc_id: shingles
        for (doc_id, _), shingles in zip(rows, reference_shingle_sets(rows, 5))
    }
    canonical_ids = {
        doc_id: min(n for n in shingle_sets if shingle_sets[n] == shingles)
        for doc_id, shingles in shingle_sets.items()
    }
    links = [
        (a, b)
        for a, b in permutations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    pairs, members = jaccard_join.similar_pairs(table(spark, rows), slice_weight=16)
    assert_same_rows(
        pairs,
        {
            (canonical_ids[a], canonical_ids[b])
            for a, b in links
            if shingle_sets[a] != shingle_sets[b]
        },
    )
    n_links = Counter(doc_id for doc_id, _ in links)
    assert_same_rows(
        members,
        [(doc_id, canonical_ids[doc_id], n_links[doc_id]) for doc_id in shingle_sets],
    )


def test_jaccard_components_match_reference_on_sample_data(spark, sample_dir):
    expected = reference_components(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert_same_rows(
        queries.jaccard_components(spark, sample_dir).drop("n_members"), expected
    )


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    four_words = "a b c d"
    five_words = "a b c d e"
    dissimilar = "a b c x y"
    rows = [
        (None, five_words),
        (3, four_words),
        (2, five_words),
        (2, five_words),
        (4, dissimilar),
        (5, None),
        (6, ""),
    ]
    deduplicated = jaccard_join.drop_near_duplicates(
        table(spark, rows), n=1, min_percent=80
    )
    assert_same_rows(
        deduplicated, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[3:]]
    )


def reference_line_dedup(rows):
    lines = simhash.normalise_lines(pa.array([text for _, text in rows]))
    normal_forms = [form.decode() for form in lines.normal_forms().to_pylist()]

    def are_linked(left, right):
        max_distance = max(len(left), len(right)) // 5
        return (
            abs(len(left) - len(right)) <= max_distance
            and levenshtein(left, right) <= max_distance
        )

    positions = list(zip(lines.row, lines.number))
    duplicates = {
        positions[i]
        for i, group in enumerate(find_connected_components(normal_forms, are_linked))
        if i != group
    }
    return [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (i, n) not in duplicates
            ),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]


@pytest.mark.parametrize("slice_weight", [512, 5])
def test_line_dedup_matches_brute_force(spark, as_if_large, slice_weight):
    reversed_text = " ".join(reversed(generate_text(1, 30).split()))
    texts = [
        f"{edited(generate_text(1, 30), seed, seed % 4)}\n\n{generate_text(seed, 9)}"
        for seed in range(70)
    ]
    rows = list(enumerate([*texts, reversed_text]))
    report = line_dedup.line_report(table(spark, rows), slice_weight=slice_weight)
    expected = reference_line_dedup(rows)
    assert_same_rows(report.select("doc_id", "text"), expected)
    assert expected[-1] == rows[-1]


def test_removes_edited_or_misspelt_lines_regardless_of_simhash(spark):
    # The word edits and misspellings are synthetic test data.
    def add_typos(line, seed, interval):
        return "".join(
            "q" if (i + seed) % interval == 0 else char for i, char in enumerate(line)
        )

    cases = [(10, edited, 1), (20, edited, 2), (40, edited, 6), (15, add_typos, 20)]
    pairs = [
        (
            generate_text(seed, n_words),
            mutate(generate_text(seed, n_words), seed, amount),
        )
        for seed, (n_words, mutate, amount) in enumerate(cases * 60)
    ]
    rows = list(enumerate(map("\n".join, pairs)))
    report = line_dedup.line_report(table(spark, rows))
    actual_ids = {row.doc_id for row in report.filter("n_removed > 0").collect()}
    expected_ids = {row[0] for row in rows if reference_line_dedup([row]) != [row]}
    assert actual_ids <= expected_ids
    for case_index in range(len(cases)):
        case_doc_ids = {
            doc_id for doc_id in expected_ids if doc_id % len(cases) == case_index
        }
        assert len(actual_ids & case_doc_ids) >= 0.9 * len(case_doc_ids) > 45


def test_every_similar_short_line_is_removed(spark):
    lines = [
        generate_text(seed, 3, ["ab", "é", "o", "ba"])[: 3 + seed % 12]
        for seed in range(200)
    ]
    rows = list(enumerate(lines))
    report = line_dedup.line_report(table(spark, rows))
    assert_same_rows(report.select("doc_id", "text"), reference_line_dedup(rows))


def test_simhash_distance_is_small_for_most_single_word_edits_and_large_for_unrelated_lines():
    def fingerprint_lines(lines):
        return simhash.compute_fingerprints(
            simhash.normalise_lines(pa.array(lines)).words
        )

    lines = [generate_text(seed, 50) for seed in range(300)]
    edited_fingerprints = fingerprint_lines(
        [edited(line, seed, 1) for seed, line in enumerate(lines)]
    )
    assert (
        simhash.hamming_distance(fingerprint_lines(lines), edited_fingerprints) <= 3
    ).mean() > 0.9
    assert (
        simhash.hamming_distance(
            edited_fingerprints[1:], edited_fingerprints[:-1]
        ).min()
        > 10
    )


def test_line_dedup_ignores_case_and_punctuation(spark):
    rows = [
        (None, "all rights reserved\nnameless"),
        (2, "ALL rights — reserved!\n---\nsecond\n\nsecond\n版权，所有。"),
        (1, "first\n---\nAll rights reserved.\n版权所有"),
        (3, "First\n\n"),
    ]
    edge_case_rows = make_edge_case_rows()
    expected = [(None, "nameless"), (2, "---\nsecond\n"), rows[2], *set(edge_case_rows)]
    deduplicated = line_dedup.dedup_lines(table(spark, rows + edge_case_rows))
    assert_same_rows(
        deduplicated, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_line_dedup_removes_numbered_boilerplate_but_keeps_distinct_numeric_data(spark):
    notice = "Copyright {} Example Press, all rights reserved"
    pages = "\n".join(map(notice.format, range(1000, 4000))) + "\nthe end" * 100_000
    rows = [
        (1, f"{notice.format(2023)}\ntotal 12 340"),
        (2, "total 12 341"),
        (3, pages),
    ]
    report = line_dedup.line_report(table(spark, rows))
    assert_same_rows(report.select("doc_id", "text"), [*rows[:2], (3, "the end")])


def reference_substring_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize("width, shard_bytes", [(400, 1 << 20), (64, 500)])
def test_substring_dedup_matches_brute_force(spark, as_if_large, width, shard_bytes):
    ascii_text = re.sub("[éß]", "e", generate_text(1, 400))
    passages = [
        ascii_text[: width - 1],
        ascii_text[-width:],
        generate_text(2, 150),
        ascii_text[500:][: width * 3 // 4],
    ]
    texts = [
        f"{generate_text(n, n)}{chr(33 + n)}{passages[n % 4]}{chr(33 + n)}{n}"
        for n in range(60)
    ]
    periodic = [
        "q" * width,
        "r" * (width + 1),
        "st" * 999,
        generate_text(3, 90) * 2,
        generate_text(4, 25_000) * 2,
    ]
    rows = list(enumerate(texts + periodic)) + make_edge_case_rows()
    result = substring_dedup.remove_duplicate_substrings(
        table(spark, rows), width, shard_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_substring_dedup(rows, width), key=repr
    )


def test_substring_dedup_matches_reference_on_smallest_sample(spark, sample_dir):
    folder = sample_dir.replace("sf0.01", "sf0.001")
    rows = read_sample_rows(folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(rows, 400)
    ]
    assert_same_rows(queries.deduplicated_substrings(spark, folder), expected)


def test_substring_dedup_threshold_is_in_bytes_not_words(spark, tmp_path):
    sizes = [300, 399, 400, 600]
    passages = [generate_text(size, 300, "abcdefgh")[:size] for size in sizes]
    assert all(len(passage.split()) > 50 for passage in passages)
    quotes = [
        f"{delimiter}{passage}{delimiter}" for passage in passages for delimiter in "#%"
    ] + [""]
    rows = [
        (n, f"{generate_text(n, 80)}{quote}{generate_text(n + 50, 80)}")
        for n, quote in enumerate(quotes)
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.deduplicated_substrings(spark, str(tmp_path))
    removed_bytes = [0, 0, 0, 0, 400, 400, 600, 600, 0]
    expected = [(n, len(text.encode()), removed_bytes[n]) for n, text in rows]
    assert_same_rows(report.select("doc_id", "n_bytes", "n_removed"), expected)
