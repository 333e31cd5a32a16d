import hashlib
import re
from collections import defaultdict

import pytest

from cutline.llm import decontamination, queries
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    words_of,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(words_of(text)))
    )


def reference_contamination_report(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index[words[i : i + 10]].add("" if item_id is None else str(item_id))
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for i in range(len(words) - size + 1):
                if ids := ngram_index.get(words[i : i + size]):
                    matched_positions.update(range(i, i + size))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_matches_brute_force_ngram_search(spark, block_bytes):
    words = generate_text(1, 30).split()
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[12:])),
        (3, "one"),
        (4, "ha " * 40),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "no id"),
        (3, "one"),
        (7, generate_text(7, 12, "ab")),
    ]
    quotes = [
        words[:9],
        words[:10],
        words[5:25],
        words[:11] + ["x"] + words[11:],
        words + words,
    ]
    texts = ["Well: " + ", ".join(quote).upper().replace("SS", "ß") for quote in quotes]
    texts += [
        *map(" ".join, quotes),
        "ha " * 500,
        "No-ID",
        "no",
        "id",
        generate_text(7, 3000, "ab"),
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    docs = table(spark, rows)
    leaks = decontamination.find_leaks(
        docs, table(spark, items, ITEMS_SCHEMA), 10, block_bytes
    )
    actual = [
        row[:4] for row in decontamination.contamination_report(docs, leaks).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_contamination_report(rows, items), key=repr
    )
    clean_docs = decontamination.drop_contaminated(
        docs, table(spark, items, ITEMS_SCHEMA), 10, block_bytes
    )
    assert_same_rows(
        clean_docs.select("doc_id"), [row[:1] for row in actual if not row[-1]]
    )


def test_contamination_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(ids),
        )
        for *counts, ids in reference_contamination_report(rows, items)
    ]
    report = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(report.drop("longest_match"), expected)


def test_finds_longest_match_per_suffix_across_shards(spark):
    docs = table(spark, [(1, "x a b c"), (2, "y y b c d e y"), (3, "a b"), (4, "f")])
    items = table(spark, [("q", "a b c d e f")], "item_id string, text string")
    expected = [
        ("q", 0, 3, 1, 1),
        ("q", 1, 4, 2, 2),
        ("q", 2, 3, 2, 3),
        ("q", 3, 2, 2, 4),
    ]
    assert_same_rows(
        decontamination.longest_matches(docs, items, min_words=2), expected
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, "the answer is 42"),
        (1, "no answer"),
        (None, "Answer: is"),
        (None, "x"),
        (2, None),
    ]
    items = table(spark, [(1, "answer is")], ITEMS_SCHEMA)
    clean_docs = decontamination.drop_contaminated(table(spark, rows), items)
    assert_same_rows(
        clean_docs, [(*rows[i], *CONFLICTING_COLUMN_NAMES) for i in (1, 3, 4)]
    )
