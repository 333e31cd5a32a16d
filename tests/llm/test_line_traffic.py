"""Tests that line deduplication avoids unnecessary shuffles. All texts are synthetic."""

import gc

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cutline.llm import corpus, line_blocks, line_dedup, linking, packets, screening
from tests.comparison import assert_same_rows
from tests.llm.texts import edited, generate_text, table
from tests.traffic import traffic


def test_only_texts_with_candidate_lines_are_shuffled(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [np.random.default_rng(seed).bytes(2000).hex(" ", 4) for seed in range(300)]
    docs = table(spark, list(enumerate([*texts, edited(texts[7], 1, 3)])))
    with traffic(spark) as shuffle_metrics:
        result = line_dedup.find_repeated_lines(docs)
    assert_same_rows(result.select("doc.doc_id", "repeated"), [(300, [0])])
    assert shuffle_metrics["bytes"] < sum(map(len, texts)) / 2


@pytest.mark.parametrize("most_words, most_passing", [(1 << 19, 600), (1, 2000)])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(corpus, "_MOST_FILTER_WORDS", most_words)
    docs = spark.range(2000).selectExpr(
        "nullif(id % 1000, 0) AS doc_id", "string(id) AS text"
    )
    texts = docs.select(corpus.doc(), "text")
    candidates = corpus.bloom_prefilter(texts, texts.filter("text LIKE '%0'")).collect()
    assert {row.text for row in candidates} >= set(map(str, range(0, 2000, 10)))
    assert len(set(candidates)) == len(candidates) <= most_passing


@pytest.mark.parametrize("n_lines, moves", [(1000, False), (1 << 30, True)])
def test_blocks_are_shuffled_only_for_large_line_counts(
    spark, settings, n_lines, moves
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = lit(["a\nb\na", "b\na", "a\nc"])[col("id")].alias("text")
    docs = spark.range(0, 3, 1, 3).select(col("id").alias("doc_id"), text)
    with corpus.scratch_tables(spark) as materialize:
        blocks = materialize(
            line_blocks.build_line_blocks(docs.select(corpus.doc(), "text"))
        )
        marked_blocks = line_blocks.with_first_occurrences(
            blocks, materialize(line_blocks.find_first_occurrences(blocks, 7)), n_lines
        )
        result = line_blocks.map_first_occurrences(
            marked_blocks,
            ["places"],
            lambda block, index: line_blocks.get_line_sort_keys(block)[index]
            .T[1::2]
            .copy(),
            "doc_id bigint, number bigint",
        )
        with traffic(spark) as shuffle_metrics:
            assert sorted(map(tuple, result.collect())) == [(0, 0), (0, 1), (2, 1)]
    assert (shuffle_metrics["bytes"] > 0) == moves


def test_lines_sharing_many_band_keys_map_to_one_bucket(spark):
    docs = table(
        spark,
        [
            (1, generate_text(1, 80)),
            (2, edited(generate_text(1, 80), 1, 1)),
            (3, generate_text(2, 80)),
        ],
    )
    with corpus.scratch_tables(spark) as materialize:
        blocks = materialize(
            line_blocks.build_line_blocks(docs.select(corpus.doc(), "text"))
        )
        marked_blocks = line_blocks.with_first_occurrences(
            blocks, materialize(line_blocks.find_first_occurrences(blocks, 3)), 3
        )
        shared_bands = screening.find_shared_bands(
            marked_blocks, 3, line_blocks.BAND_COLUMNS[0], 80
        ).toArrow()
    buckets = packets.unpack_records(shared_bands["packet"]) >> packets.INDEX_BITS
    assert len(buckets) > 16
    assert len(set(buckets)) == 1


def test_subsets_of_a_larger_bucket_are_not_compared_again(spark):
    rows = [(0, n) for n in range(40)] + [(1 + n // 2, n) for n in range(40)]
    members = spark.createDataFrame(rows, "bucket bigint, node bigint")
    members = members.selectExpr("*", "1 AS weight", "0L AS home")
    payloads = spark.range(40).selectExpr("id AS node", "struct(id) AS payload")
    n_loaded = spark.sparkContext.accumulator(0)

    def link_all(group):
        n_loaded.add(len(group))
        return [(0, i) for i in range(1, len(group))]

    with corpus.scratch_tables(spark) as materialize:
        linker = linking.make_per_group_linker(link_all)
        components = linking.link_within_buckets(
            members, payloads, linker, 512, materialize
        )
        assert_same_rows(components, [(n, 0) for n in range(1, 40)])
    assert n_loaded.value == 40


def test_map_batches_keeps_gc_tracked_object_count_low(spark):
    def count_gc_objects(batches):
        return ([[len(gc.get_objects())]] for _ in batches)

    counts = corpus.map_batches(spark.range(0, 8, 1, 8), count_gc_objects, "n bigint")
    assert max(row.n for row in counts.collect()) < 55_000
