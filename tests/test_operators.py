"""Test generic operators against brute-force results on their small- and large-input code paths."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from cutline.operators import ordered, skew
from cutline.operators.bands import band_join, bin_bands
from cutline.operators.coverage import estimate_distinct_coverage
from cutline.operators.edit_distance import find_similar_names, find_closest_names
from cutline.operators.graph import connected_components
from cutline.operators.medians import median_per_key
from cutline.operators.set_similarity import find_similar_sets
from cutline.sizing import repartition_for_compute, get_task_count
from tests import plain
from tests.comparison import assert_same_rows, collect_sorted_rows


def make_dataframe(spark, columns, rows):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns.split()))


@pytest.fixture
def rng():
    return random.Random(7)


def test_skew_joins_match_reference_join(spark, either_size):
    row_counts = {
        "both": (30, 20),
        "left": (40, 1),
        "right": (1, 40),
        "alone": (30, 0),
        None: (20, 20),
    }
    row_counts |= {"unasked": (0, 30), "cold": (2, 2), "missing": (1, 0)}
    left = [(key, i % 5) for key, (n, _) in row_counts.items() for i in range(n)]
    right = [(key, i % 2) for key, (_, n) in row_counts.items() for i in range(n)]
    expected_inner = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    ]
    expected_outer = expected_inner + [
        (key, a, None) for key, a in left if key in (None, "alone", "missing")
    ]
    left, right = make_dataframe(spark, "key a", left), make_dataframe(
        spark, "key b", right
    )
    assert_same_rows(skew.fan_out_join(left, right, ["key"], "a"), expected_inner)
    assert_same_rows(skew.lookup_join(left, right, ["key"], "inner"), expected_inner)
    assert_same_rows(skew.lookup_join(left, right, ["key"]), expected_outer)
    assert_same_rows(skew.skew_left_join(left, right, ["key"]), expected_outer)


@pytest.mark.parametrize(("n_left", "n_right"), [(3000, 1), (1, 3000), (200, 200)])
def test_hot_key_is_distributed_across_partitions(
    spark, as_if_large, settings, n_left, n_right
):
    settings("spark.sql.shuffle.partitions", "32")
    left_df = make_dataframe(spark, "key a", [(1, i) for i in range(n_left)])
    right_df = make_dataframe(spark, "key b", [(1, i) for i in range(n_right)])
    joined_df = skew.fan_out_join(left_df, right_df, ["key"], "a")
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert partition_sizes.total() == n_left * n_right
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


def test_hot_key_list_is_bounded(spark, as_if_large):
    hot_keys = skew.find_hot_keys(
        spark.range(10_000).selectExpr("id % 500 AS key"), ["key"]
    )
    assert hot_keys.splits.count() == get_task_count(spark)


def test_repartition_takes_effect_after_aggregation(spark):
    counts_df = repartition_for_compute(spark.range(1000).groupBy("id").count(), "id")
    assert len(
        set(collect_sorted_rows(counts_df.select(spark_partition_id())))
    ) == get_task_count(spark)


def test_materialised_aggregate_is_broadcast_based_on_actual_size(
    spark, settings, capsys
):
    settings("spark.sql.autoBroadcastJoinThreshold", "20KB")
    facts_df = spark.range(100_000).selectExpr("id % 7 AS key")
    skew.lookup_join(
        facts_df, skew.materialise_with_stats(facts_df.groupBy("key").count()), ["key"]
    ).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_running_aggregates(spark, either_size, rng):
    rows = [
        (rng.choice(["hot"] * 20 + [None] * 9 + list("abcdef")), pos)
        for pos in range(150)
    ]
    rows = [(key, pos, rng.choice([None, rng.randrange(-9, 9)])) for key, pos in rows]
    expected = []
    for key, pos, value in rows:
        preceding = [v for k, p, v in rows if k == key and p < pos and v is not None]
        following = [v for k, p, v in rows if k == key and p > pos and v is not None]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append((key, pos, value, sum(preceding), sum(following), *extremes))
    aggregates = [
        ordered.sum_before,
        ordered.sum_after,
        ordered.max_before,
        ordered.min_after,
    ]
    columns = {agg.__name__: agg(col("value")) for agg in aggregates}
    df = make_dataframe(spark, "key at value", rng.sample(rows, len(rows)))
    assert_same_rows(
        ordered.with_running_aggregates(df, ["key"], ["at"], columns), expected
    )


def test_global_row_number(spark, rng):
    values = rng.sample(range(1000), 200)
    numbered_df = ordered.with_global_row_number(
        make_dataframe(spark, "value", zip(values)), ["value"], "at"
    )
    assert_same_rows(numbered_df, zip(sorted(values), range(1, 201)))


def test_medians(spark, either_size, rng):
    groups = {
        n: rng.choices([-5, 0, 1, 2**31 - 1, *range(n)], k=n) for n in range(1, 30)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = median_per_key(
        make_dataframe(spark, "key value", rows), ["key"], "value", "median"
    )
    assert_same_rows(
        medians_df, [(size, float(statistics.median(groups[size]))) for size in groups]
    )


def test_band_join_across_orders_of_magnitude(spark, either_size, rng):
    def sample_rank():
        return rng.choice([-1, 1, 1, 1]) * rng.randrange(10 ** rng.randrange(1, 15))

    bands = [(1, i, sample_rank(), sample_rank()) for i in range(60)] + [
        (1, 60, None, 5),
        (1, 61, 700, 700),
    ]
    points = [(1, float(sample_rank())) for _ in range(100)] + [
        (1, 700.0),
        (1, 1e300),
        (2, 700.0),
    ]
    expected = [
        (*band, point)
        for band in bands
        for key, point in points
        if key == band[0] and band[2] is not None and band[2] <= point <= band[3]
    ]
    bands, points = make_dataframe(
        spark, "key id rank_lo rank_hi", bands
    ), make_dataframe(spark, "key rank", points)
    assert_same_rows(band_join(bands, "id", points, ["key"], "rank"), expected)


def test_bin_count_is_bounded_for_full_bigint_range(spark):
    assert (
        bin_bands(
            make_dataframe(spark, "rank_lo rank_hi", [(-(2**63), 2**63 - 1)])
        ).count()
        == 2130
    )


def test_distinct_coverage_is_exact_at_low_cardinality(spark, either_size, rng):
    intervals = [
        (1, rng.randrange(70), rng.randrange(71), member) for member in range(40)
    ]
    points = [(1, point, point) for point in range(75)]
    counts = Counter(
        point for _, start, stop, _ in intervals for point in range(start, stop)
    )
    intervals = make_dataframe(spark, "key start stop member", intervals)
    points = make_dataframe(spark, "key place own", points)
    assert_same_rows(
        estimate_distinct_coverage(intervals, points, ["key"], "own", 13),
        counts.items(),
    )


def test_connected_components_on_path_and_star_graphs(spark, either_size, rng):
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 130)],
        (200, 200),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in [*range(101, 130), 150]
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, "src dst", edges)), expected
    )


def make_names_and_typos(rng, lengths):
    """Return reference names, randomly edited queries, and all their pairs within edit distance 2."""

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "大", "𠀀"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    references = sorted(
        {"".join(rng.choices("a大学𠀀", k=length)) for length in lengths * 4}
    )
    queries = {add_typos(name) for name in references * 5}
    distances = [
        (query, ref, plain.edit_distance(query, ref))
        for query in queries
        for ref in references
    ]
    return references, queries, [pair for pair in distances if pair[2] <= 2]


def test_find_similar_names(spark, either_size, rng):
    references, queries, pairs = make_names_and_typos(rng, [*range(14), 90])
    matches_df = find_similar_names(
        make_dataframe(spark, "typed", zip(queries)),
        make_dataframe(spark, "listed", zip(references)),
    )
    assert_same_rows(matches_df, pairs)


def test_find_closest_names_handles_short_and_long_names(spark, either_size, rng):
    references, queries, pairs = make_names_and_typos(
        rng, [*range(21), 3, 4, 5, 16, 17, 60]
    )
    by_distance_desc = sorted(pairs, key=lambda pair: (pair[2], pair[1]), reverse=True)
    matches_df = find_closest_names(
        make_dataframe(spark, "typed", zip(queries)),
        make_dataframe(spark, "listed", zip(references)),
    )
    assert_same_rows(matches_df, {pair[0]: pair for pair in by_distance_desc}.values())


def test_find_similar_sets_handles_duplicates(spark, either_size, rng):
    base_sets = [set(rng.sample(range(300), 20)) for _ in range(8)]
    sets = [
        base ^ set(rng.sample(range(300), n))
        for base in base_sets
        for n in (0, 0, 0, 2, 3, 30)
    ]
    sets += [{1, 2}, {1, 2}]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a) >= 10 and len(set_a & set_b) / len(set_a | set_b) >= 0.6
    ]
    members = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ] * 2
    assert_same_rows(
        find_similar_sets(make_dataframe(spark, "set_id member", members), 0.6, 10),
        expected,
    )
