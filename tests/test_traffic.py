"""Test that jobs shuffle only their inputs, not the much larger join output."""

import random

import pytest

from cutline.jobs import JOBS
from cutline.operators.bands import band_join_in_blocks
from cutline.sizing import HOT_KEY_ROWS_CONF
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.traffic import N_STUDENTS, assert_shuffles_inputs_only, traffic


def test_band_join_keeps_all_matches_for_a_band_in_one_partition(spark, either_size):
    rng = random.Random(7)

    def sample_rank():
        return rng.choice([-1, 1, 1, 1]) * rng.randrange(10 ** rng.randrange(1, 15))

    bands = [(1, sample_rank(), sample_rank()) for _ in range(60)] + [
        (1, 700, 700)
    ] * 30
    bands += [(1, None, 5), (2, 1, 900), (3, 1, 900), (None, 1, 900)]
    points = [(1, float(sample_rank())) for _ in range(100)]
    points += [(1, 700.0), (1, 700.0), (1, 1e300), (2, 700.0), (None, 700.0)]
    expected = []
    for band_id, (key, lo, hi) in enumerate(bands):
        in_band = [
            p
            for k, p in points
            if key and k == key and lo is not None and lo <= p <= hi
        ]
        expected += [(band_id, point) for point in in_band or [None]]
    band_rows = [(band_id, *band) for band_id, band in enumerate(bands)]
    bands_df = spark.createDataFrame(
        band_rows, "id long, key long, rank_lo long, rank_hi long"
    )
    points_df = spark.createDataFrame(points, "key long, rank double")
    matches_df = band_join_in_blocks(bands_df, "id", points_df, ["key"], "rank", "left")
    assert_same_rows(matches_df.select("id", "rank"), expected)
    assert len(
        set(collect_sorted_rows(matches_df.selectExpr("id", "spark_partition_id()")))
    ) == len(bands)


def test_majors_are_scored_without_shuffling_matches(spark, settings, tmp_path):
    job = JOBS["career_fit_recommendations"]
    assert_shuffles_inputs_only(spark, settings, tmp_path, job, 5 * N_STUDENTS)


def test_hot_key_does_not_shuffle_all_programmes_twice(spark, as_if_large, settings):
    settings(HOT_KEY_ROWS_CONF, "100")
    bands_df = spark.range(200).selectExpr(
        "id", "id % 1 AS key", "0 AS rank_lo", "400 AS rank_hi"
    )
    points_df = spark.range(20_000).selectExpr(
        "id DIV 100 AS key", "double(id % 100) AS rank"
    )
    matches_df = band_join_in_blocks(bands_df, "id", points_df, ["key"], "rank")
    with traffic(spark) as metrics:
        assert matches_df.toArrow().num_rows == 200 * 100
    assert 20_000 < metrics["rows"] < 21_000


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_high_fanout_join_keeps_partition_size_bounded(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    settings(HOT_KEY_ROWS_CONF, "4000")
    bands_df = spark.range(20_000).selectExpr(
        "id", "id % 200 AS key", "0 AS rank_lo", "499 rank_hi"
    )
    points_df = spark.range(100_000).selectExpr(
        "id % 200 AS key", "double(id DIV 200) AS rank"
    )
    matches_df = band_join_in_blocks(bands_df, "id", points_df, ["key"], "rank")
    counts_df = (
        matches_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 20_000 * 500
    assert max(partition_sizes) <= 1_000_000
