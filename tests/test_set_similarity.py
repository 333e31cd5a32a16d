"""Test set similarity results and shuffle cost on sets of very different sizes."""

import random

import pyarrow as pa

from cutline.operators.set_similarity import find_similar_sets
from tests.comparison import assert_same_rows
from tests.traffic import traffic


def test_false_positive_pairs_are_pruned_without_shuffling_members(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(7)
    sets = [[*range(10), *rng.sample(range(10, 10**6), 15)] for _ in range(400)]
    sets += [range(-3000, 0), range(-3000, -100)]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    members_df = spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["set_id", "member"])
    )
    with traffic(spark) as metrics:
        assert_same_rows(
            find_similar_sets(members_df, 0.6, 10), [(400, 401, 2900, 2900 / 3000)]
        )
    assert metrics["rows"] < 12 * len(rows)
