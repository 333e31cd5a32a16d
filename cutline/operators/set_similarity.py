"""Jaccard similarity self-join using MinHash LSH banding (Broder 1997).

Identical sets are first deduplicated to one representative, so duplicates do not skew the LSH
buckets. Candidate pairs are verified exactly with joins, and no set is collected into a single row.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cutline.operators.skew import lookup_join, fan_out_join
from cutline.sizing import get_expensive_task_count
from cutline.storage import materialize

# Similarity that unrelated sets may reach by chance. Hashes per band increase with the number of
# sets, so each set has only a few such collisions and candidate pairs do not grow quadratically.
_BASELINE_SIMILARITY = 0.2
_MIN_HASHES_PER_BAND = 5
_MISS_RATE_AT_THRESHOLD = 0.005

_MEMBERS_PER_PART = 1000
_BUCKETS_PER_TASK = 250_000
# The 64-bit words of a set's parity bitmap. Each member flips one bit.
_PARITY_COLUMNS = ["low_parity", "high_parity"]


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find pairs of sets with at least ``min_size`` members and similarity >= ``threshold``.

    ``members`` has the non-null columns ``set_id`` and ``member``. The result has ``set_a`` <
    ``set_b`` with their exact ``n_shared`` and ``similarity``. Identical sets are always found. The
    false negative rate is 0.5% at the threshold, and far lower for more similar pairs.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    members = materialize(members.select("set_id", "member").distinct())
    sets = materialize(_with_representatives(members, min_size))
    representatives = sets.filter("set_id = representative").drop("representative")
    representative_members = lookup_join(members, representatives, ["set_id"], "inner")

    candidates = materialize(
        _find_candidate_pairs(representative_members, representatives, threshold)
    )
    similar_pairs = _compute_jaccard_similarity(candidates, members).filter(
        col("similarity") >= threshold
    )
    identical_pairs = sets.filter("set_id != representative").selectExpr(
        "representative AS a",
        "representative AS b",
        "size AS n_shared",
        "1D AS similarity",
    )
    representative_pairs = materialize(
        similar_pairs.unionByName(identical_pairs.distinct())
    )

    def get_set_mapping(side: str) -> DataFrame:
        return sets.selectExpr(f"representative AS {side}", f"set_id AS set_{side}")

    pairs = fan_out_join(
        representative_pairs.join(get_set_mapping("a"), "a"),
        get_set_mapping("b"),
        ["b"],
        "set_a",
    )
    return pairs.filter("a != b OR set_a < set_b").select(
        least("set_a", "set_b").alias("set_a"),
        greatest("set_a", "set_b").alias("set_b"),
        "n_shared",
        "similarity",
    )


def _with_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's ``size``, parities and representative (minimum id of identical sets)."""
    fingerprint_hashes = [bit_xor(xxhash64(lit(seed), "member")) for seed in (-1, -2)]
    bit = f"int(pmod(xxhash64(member), {64 * len(_PARITY_COLUMNS)}))"
    parities = [
        expr(
            f"bit_xor(if({bit} DIV 64 = {i}, shiftleft(1L, {bit} % 64), 0L)) AS {parity_col}"
        )
        for i, parity_col in enumerate(_PARITY_COLUMNS)
    ]
    sets = (
        members.groupBy("set_id")
        .agg(
            count("*").alias("size"),
            array(*fingerprint_hashes).alias("fingerprint"),
            *parities,
        )
        .filter(col("size") >= min_size)
    )
    dedup_keys = ["size", "fingerprint"]
    representatives = sets.groupBy(*dedup_keys).agg(
        F.min("set_id").alias("representative")
    )
    return lookup_join(sets, representatives, dedup_keys).drop("fingerprint")


def _find_candidate_pairs(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Find pairs that share an LSH bucket and pass the size and parity filters."""
    buckets = materialize(_find_shared_buckets(members, sets.count(), threshold))
    filter_cols = ["size", *_PARITY_COLUMNS]
    bucketed_sets = buckets.join(sets, "set_id")
    left, right = (
        bucketed_sets.selectExpr(
            "bucket", f"set_id {side}", *[f"{c} {c}_{side}" for c in filter_cols]
        )
        for side in "ab"
    )
    # The Hamming distance between parity bitmaps is a lower bound on the symmetric difference size.
    min_difference = sum(bit_count(expr(f"{c}_a ^ {c}_b")) for c in _PARITY_COLUMNS)
    total_size = col("size_a") + col("size_b")
    return (
        fan_out_join(left, right, ["bucket"], "a")
        .filter("a < b")
        .filter(least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold)
        .filter(
            (total_size - min_difference) / (total_size + min_difference) >= threshold
        )
        .select("a", "size_a", "b", "size_b")
        .distinct()
    )


def _find_shared_buckets(
    members: DataFrame, n_sets: int, threshold: float
) -> DataFrame:
    """Return ``(bucket, set_id)`` rows for the LSH buckets that contain more than one set."""
    n_hashes = max(
        _MIN_HASHES_PER_BAND, int(math.log(n_sets + 1, 1 / _BASELINE_SIMILARITY))
    )
    n_bands = math.ceil(math.log(_MISS_RATE_AT_THRESHOLD, 1 - threshold**n_hashes))
    min_hashes = [
        F.min(xxhash64("band", lit(seed), "hash")) for seed in range(n_hashes)
    ]
    hashed = materialize(
        members.select("set_id", "size", xxhash64("member").alias("hash"))
    )
    n_tasks = max(
        get_expensive_task_count(hashed), n_sets * n_bands // _BUCKETS_PER_TASK
    )

    def compute_buckets(df: DataFrame, *salt_cols: Column) -> DataFrame:
        return (
            df.repartition(n_tasks, "set_id", *salt_cols)
            .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
            .groupBy("set_id", "band")
            .agg(xxhash64("band", *min_hashes).alias("bucket"))
        )

    # Salt only large sets. Others are hashed in one task to avoid shuffling their MinHash values.
    n_parts = ceil(col("size") / _MEMBERS_PER_PART)
    large_set_buckets = compute_buckets(
        hashed.filter(n_parts > 1), pmod("hash", n_parts)
    )
    buckets = (
        compute_buckets(hashed.filter(n_parts == 1))
        .union(large_set_buckets)
        .repartition(n_tasks, "bucket")
    )
    counted = buckets.withColumn(
        "n_sets", count("*").over(Window.partitionBy("bucket"))
    )
    return counted.filter("n_sets > 1").select("bucket", "set_id")


def _compute_jaccard_similarity(candidates: DataFrame, members: DataFrame) -> DataFrame:
    intersection_sizes = (
        fan_out_join(candidates, members.withColumnRenamed("set_id", "a"), ["a"], "b")
        .join(members.withColumnRenamed("set_id", "b"), ["b", "member"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("n_shared"))
    )
    return intersection_sizes.selectExpr(
        "a", "b", "n_shared", "n_shared / (size_a + size_b - n_shared) AS similarity"
    )
