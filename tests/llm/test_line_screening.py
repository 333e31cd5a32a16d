"""Tests for candidate line selection. All texts are synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from cutline.llm.minhash import compute_signatures
from cutline.llm.screening import find_candidate_lines
from tests.comparison import assert_same_rows
from tests.llm.texts import edited, generate_text


def test_long_lines_share_band_keys_with_near_duplicates_but_rarely_with_unrelated_lines():
    lines = [
        generate_text(seed, 5000, "ba de fi go ku la me ni".split())
        for seed in range(40)
    ]
    keys, _ = compute_signatures(pa.array(lines))
    assert np.triu((keys[:, None] == keys).any(axis=2), 1).sum() < 5

    reworded = [edited(line, seed, 500) for seed, line in enumerate(lines)]
    misspelt = [
        "".join(c if i % 20 else "q" for i, c in enumerate(line)) for line in lines
    ]
    shortened = [line[len(line) // 6 :] for line in lines]
    for variants in (reworded, misspelt, shortened):
        assert (compute_signatures(pa.array(variants))[0] == keys).any(
            axis=1
        ).mean() >= 0.9


def test_candidates_require_large_bucket_or_matching_fingerprint_and_similar_length(
    spark,
):
    buckets, lengths, fingerprints = np.random.default_rng(1).integers(
        1, [[60], [40], [4]], (3, 600)
    )
    buckets[:100] = 0
    columns = {
        "key": buckets,
        "length": lengths,
        "print": fingerprints,
        "node": np.arange(600),
    }
    lines = spark.createDataFrame(pa.table(columns)).coalesce(1)
    is_match = (buckets[:, None] == buckets) & (fingerprints[:, None] == fingerprints)
    is_match &= (
        abs(lengths[:, None] - lengths) <= np.maximum(lengths[:, None], lengths) // 5
    )
    expected_nodes = np.flatnonzero((is_match.sum(axis=1) > 1) | (buckets == 0))
    keys = [col("key")]
    candidates = find_candidate_lines(
        lines, 600, keys, ["print"], lambda a, b: (a == b)[:, 0], 80
    )
    assert_same_rows(
        candidates, zip(buckets[expected_nodes].tolist(), expected_nodes.tolist())
    )
