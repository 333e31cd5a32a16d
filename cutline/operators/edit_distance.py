"""Exact similarity joins for names within a Levenshtein distance of two.

Short names produce many candidate pairs: all six-character names ending in 理工大学 are within
two edits of each other. They are matched on *masked variants*, which avoids enumerating pairs. Two
names are within two edits if and only if they are equal after masking up to two positions
(characters or gaps between them) in each. Of the reference names sharing a variant, only the first
in sort order can be the best match.

A long name has too many variants, so it is split into eight *segments* instead. Two edits affect at
most two segments, so a similar name contains the other six unchanged, shifted by at most two
positions. Each choice of two segments to omit gives one join key (the pigeonhole filter of
Pass-Join, Li et al. 2011), and every key covers three quarters of the name.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from cutline.operators.selection import first_per_key
from cutline.operators.skew import shuffle_lookup_join, fan_out_join
from cutline.sizing import repartition_if_small
from cutline.storage import materialize

MAX_EDITS = 2

_MAX_SHORT_NAME_LENGTH = 16
_N_SEGMENTS = 8
_OMITTED_SEGMENTS = list(combinations(range(_N_SEGMENTS), MAX_EDITS))
_LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=MAX_EDITS)
    if sum(map(abs, deltas)) <= MAX_EDITS
]


def find_closest_names(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Return each query's closest reference name within two edits, with its ``edit_distance``.

    Each input is a single column of distinct names, and the two column names must differ. Ties are
    broken by the code-point order of the reference names.
    """
    (query_col,), (reference_col,) = queries.columns, reference.columns
    excess_length = length(query_col) - _MAX_SHORT_NAME_LENGTH
    is_short = length(reference_col) <= _MAX_SHORT_NAME_LENGTH
    short_matches = _find_first_masked_matches(
        queries.filter(excess_length <= MAX_EDITS), reference.filter(is_short)
    )
    long_matches = find_similar_names(
        queries.filter(excess_length > -MAX_EDITS), reference.filter(~is_short)
    )
    return first_per_key(
        short_matches.union(long_matches), [query_col], ["edit_distance", reference_col]
    )


def _find_first_masked_matches(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Match each masked variant of a query to the first reference name that shares it."""
    (query_col,), (reference_col,) = queries.columns, reference.columns
    index = (
        _hash_masked_variants(reference)
        .groupBy("_rest")
        .agg(F.min(reference_col).alias(reference_col))
    )
    candidates = shuffle_lookup_join(_hash_masked_variants(queries), index, ["_rest"])
    return _filter_by_edit_distance(candidates, query_col, reference_col)


def _filter_by_edit_distance(
    candidates: DataFrame, query_col: str, reference_col: str
) -> DataFrame:
    distance = levenshtein(query_col, reference_col, MAX_EDITS).alias("edit_distance")
    return candidates.select(query_col, reference_col, distance).filter(
        "edit_distance >= 0"
    )


def _hash_masked_variants(names: DataFrame) -> DataFrame:
    """Hash every variant of each name with up to two positions masked, as ``_rest``.

    Odd positions are characters and even positions are the gaps around them. Null masks nothing.
    """
    (name_col,) = names.columns
    text = col(name_col)
    first = col("_first")
    second = col("_second")
    last = 2 * length(text)
    no_mask = array(lit(None).cast("int"))

    def explode_positions(start: Column) -> Column:
        return explode_outer(concat(sequence(start, last), no_mask))

    def slice_between(left: Column, right: Column) -> Column:
        start = shiftright(left + 1, 1)
        return substr(text, start + 1, shiftright(coalesce(right, last), 1) - start)

    variant_hash = xxhash64(
        slice_between(lit(0), first),
        slice_between(first, second),
        slice_between(second, last),
    )
    return (
        repartition_if_small(names, name_col)
        .withColumn("_first", explode_positions(lit(0)))
        .withColumn("_second", explode_positions(first + first % 2))
        .select(name_col, variant_hash.alias("_rest"))
    )


def find_similar_names(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Return all query and reference name pairs within two edits, with their ``edit_distance``."""
    (query_col,), (reference_col,) = queries.columns, reference.columns
    queries = repartition_if_small(queries, query_col)
    index = materialize(_build_segment_keys(reference, [(0, 0)]))
    candidates = fan_out_join(
        _build_segment_keys(queries, _LENGTH_DELTAS), index, ["_segments"], query_col
    )
    return _filter_by_edit_distance(candidates, query_col, reference_col).distinct()


def _build_segment_keys(
    names: DataFrame, length_deltas: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Build a join key per name, pair of omitted segments and change in those segments' lengths."""
    (name_col,) = names.columns
    text = col(name_col)
    first = col("_left_out")[0]
    second = col("_left_out")[1]
    first_delta = col("_growth")[0]
    second_delta = col("_growth")[1]
    reference_length = length(text) - first_delta - second_delta
    first_start, first_end, second_start, second_end = (
        floor(segment * reference_length / _N_SEGMENTS).cast("int")
        for segment in (first, first + 1, second, second + 1)
    )
    join_key = xxhash64(
        reference_length,
        "_left_out",
        substr(text, lit(1), first_start),
        substr(text, first_end + first_delta + 1, second_start - first_end),
        substr(text, second_end + first_delta + second_delta + 1),
    )
    return (
        names.withColumn(
            "_left_out", explode(lit([list(pair) for pair in _OMITTED_SEGMENTS]))
        )
        .withColumn("_growth", explode(lit([list(deltas) for deltas in length_deltas])))
        .filter(first_end + first_delta >= first_start)
        .filter(second_end + second_delta >= second_start)
        .select(name_col, join_key.alias("_segments"))
    )
