"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds a word-level suffix array for one shard of its documents at a time, then binary
searches it for every suffix of every benchmark item. The corpus is never shuffled. The benchmark
is broadcast in blocks of bounded size, with one pass over the corpus per block.

Text is split into words on ASCII punctuation and whitespace, and only A-Z is lowercased.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from cutline.llm import corpus
from cutline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indexes,
    concat_ranges,
    count_remaining_in_row,
    span_starts,
    iter_row_slices,
)
from cutline.llm.suffixes import sort_suffixes
from cutline.llm.words import ASCII_PUNCTUATION_AND_SPACE, Words, split_words

DEFAULT_BLOCK_BYTES = 8 << 20

_SHARD_BYTES = 4 << 20
_OCCURRENCES_PER_BATCH = 1 << 20


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items. ``shortest`` is the minimum match length for each item."""

    ids: pa.Array
    words: Words
    shortest: np.ndarray


class _SuffixMatches(NamedTuple):
    """Each item ``suffix`` shares a prefix of exactly ``length`` words with ``order[low:high]``."""

    order: np.ndarray
    suffix: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


_MatchReporter = Callable[
    [pa.Array, Words, _BenchmarkBlock, _SuffixMatches], Iterable[corpus.Columns]
]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Find spans that match ``window`` consecutive words of an item, or all of a shorter item.

    ``benchmark`` has ``item_id`` and ``text`` columns; an item with no words matches nothing.
    Returns ``doc``, ``item_id``, the word span ``[start, end)``, and the ``longest_match`` within
    it. Spans in the same document may overlap.
    """

    def report_leaks(
        doc_keys: pa.Array,
        shard: Words,
        block: _BenchmarkBlock,
        matches: _SuffixMatches,
    ):
        item_idx = offsets_to_row_indexes(block.words.offsets)[matches.suffix]
        match_ranges = np.stack(
            [item_idx, matches.length, matches.low, matches.high - matches.low]
        )
        item_idx, length, low, count = np.unique(match_ranges, axis=1)
        for batch in iter_row_slices(lengths_to_offsets(count), _OCCURRENCES_PER_BATCH):
            starts = matches.order[concat_ranges(low[batch], count[batch])]
            repeated = [
                np.repeat(column[batch], count[batch]) for column in (item_idx, length)
            ]
            row, span_item_idx, *span = _merge_occurrences(
                shard.offsets, starts, *repeated
            )
            yield doc_keys.take(row), block.ids.take(span_item_idx), *span

    schema = "start bigint, end bigint, longest_match bigint"
    return _search_shards(docs, benchmark, window, block_bytes, report_leaks, schema)


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 4,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Find the longest corpus match for each item suffix that matches at least ``min_words``.

    Returns ``item_id``, ``item_start``, ``n_words``, and the ``doc_id`` and ``start`` of one
    occurrence of the match.
    """

    def report_longest(
        doc_keys: pa.Array,
        shard: Words,
        block: _BenchmarkBlock,
        matches: _SuffixMatches,
    ):
        suffixes, reversed_idx = np.unique(matches.suffix[::-1], return_index=True)
        best = -1 - reversed_idx
        item_idx = offsets_to_row_indexes(block.words.offsets)[suffixes]
        starts = matches.order[matches.low[best]]
        row = np.searchsorted(shard.offsets, starts, "right") - 1
        item_start = suffixes - block.words.offsets[item_idx]
        start = starts - shard.offsets[row]
        yield doc_keys.take(row), block.ids.take(item_idx), item_start, matches.length[
            best
        ], start

    schema = "item_start bigint, n_words bigint, start bigint"
    shard_matches = _search_shards(
        docs, benchmark, min_words, block_bytes, report_longest, schema
    )
    by_suffix = shard_matches.groupBy("item_id", "item_start")
    best = by_suffix.agg(expr("max(struct(n_words, doc.doc_id, start)) AS best"))
    return best.select("item_id", "item_start", "best.*")


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize the output of ``find_leaks`` for each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a leak), the sorted distinct
    ``item_ids`` as strings (a null id becomes an empty string), and the ``longest_match``.
    """

    def count_words(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in corpus.split_batches(batches):
            yield batch["doc"], np.diff(_tokenize(batch["text"]).offsets)

    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest("start", F.max("end").over(preceding_rows))
    hits = (
        leaks.withColumn("n_new", greatest(col("end") - uncovered_start, lit(0)))
        .groupBy("doc")
        .agg(
            F.sum("n_new").alias("n_hit"),
            expr("sort_array(collect_set(coalesce(string(item_id), ''))) AS item_ids"),
            F.max("longest_match").alias("longest_match"),
        )
    )
    texts = corpus.select_texts(docs, corpus.doc())
    word_counts = corpus.map_batches(
        texts, count_words, f"doc {corpus.DOC_KEY_TYPE}, n_words bigint"
    )
    return word_counts.join(hits, "doc", "left").selectExpr(
        "doc.doc_id",
        "n_words",
        "zeroifnull(n_hit) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "zeroifnull(longest_match) AS longest_match",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` would flag, preserving all columns."""
    for block_idx, broadcast_block in enumerate(
        _broadcast_blocks(benchmark, window, block_bytes)
    ):
        docs = (corpus.keep_result(docs) if block_idx else docs).filter(
            ~_has_leak(broadcast_block)
        )
    return docs


def _has_leak(broadcast_block: Broadcast) -> Column:
    def flag_contaminated(texts: pa.Array) -> np.ndarray:
        shard = _tokenize(texts)
        suffix_array, _, _, low, high = _match_suffixes(
            shard, broadcast_block.value.words, broadcast_block.value.shortest
        )
        n_opened, n_closed = (
            np.bincount(bounds, minlength=len(suffix_array) + 1)
            for bounds in (low, high)
        )
        starts = suffix_array[np.flatnonzero(np.cumsum(n_opened - n_closed))]
        return (
            np.bincount(
                offsets_to_row_indexes(shard.offsets)[starts], minlength=len(texts)
            )
            > 0
        )

    return corpus.map_text(flag_contaminated, "boolean", _SHARD_BYTES)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_PUNCTUATION_AND_SPACE, lower=True)


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int,
    block_bytes: int,
    reporter: _MatchReporter,
    schema: str,
) -> DataFrame:
    """Apply ``reporter`` to each shard's matches of at least ``min_words``, or of a whole item."""
    texts = corpus.select_texts(docs, corpus.doc())
    schema = f"doc {corpus.DOC_KEY_TYPE}, item_id {dict(benchmark.dtypes)['item_id']}, {schema}"

    def search_block(broadcast_block: Broadcast) -> DataFrame:
        def search_partition(batches: corpus.Batches) -> Iterator[corpus.Columns]:
            for batch in corpus.split_batches(batches, _SHARD_BYTES):
                shard = _tokenize(batch["text"])
                matches = _match_suffixes(
                    shard, broadcast_block.value.words, broadcast_block.value.shortest
                )
                yield from reporter(batch["doc"], shard, broadcast_block.value, matches)

        materialized = corpus.keep_result(
            corpus.map_batches(texts, search_partition, schema)
        )
        broadcast_block.destroy()
        return materialized

    blocks = _broadcast_blocks(benchmark, min_words, block_bytes)
    return reduce(DataFrame.union, map(search_block, blocks))


def _broadcast_blocks(
    benchmark: DataFrame, min_words: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast one ``_BenchmarkBlock`` at a time, each with up to about ``block_bytes`` of text."""
    if min_words < 1:
        raise ValueError("a match must have at least one word")
    items = benchmark.select("item_id", corpus.text())
    n_blocks = (
        items.selectExpr("zeroifnull(sum(octet_length(text) + 16))").first()[0]
        // block_bytes
        + 1
    )
    for block_idx in range(n_blocks):
        block = items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_idx}"
        ).distinct()
        ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
        words = _tokenize(texts)
        min_lengths = np.minimum(np.diff(words.offsets), min_words)
        yield corpus.broadcast(
            benchmark.sparkSession, _BenchmarkBlock(ids, words, min_lengths)
        )


def _match_suffixes(
    shard: Words, items: Words, min_lengths: np.ndarray
) -> _SuffixMatches:
    """Match each item suffix by narrowing its range in the shard's suffix array, word by word.

    Entries that leave the range at a given word matched up to the previous word. Matches are
    returned in ascending order of length.
    """
    item_remaining = count_remaining_in_row(items.offsets)
    shard_remaining = count_remaining_in_row(shard.offsets)
    suffix_array, _ = sort_suffixes(
        shard.codes, shard.offsets, int(item_remaining.max(initial=1))
    )
    code_map = pc.index_in(items.vocabulary, shard.vocabulary).fill_null(
        len(shard.vocabulary)
    )
    query_codes = code_map.to_numpy()[items.codes]
    min_lengths = min_lengths[offsets_to_row_indexes(items.offsets)]

    def find_lower_bound(
        word: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ):
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            start = suffix_array[mid]
            is_before = shard.codes.take(start + depth, mode="clip") < word[active]
            is_before |= shard_remaining[start] <= depth
            low[active[is_before]] = mid[is_before] + 1
            high[active[~is_before]] = mid[~is_before]
        return low

    suffix = np.arange(len(query_codes))
    low, high, depth = np.zeros_like(suffix), np.full_like(suffix, len(suffix_array)), 0
    matches = [np.empty((4, 0), np.int64)]
    while len(suffix):
        word, has_word = (
            query_codes.take(suffix + depth, mode="clip"),
            item_remaining[suffix] > depth,
        )
        next_low = find_lower_bound(word, depth, np.where(has_word, low, high), high)
        next_high = find_lower_bound(word + 1, depth, next_low, high)
        for range_start, range_end in ((low, next_low), (next_high, high)):
            candidates = np.stack(
                [suffix, np.full_like(suffix, depth), range_start, range_end]
            )
            matches.append(
                candidates[
                    :, (range_start < range_end) & (depth >= min_lengths[suffix])
                ]
            )
        is_active = next_low < next_high
        suffix, low, high = suffix[is_active], next_low[is_active], next_high[is_active]
        depth += 1
    return _SuffixMatches(suffix_array, *np.hstack(matches))


def _merge_occurrences(
    offsets: np.ndarray, starts: np.ndarray, item_idx: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent occurrences of the same item within a document.

    Returns the row, item index, start, end and longest match of each merged span.
    """
    row = np.searchsorted(offsets, starts, "right") - 1
    # Offset positions by item and add a gap after each document, so spans merge across neither.
    position = item_idx * (offsets[-1] + len(offsets)) + starts + row
    order = np.argsort(position)
    position, length = position[order], length[order]
    first_idx = span_starts(position, position + length)
    n_words = np.maximum.reduceat(position + length, first_idx) - position[first_idx]
    row = row[order[first_idx]]
    item_idx = item_idx[order[first_idx]]
    start = starts[order[first_idx]] - offsets[row]
    return row, item_idx, start, start + n_words, np.maximum.reduceat(length, first_idx)
