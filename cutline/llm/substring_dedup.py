"""Exact substring deduplication using sharded suffix arrays.

Identical byte windows must be co-located in one shard. A window's *anchor* is its minimizer: the
minimum hash of its shorter substrings. It depends only on content and is usually shared by adjacent
windows. Consecutive windows with the same anchor form a *fragment*, which is sharded by anchor.

An anchor that occurs once cannot belong to a duplicate, so its text is never shuffled. The shards
therefore hold highly repetitive text, whose suffixes are sorted by ``prefix_free``. Identical
fragments are aggregated into a count before sharding. If a skewed anchor still exceeds the shard
size, its fragments are split recursively with longer anchors. This terminates because an anchor
that spans the whole window has only one distinct window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8
from xxhash import xxh3_128_digest

from cutline.llm import corpus
from cutline.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    split_ranges,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    count_remaining_in_row,
    run_starts,
    reduce_windows,
    span_starts,
    iter_row_slices,
    window_hashes,
)
from cutline.llm.prefix_free import find_repeated_windows
from cutline.operators.skew import lookup_join
from cutline.sizing import get_task_count

DEFAULT_SHARD_BYTES = 1 << 20

# Byte-level operations are fastest when their arrays fit in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 17
_SLACK_DIVISOR = 16


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same document, so a duplicate
    row loses its entire text unless it is shorter than ``min_bytes``. Each output row has
    ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``[start, end)``, the ``kept`` bytes,
    and those bytes decoded as ``text``, with partial characters replaced by U+FFFD.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = corpus.select_texts(docs, corpus.doc(), lit(1).alias("copies"))
    with corpus.scratch_tables(docs.sparkSession) as materialize:
        spans = _DuplicateSpanFinder(
            min_bytes, shard_bytes, materialize
        ).repeated_spans(texts, min_bytes // 2)
        spans_by_doc = spans.groupBy("doc").agg(
            expr("collect_set(struct(start, end)) AS spans")
        )
        texts_with_spans = texts.join(corpus.keep_result(spans_by_doc), "doc", "left")
    schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    result = corpus.map_batches(texts_with_spans, _cut_out, schema)
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    width: int
    shard_bytes: int
    keep: corpus.Materializer

    def repeated_spans(self, texts: DataFrame, slack: int) -> DataFrame:
        """Find the duplicate spans in each ``doc``, given its ``text`` and number of ``copies``.

        Anchors are ``slack`` bytes shorter than a window.
        """
        occurrences = self.keep(self._shared_fragments(texts, slack))
        fragments = self.keep(
            occurrences.groupBy(col("fragment").alias("doc"), "anchor", "text").agg(
                F.sum("copies").alias("copies")
            )
        )
        anchor_sizes = fragments.groupBy("anchor").agg(
            expr("sum(length(text)) AS n_bytes")
        )
        skewed_anchors = self.keep(
            anchor_sizes.filter((col("n_bytes") > self.shard_bytes) & lit(slack > 0))
        )
        if skewed_anchors.isEmpty():
            spans = _search_shards(fragments, self.width)
        else:
            flagged_fragments = lookup_join(fragments, skewed_anchors, ["anchor"])
            skewed_fragments = self.keep(
                flagged_fragments.filter("n_bytes IS NOT NULL").select(
                    "doc", "copies", "text"
                )
            )
            spans = _search_shards(
                flagged_fragments.filter("n_bytes IS NULL"), self.width
            )
            spans = spans.union(
                self.repeated_spans(skewed_fragments, slack // _SLACK_DIVISOR)
            )
        fragment_spans = self.keep(spans.withColumnRenamed("doc", "fragment"))
        fragment_offsets = occurrences.select("doc", "offset", "fragment")
        return lookup_join(
            fragment_offsets, fragment_spans, ["fragment"], "inner"
        ).selectExpr("doc", "offset + start AS start", "offset + end AS end")

    def _shared_fragments(self, texts: DataFrame, slack: int) -> DataFrame:
        fragment_bounds = self.keep(_split_into_fragments(texts, self.width, slack))
        anchor_counts = fragment_bounds.groupBy("anchor").agg(
            F.sum("uses").alias("uses")
        )
        shared_anchors = self.keep(anchor_counts.filter("uses > 1").select("anchor"))
        grouped_candidates = lookup_join(
            fragment_bounds, shared_anchors, ["anchor"], "inner"
        ).groupBy("doc")
        candidates_by_doc = grouped_candidates.agg(
            expr("collect_set(struct(offset, length, anchor)) AS wanted")
        )
        return _fetch_fragments(texts.join(self.keep(candidates_by_doc), "doc"))


def _doc_field_ddl(texts: DataFrame) -> str:
    return f"doc {dict(texts.dtypes)['doc']}"


def _split_into_fragments(texts: DataFrame, width: int, slack: int) -> DataFrame:
    """Return each fragment's location, ``anchor`` and anchor count (``uses``) across all copies."""

    def emit_fragment_bounds(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in corpus.split_batches(batches, _CACHE_BLOCK_BYTES):
            data, offsets = get_string_buffers(batch["text"])
            # Process texts that exceed the block size in overlapping blocks.
            for block_start in range(0, len(data) - width + 1, _CACHE_BLOCK_BYTES):
                block = data[block_start : block_start + _CACHE_BLOCK_BYTES + width - 1]
                rows, starts, *rest, anchor_counts = _compute_fragment_bounds(
                    block, offsets - block_start, width, slack
                )
                location = batch["doc"].take(rows), block_start + starts - offsets[rows]
                yield *location, *rest, anchor_counts * batch["copies"].to_numpy()[rows]

    schema = (
        f"{_doc_field_ddl(texts)}, offset int, length int, anchor bigint, uses bigint"
    )
    return corpus.map_batches(texts, emit_fragment_bounds, schema)


def _compute_fragment_bounds(
    data: np.ndarray, offsets: np.ndarray, width: int, slack: int
) -> list[np.ndarray]:
    """Return the row, start, length, anchor and anchor occurrence count of each fragment."""
    hashes = window_hashes(data, width - slack).view(np.int64)
    anchors = reduce_windows(hashes, slack + 1, np.minimum)
    starts = np.union1d(
        np.flatnonzero(run_starts(anchors)), offsets.clip(0, len(anchors))
    )[:-1]
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[rows + 1] - width + 1
    )
    # The anchor never changes in periodic text, so split runs to bound their length.
    run_indices, starts, n_windows = split_ranges(
        starts, np.maximum(stops - starts, 0), width
    )
    anchors = anchors[starts]
    n_hashes = n_windows + slack
    is_anchor = hashes[concat_ranges(starts, n_hashes)] == anchors.repeat(n_hashes)
    anchor_counts = np.add.reduceat(
        is_anchor, lengths_to_offsets(n_hashes)[:-1], dtype=np.int64
    )
    return [rows[run_indices], starts, n_windows + width - 1, anchors, anchor_counts]


def _fetch_fragments(texts: DataFrame) -> DataFrame:
    def extract_fragments(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in corpus.split_batches(batches):
            rows = batch["wanted"].value_parent_indices()
            offsets, lengths, anchors = batch["wanted"].flatten().flatten()
            text_bytes = batch["text"].cast(pa.large_binary()).to_pylist()
            locations = zip(
                *(column.to_numpy().tolist() for column in (rows, offsets, lengths))
            )
            fragments = [
                text_bytes[row][start : start + length]
                for row, start, length in locations
            ]
            digests = list(map(xxh3_128_digest, fragments))
            yield batch["doc"].take(rows), batch["copies"].take(
                rows
            ), offsets, anchors, digests, fragments

    schema = "copies bigint, offset int, anchor bigint, fragment binary, text binary"
    return corpus.map_batches(
        texts, extract_fragments, f"{_doc_field_ddl(texts)}, {schema}"
    )


def _search_shards(fragments: DataFrame, width: int) -> DataFrame:
    def find_duplicate_spans(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for shard in _rebatch_by_anchor(batches):
            data, offsets = get_string_buffers(shard["text"])
            has_copies = (shard["copies"].to_numpy() > 1).repeat(np.diff(offsets))
            is_repeated = find_repeated_windows(data, offsets, width) | has_copies
            starts = np.flatnonzero(
                is_repeated & (count_remaining_in_row(offsets) >= width)
            )
            rows, merged_starts, merged_ends = _merge_spans(
                offsets, starts, starts + width
            )
            yield shard["doc"].take(rows), merged_starts - offsets[
                rows
            ], merged_ends - offsets[rows]

    partitioned_fragments = fragments.repartition(
        get_task_count(fragments.sparkSession), "anchor"
    )
    sorted_fragments = partitioned_fragments.sortWithinPartitions("anchor")
    return corpus.map_batches(
        sorted_fragments, find_duplicate_spans, "doc binary, start int, end int"
    )


def _rebatch_by_anchor(batches: corpus.Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_starts(rows["anchor"].to_numpy()))
        for group_slice in iter_row_slices(
            get_string_buffers(rows["text"])[1][group_starts], _CACHE_BLOCK_BYTES
        ):
            yield rows[group_starts[group_slice.start] : group_starts[group_slice.stop]]
        pending = [rows[group_starts[-1] :]]
    yield from pending


def _merge_spans(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge each row's overlapping or adjacent spans (sorted by start) into rows, starts, ends."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    group_starts = span_starts(starts + rows, ends + rows)
    return [
        rows[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    ]


def _cut_out(batches: corpus.Batches) -> Iterator[corpus.Columns]:
    for batch in corpus.split_batches(batches):
        data, offsets = get_string_buffers(batch["text"])
        row_starts = offsets[batch["spans"].value_parent_indices().to_numpy()]
        starts, ends = (
            row_starts + bound.to_numpy()
            for bound in batch["spans"].flatten().flatten()
        )
        order = np.argsort(starts)
        rows, starts, ends = _merge_spans(offsets, starts[order], ends[order])
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        bounds = [starts - offsets[rows], ends - offsets[rows]]
        removed_spans = to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets
        )

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
        kept_bytes = to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        yield batch["doc"].field("doc_id"), np.diff(offsets), removed_spans, kept_bytes
