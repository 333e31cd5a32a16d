"""Find candidate lines that share a bucket with a line of similar length and fingerprint.

Each line has dozens of keys, most of which have no match. Keys are therefore shuffled in packets,
one per shard of buckets, and can be shuffled first without the much larger fingerprint.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cutline.llm import corpus, packets
from cutline.llm.arrays import mix_hashes, run_starts
from cutline.llm.line_blocks import (
    BAND_COLUMNS,
    BANDS_PER_COLUMN,
    map_first_occurrences,
)
from cutline.llm.packets import INDEX_MASK, INDEX_BITS, PACKET_SCHEMA, unpack_records

KEYS_PER_SHARD = 1 << 17

_LINES_PER_BATCH = 1 << 15
_BARE_KEYS_PER_SHARD = 1 << 19
_HOT_BUCKET_THRESHOLD = 32
_N_REPRESENTATIVES = 3
_MAX_SEARCH_DISTANCE = 8192

# Column indexes within a packet. The fingerprint starts at _PRINT.
_BUCKET, _LENGTH, _NODE, _PRINT = range(4)
# Sentinel length that marks every line in the bucket as a candidate.
_HOT_BUCKET_MARKER = 0

# Bare key (no fingerprint) layout: the key in the high 32 bits, a log-length byte, then the index.
_LENGTH_CLASS_MASK = 0xFF
_CLASSES_PER_DOUBLING = 16

# Compares two arrays of fingerprints row by row and returns a mask of the similar pairs.
SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_shared_bands(
    blocks: DataFrame, n_lines: int, column: str, min_percent: int
) -> DataFrame:
    """Return reply packets of the MinHash keys in ``column`` that lines of similar length may share.

    Only each block's first occurrences (``firsts``) are considered. A reply holds the bucket id in
    its high bits and the line index in its low bits. False positives are possible.
    """
    n_ranges = n_lines // _BARE_KEYS_PER_SHARD + 1
    first_band = BAND_COLUMNS.index(column) * BANDS_PER_COLUMN
    max_log_ratio = math.log2(100 / min_percent) if min_percent > 0 else math.inf
    max_class_gap = int(
        min(_CLASSES_PER_DOUBLING * max_log_ratio + 1, _LENGTH_CLASS_MASK)
    )

    def partition_bands(block: pa.RecordBatch, index: np.ndarray) -> corpus.Columns:
        block_id = block["block"][0].as_py()
        length_classes = _CLASSES_PER_DOUBLING * np.log2(
            unpack_records(block["lengths"])[index]
        )
        low_bits = (
            np.minimum(length_classes, _LENGTH_CLASS_MASK).astype(np.int64)
            << INDEX_BITS
            | index
        )
        bands = unpack_records(block[column], BANDS_PER_COLUMN, kind=np.int32).take(
            index, axis=0
        )
        band_packets = []
        for band, band_hashes in enumerate(bands.T):
            keys = np.sort(band_hashes.astype(np.int64) << 32 | low_bits)
            shards = packets.assign_shards(keys.view(np.uint64), n_ranges)
            prefixes = keys >> INDEX_BITS
            # Keep a few representatives of each hot key. The rest pass through a per-block shard.
            if len(
                overflow := np.flatnonzero(
                    _has_preceding_duplicates(_N_REPRESENTATIVES, prefixes)
                )
            ):
                shards = np.append(
                    np.delete(shards, overflow), np.full(len(overflow), ~block_id)
                )
                keys = np.append(np.delete(keys, overflow), keys[overflow])
            band_packets.append(
                packets.pack_records(shards * BANDS_PER_COLUMN + band, keys)
            )
        addresses = np.concatenate([addresses for addresses, _ in band_packets])
        payloads = pa.concat_arrays([payloads for _, payloads in band_packets])
        return addresses, payloads, np.full(len(addresses), block_id)

    def find_shared_keys(shard: pa.Table) -> corpus.Columns:
        keys = unpack_records(shard["packet"])
        address = shard["address"][0].as_py()
        indexes = np.arange(len(keys))
        should_search = address >= 0 and len(keys) <= INDEX_MASK
        if should_search:
            sorted_keys = np.sort(keys & ~INDEX_MASK | indexes)
            matches_previous = np.append(
                False, np.diff(sorted_keys >> INDEX_BITS) <= max_class_gap
            )
            indexes = (
                sorted_keys.compress(matches_previous | np.roll(matches_previous, -1))
                & INDEX_MASK
            )
        packet_ends = np.cumsum(
            pc.binary_length(shard["packet"]).to_numpy() // keys.itemsize
        )
        block_ids = shard["sender"].to_numpy()[
            np.searchsorted(packet_ends, indexes, "right")
        ]
        band = first_band + address % BANDS_PER_COLUMN
        replies = (
            keys[indexes] & ~(_LENGTH_CLASS_MASK << INDEX_BITS) | band << INDEX_BITS
        )
        if should_search:
            replies = _canonicalize_bucket_ids(keys[indexes], block_ids, replies)
        order = np.argsort(block_ids)
        return packets.pack_records(block_ids[order], replies[order])

    packets_df = map_first_occurrences(
        blocks, ["lengths", column], partition_bands, f"{PACKET_SCHEMA}, sender bigint"
    )
    return packets.map_shards(packets_df, find_shared_keys)


def find_candidate_lines(
    lines: DataFrame,
    n_lines: int,
    keys: Sequence[Column],
    fingerprint_columns: Sequence[str],
    are_similar: SimilarityPredicate,
    min_percent: int,
) -> DataFrame:
    """Return each ``bucket`` and ``node`` for which the bucket may contain a similar line.

    ``lines`` has a bigint ``node``, a ``length`` and the bigint ``fingerprint_columns``. Hot buckets
    are salted across all tasks. No task sees such a bucket in full, so all its lines are candidates.
    """
    n_keys = len(keys)
    n_shards = packets.shard_count(lines, n_lines * n_keys, KEYS_PER_SHARD)

    def partition_lines(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in corpus.coalesce_batches(batches, _LINES_PER_BATCH):
            columns = [column.to_numpy() for column in batch.columns]
            yield build_bucket_packets(columns[:n_keys], columns[n_keys:], n_shards)

    def screen(shard: pa.Table) -> corpus.Columns:
        rows = _screen_shard(shard, len(fingerprint_columns), are_similar, min_percent)
        return rows[:, _BUCKET], rows[:, _NODE]

    key_columns = [key.alias(f"key_{i}") for i, key in enumerate(keys)]
    packets_df = corpus.map_batches(
        lines.select(*key_columns, "length", "node", *fingerprint_columns),
        partition_lines,
        PACKET_SCHEMA,
    )
    return packets.map_shards(packets_df, screen, "bucket bigint, node bigint")


def screen_bucket_packets(
    packets_df: DataFrame,
    fingerprint_width: int,
    are_similar: SimilarityPredicate,
    min_percent: int,
) -> DataFrame:
    """Like ``find_candidate_lines``, but map ``build_bucket_packets`` output to (node, bucket) replies.

    Near-duplicates collide in many buckets. To merge these, each bucket that is fully contained in
    one shard takes its minimum node as its id.
    """

    def screen_packets(shard: pa.Table) -> corpus.Columns:
        buckets, lengths, nodes = _screen_shard(
            shard, fingerprint_width, are_similar, min_percent
        ).T[:_PRINT]
        starts = np.flatnonzero(run_starts(buckets))
        min_nodes = np.minimum.reduceat(nodes, starts)
        bucket_ids = np.where(
            lengths[starts] == _HOT_BUCKET_MARKER, buckets[starts], min_nodes
        )
        bucket_ids = bucket_ids.repeat(np.diff(starts, append=len(nodes)))
        return packets.pack_replies(np.column_stack([nodes, bucket_ids]))

    return packets.map_shards(packets_df, screen_packets)


def build_bucket_packets(
    keys: list[np.ndarray], payload: list[np.ndarray], n_shards: int
) -> corpus.Columns:
    """Partition each line's ``payload`` (length, node, fingerprint) into packets, once per key.

    A shard is a range of buckets. Hot buckets are salted, with one representative line left in the
    original shard.
    """
    buckets = np.concatenate(keys).view(np.uint64)
    lines = np.column_stack([keys[0], *payload])
    order = _argsort_hashes(buckets)
    buckets = buckets[order]
    line_indexes = order % len(lines)
    is_first = run_starts(buckets)
    offsets = np.append(np.flatnonzero(is_first), len(buckets))
    is_hot = (np.diff(offsets) > _HOT_BUCKET_THRESHOLD).repeat(np.diff(offsets))
    shard_keys = buckets.copy()
    salted = np.flatnonzero(is_hot & ~is_first)
    shard_keys[salted] = mix_hashes(
        shard_keys[salted]
        + mix_hashes(lines[line_indexes[salted], _NODE].view(np.uint64))
    )
    shards = packets.assign_shards(shard_keys, n_shards)
    order = np.argsort(shards, kind="stable")
    rows = lines.take(line_indexes[order], axis=0)
    shards = shards[order]
    rows[:, _BUCKET] = buckets[order].view(np.int64)
    rows[is_hot[order], _LENGTH] = _HOT_BUCKET_MARKER
    return packets.pack_records(shards, rows)


def _canonicalize_bucket_ids(
    keys: np.ndarray, block_ids: np.ndarray, replies: np.ndarray
) -> np.ndarray:
    """Assign one id to buckets with the same lines, so near-duplicates shuffle their sketches once.

    A bucket that may hold only the representatives of a hot key keeps its original id, because the
    remaining lines join it under that id.
    """
    is_first = run_starts(keys >> 32)
    bucket = np.cumsum(is_first) - 1
    nodes = block_ids << INDEX_BITS | keys & INDEX_MASK
    hash_sums = np.add.reduceat(
        mix_hashes(mix_hashes(nodes.view(np.uint64) + 1)), np.flatnonzero(is_first)
    )
    is_complete = np.ones(len(hash_sums), bool)
    is_complete[
        bucket[
            _has_preceding_duplicates(
                _N_REPRESENTATIVES - 1, keys >> INDEX_BITS, block_ids
            )
        ]
    ] = False
    return np.where(
        is_complete[bucket],
        hash_sums.view(np.int64)[bucket] & ~INDEX_MASK | keys & INDEX_MASK,
        replies,
    )


def _has_preceding_duplicates(count: int, *columns: np.ndarray) -> np.ndarray:
    """Flag rows preceded by at least ``count`` duplicates. Equal rows must be contiguous."""
    mask = np.zeros(len(columns[0]), bool)
    mask[count:] = np.logical_and.reduce(
        [column[count:] == column[:-count] for column in columns]
    )
    return mask


def _screen_shard(
    shard: pa.Table,
    fingerprint_width: int,
    are_similar: SimilarityPredicate,
    min_percent: int,
) -> np.ndarray:
    rows = _drop_singleton_buckets(
        unpack_records(shard["packet"], _PRINT + fingerprint_width)
    )
    return rows.compress(_has_similar_row(rows, are_similar, min_percent), axis=0)


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Speed up ``argsort`` by presorting the hashes with their indexes packed into the low bits."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def _drop_singleton_buckets(rows: np.ndarray) -> np.ndarray:
    """Drop single-row buckets unless marked hot, and sort the remaining rows by bucket and length."""
    buckets = rows[:, _BUCKET].copy().view(np.uint64)
    order = _argsort_hashes(buckets)
    matches_previous = ~run_starts(buckets[order])
    is_hot = (rows[:, _LENGTH] == _HOT_BUCKET_MARKER)[order]
    order = order.compress(matches_previous | np.roll(matches_previous, -1) | is_hot)
    sort_keys = np.cumsum(run_starts(buckets[order])) << 32 | rows[:, _LENGTH][order]
    return rows.take(order[np.argsort(sort_keys)], axis=0)


def _has_similar_row(
    rows: np.ndarray, are_similar: SimilarityPredicate, min_percent: int
) -> np.ndarray:
    """Flag rows that have a similar row in their bucket, or that exceed the search limit.

    The search expands in both directions and stops at the first match, so near-duplicates are cheap.
    """
    lengths = rows[:, _LENGTH]
    fingerprints = np.ascontiguousarray(rows[:, _PRINT:])
    bucket = np.cumsum(run_starts(rows[:, _BUCKET])) << 32
    sort_keys = bucket + lengths
    forward = np.arange(len(rows))
    starts = np.searchsorted(
        sort_keys, sort_keys - lengths * (100 - min_percent) // 100
    )
    stops = np.searchsorted(starts, forward, "right")
    backward = forward
    is_candidate = lengths[np.searchsorted(sort_keys, bucket)] == _HOT_BUCKET_MARKER
    for gap in range(1, _MAX_SEARCH_DISTANCE + 1):
        forward = forward[(forward + gap < stops[forward]) & ~is_candidate[forward]]
        backward = backward[
            (backward - gap >= starts[backward]) & ~is_candidate[backward]
        ]
        if not len(forward) + len(backward):
            break
        left = np.append(forward, backward[is_candidate[backward - gap]] - gap)
        matched = left[
            are_similar(
                fingerprints.take(left, axis=0), fingerprints.take(left + gap, axis=0)
            )
        ]
        is_candidate[matched] = is_candidate[matched + gap] = True
    is_candidate[forward] = is_candidate[backward] = True
    return is_candidate
