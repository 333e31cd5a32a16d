"""Exact Jaccard similarity self-join of documents over their word n-grams (shingles).

1. Compute each n-gram's document frequency and sort each set by ascending frequency.
2. Apply prefix filtering: two similar sets must share an element within a short prefix of that
   order. Most documents have only unique n-grams in their prefix and are pruned here.
3. Deduplicate the remaining sets, assign each to one bucket per prefix element, and join the sets
   within each bucket using a ``PrefixTree``.

N-grams are identified by a 56-bit hash. For a pair of 1,000-word documents, the probability of a
hash collision is below one in ten billion.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode
from xxhash import xxh3_128_digest

from cutline.llm import corpus
from cutline.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indexes,
    concat_ranges,
    run_starts,
    window_hashes,
)
from cutline.llm.blocks import iter_blocks, build_word_blocks
from cutline.llm.linking import (
    DEFAULT_SLICE_WEIGHT,
    all_links_within_buckets,
    make_per_group_linker,
    link_within_buckets,
    with_component,
)
from cutline.llm.prefix_tree import all_links, spanning_links
from cutline.llm.words import Words, hash_words
from cutline.operators.skew import lookup_join
from cutline.sizing import get_task_count

_HASH_BITS = 56
_SHINGLES_PER_COUNTER = 1 << 20
_SHINGLES_PER_WEIGHT = 2048


def similar_groups(
    docs: DataFrame,
    n: int = 5,
    min_percent: int = 80,
    slice_weight: int = DEFAULT_SLICE_WEIGHT,
) -> DataFrame:
    """Group documents into connected components, linking pairs at least ``min_percent`` similar.

    Text is split on whitespace and ASCII letters are lowercased. A text of fewer than ``n`` words
    is a single shingle. A null text, or one without words, has no shingles and is never linked.

    Returns each row's ``doc`` and ``n_shingles``, plus its group's ``n_members`` and ``leader``
    (the ``doc`` with the smallest id, nulls last).
    """
    with corpus.scratch_tables(docs.sparkSession) as materialize:
        sets = _build_ordered_sets(docs, n, min_percent, materialize)
        candidates = sets.filter("node IS NOT NULL")
        linker = make_per_group_linker(partial(_link_sets, spanning_links, min_percent))
        members, payloads = _build_buckets(candidates, min_percent, materialize)
        components = link_within_buckets(
            members, payloads, linker, slice_weight, materialize
        )

        linked = materialize(
            with_component(candidates.select("doc", "n_shingles", "node"), components)
        )
        groups = linked.groupBy("component").agg(
            F.min(corpus.doc_sort_key())["doc"].alias("leader"),
            count("*").alias("n_members"),
        )
        grouped = lookup_join(linked, materialize(groups), ["component"]).drop(
            "component", "node"
        )
        singletons = sets.filter("node IS NULL").selectExpr(
            "doc", "n_shingles", "doc", "1L"
        )
        return corpus.keep_result(grouped.union(singletons))


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep only the leader of each group from ``similar_groups``, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    docs = corpus.deduplicate_documents(docs)
    duplicates = (
        similar_groups(docs, n, min_percent).filter("doc != leader").select("doc")
    )
    return corpus.exclude_documents(docs, corpus.keep_result(duplicates))


def similar_pairs(
    docs: DataFrame,
    n: int = 5,
    min_percent: int = 80,
    slice_weight: int = DEFAULT_SLICE_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs. The output can grow quadratically with near-duplicate cluster size.

    Documents with identical sets form an equivalence class, represented by its smallest id. Returns
    two DataFrames: the linked classes as ``class_id`` and ``other_id``, once in each direction, and
    each row's ``doc_id``, ``class_id`` and ``n_links`` (the number of other rows it is linked to).
    """
    with corpus.scratch_tables(docs.sparkSession) as materialize:
        sets = _build_ordered_sets(docs, n, min_percent, materialize)
        candidates = sets.filter("node IS NOT NULL")
        linker = make_per_group_linker(partial(_link_sets, all_links, min_percent))
        bucketed = _build_buckets(candidates, min_percent, materialize)
        links = all_links_within_buckets(*bucketed, linker, slice_weight, materialize)
        class_id = F.min(corpus.doc_sort_key())["doc"]["doc_id"].alias("class_id")
        classes = materialize(
            candidates.groupBy("node").agg(class_id, count("*").alias("size"))
        )
        symmetric_links = materialize(
            links.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
        )
        other_classes = classes.toDF("other", "other_id", "other_size")
        pairs = materialize(
            lookup_join(
                lookup_join(symmetric_links, other_classes, ["other"]),
                classes,
                ["node"],
            )
        )

        neighbor_counts = pairs.groupBy("node").agg(
            F.sum("other_size").alias("n_reached")
        )
        class_stats = materialize(classes.join(neighbor_counts, "node", "left"))
        members = lookup_join(
            candidates.select("doc.doc_id", "node"), class_stats, ["node"]
        ).selectExpr(
            "doc_id", "class_id", "size - 1 + zeroifnull(n_reached) AS n_links"
        )
        singletons = sets.filter("node IS NULL").selectExpr(
            "doc.doc_id", "doc.doc_id", "0L"
        )
        results = pairs.select("class_id", "other_id"), members.union(singletons)
        return tuple(map(corpus.keep_result, results))


def _build_buckets(
    candidates: DataFrame, min_percent: int, materialize: corpus.Materializer
) -> tuple[DataFrame, DataFrame]:
    """Build the bucket members and payloads that ``linking`` needs for the distinct sets.

    A pair only needs comparing at its first common element. A positional filter therefore excludes
    a set from a bucket if its suffix from that element is too short even for the smallest set there.
    """
    distinct_sets = materialize(candidates.drop("doc").dropDuplicates(["node"]))
    postings = distinct_sets.select("*", posexplode("prefix").alias("place", "bucket"))
    suffix_length = expr("length(shared) DIV 8 - place AS n_left")
    postings = materialize(
        postings.select("bucket", "node", "n_shingles", suffix_length)
    )
    min_sizes = materialize(
        postings.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    )
    members = materialize(
        lookup_join(postings, min_sizes, ["bucket"], "inner")
        .filter(f"100 * n_left >= {min_percent} * (n_shingles + smallest - n_left)")
        .selectExpr(
            "bucket", "node", f"1 + n_shingles DIV {_SHINGLES_PER_WEIGHT} AS weight"
        )
    )
    return members, distinct_sets.selectExpr(
        "node", "struct(shared, n_shingles) AS payload"
    )


def _link_sets(
    join: Callable, min_percent: int, sets: list[dict]
) -> Iterator[tuple[int, int]]:
    elements = [np.frombuffer(payload["shared"], np.int64) for payload in sets]
    return join(elements, [payload["n_shingles"] for payload in sets], min_percent)


def _extract_shingles(
    words: Words, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, each set's indexes into them, and set offsets."""
    n_words = np.diff(words.offsets)
    word_hashes = hash_words(words.vocabulary)[words.codes]
    # Zero-pad each text so that its first window is complete even if it has fewer than n words.
    padded = np.insert(word_hashes, words.offsets[1:].repeat(n - 1), 0)
    n_windows = np.maximum(n_words - n + 1, n_words > 0)
    starts = concat_ranges(
        words.offsets[:-1] + (n - 1) * np.arange(len(n_words)), n_windows
    )
    hashes = (window_hashes(padded, n)[starts] >> (64 - _HASH_BITS)).view(np.int64)
    shingles, codes = np.unique(hashes, return_inverse=True)
    packed = np.sort(
        offsets_to_row_indexes(lengths_to_offsets(n_windows)) << 32 | codes
    )
    packed = packed[run_starts(packed)]
    return (
        shingles,
        packed & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(packed >> 32, minlength=len(n_words))),
    )


def _frequency_levels(blocks: DataFrame, n: int) -> DataFrame:
    """Compute floor(log2(document frequency)) as one byte per distinct shingle in each block.

    One row per shingle would be several times the size of the corpus. Instead, each counter shard
    owns a hash range. A block sends it a single row with the low 32 bits of every hash in that
    range, and gets the levels back in the same order. Shingles that collide on those bits are counted
    together, and per-block counts are capped at 255. Neither can make a shared shingle look unique.
    """
    n_words = blocks.selectExpr("zeroifnull(sum(n_words))").first()[0]
    n_counters = max(
        n_words // _SHINGLES_PER_COUNTER, get_task_count(blocks.sparkSession)
    )

    def emit_partial_counts(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for block, words in iter_blocks(batches):
            shingles, codes, _ = _extract_shingles(words, n)
            counter_ids = shingles // ((1 << _HASH_BITS) // n_counters + 1)
            starts = np.flatnonzero(run_starts(counter_ids))
            tags, counts = shingles.astype(np.uint32), np.bincount(codes).clip(
                0, 255
            ).astype("u1")
            columns = (
                to_binary_array(values, np.append(starts, len(tags)))
                for values in (tags, counts)
            )
            yield pa.repeat(block["block"], len(starts)), counter_ids[starts], *columns

    def compute_levels(partial_counts: pa.Table) -> pa.Table:
        tags = get_string_buffers(partial_counts["tags"].combine_chunks())[0].view(
            np.uint32
        )
        counts, offsets = get_string_buffers(partial_counts["counts"].combine_chunks())
        _, codes = np.unique(tags, return_inverse=True)
        levels = np.log2(np.bincount(codes, counts)).astype(np.uint8)[codes]
        packed_levels = to_binary_array(levels, offsets).cast(pa.binary())
        return partial_counts.select(["block", "counter"]).append_column(
            "levels", packed_levels
        )

    sorted_levels_expr = (
        "sort_array(collect_list(struct(counter, levels))).levels AS levels"
    )
    return (
        corpus.map_batches(
            blocks,
            emit_partial_counts,
            "block bigint, counter bigint, tags binary, counts binary",
        )
        .groupBy("counter")
        .applyInArrow(compute_levels, "block bigint, counter bigint, levels binary")
        .groupBy("block")
        .agg(expr(sorted_levels_expr))
    )


def _build_ordered_sets(
    docs: DataFrame, n: int, min_percent: int, materialize: corpus.Materializer
) -> DataFrame:
    """Return each ``doc`` with its ``n_shingles`` and the columns used for prefix filtering.

    These are populated only if the prefix contains a shared shingle: ``node`` (the set's digest),
    ``shared`` (its shared shingles in global order) and ``prefix`` (those within the prefix).
    """
    if n < 1 or not 0 < min_percent <= 100:
        raise ValueError("n must be at least 1, and min_percent from 1 to 100")

    def order_sets(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for block, words in iter_blocks(batches):
            shingles, codes, offsets = _extract_shingles(words, n)
            levels = get_string_buffers(block["levels"].values or pa.array([]))[
                0
            ].astype(np.int64)
            keys = (levels << _HASH_BITS | shingles)[codes]
            sizes = np.diff(offsets)
            n_shared = np.diff(lengths_to_offsets(keys >> _HASH_BITS > 0)[offsets])
            min_overlap = np.maximum(-(-sizes * min_percent // 100), 1)
            n_in_prefix = np.maximum(n_shared - min_overlap + 1, 0)
            nodes = [None] * len(sizes)
            for row in np.flatnonzero(n_in_prefix):
                row_keys = keys[offsets[row] : offsets[row + 1]]
                row_keys.sort()
                nodes[row] = xxh3_128_digest(row_keys.tobytes())
            starts = offsets[1:] - n_shared
            n_emitted = n_shared * (n_in_prefix > 0)
            shared = to_binary_array(
                keys[concat_ranges(starts, n_emitted)], lengths_to_offsets(n_emitted)
            )
            prefix = to_list_array(
                keys[concat_ranges(starts, n_in_prefix)],
                lengths_to_offsets(n_in_prefix),
            )
            yield block["docs"].values, sizes, nodes, shared, prefix

    schema = f"doc {corpus.DOC_KEY_TYPE}, n_shingles long, node binary, shared binary, prefix array<long>"
    with corpus.scratch_tables(docs.sparkSession) as materialize_temp:
        blocks = build_word_blocks(docs, corpus.doc(), materialize_temp)
        levels = materialize_temp(_frequency_levels(blocks.drop("docs"), n))
        return materialize(
            corpus.map_batches(blocks.join(levels, "block", "left"), order_sets, schema)
        )
