"""Remove near-duplicate lines across the corpus.

Two normalised lines are linked if their edit similarity is high. Three searches find candidates:

- SimHash: fingerprints within a small Hamming distance match on some whole blocks of bits (Manku,
  Jain and Das Sarma, 2007), so lines are bucketed by every such combination of blocks.
- MinHash LSH: lines share a band key over character n-grams, and sketches filter out chance
  matches. This finds most lines with changed or misspelt words, which alter a SimHash too much.
- Deletion neighborhoods: short lines match after deleting a few characters. Short lines have too
  few n-grams to compare reliably, and this search finds every similar pair of them.

In numeric lines the numbers are the content, so the last two searches require equal numbers.
Only hashes are bucketed; a line's text is fetched only once it has a candidate match.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_min,
    col,
    collect_list,
    explode,
    flatten,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from cutline.llm import corpus, packets
from cutline.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    iter_row_slices,
)
from cutline.llm.edits import (
    character_counts,
    edit_distance_lower_bound,
    are_similar_batch,
)
from cutline.llm.line_blocks import (
    BAND_COLUMNS,
    MAX_SHORT_LINE_LENGTH,
    sort_keys_to_docs,
    find_first_occurrences,
    get_first_occurrence_indexes,
    build_line_blocks,
    map_first_occurrences,
    get_node_ids,
    get_line_sort_keys,
    compute_line_fingerprints,
    with_first_occurrences,
)
from cutline.llm.linking import (
    DEFAULT_SLICE_WEIGHT,
    link_within_buckets,
    make_batched_linker,
    with_component,
)
from cutline.llm.minhash import N_BANDS, sketch_distances
from cutline.llm.packets import INDEX_MASK, INDEX_BITS, unpack_records
from cutline.llm.screening import (
    KEYS_PER_SHARD,
    build_bucket_packets,
    screen_bucket_packets,
    find_shared_bands,
    find_candidate_lines,
)
from cutline.llm.simhash import hamming_distance, normalise_lines

_LINES_PER_BUCKET = 64
_KEYS_PER_SHUFFLE = 8
_PAIRS_PER_BATCH = 1 << 13
_MAX_CANDIDATES_PER_ROUND = 16
# This distance implies a Jaccard similarity of about 0.3, where few lines share a band key anyway.
_MAX_SKETCH_DISTANCE = 65
_SKETCH_WORDS = 4
# Hashes are high-cardinality and unordered, so Parquet dictionaries and statistics do not help.
_HASH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def dedup_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from ``docs``, preserving all columns.

    A document is dropped if all its lines with words are removed. Null and empty texts are unchanged.
    Rows with the same id and text are deduplicated.
    """
    deduplicated = _remove_repeated_lines(docs, options).filter(
        "n_removed = 0 OR n_removed < n_worded"
    )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("r")
    ).select("r.*")


def line_report(docs: DataFrame, **options: int) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and remaining ``text`` per distinct document."""
    return _remove_repeated_lines(docs, options).select(
        "doc.doc_id", "n_lines", "n_removed", "text"
    )


def _remove_repeated_lines(docs: DataFrame, options: dict[str, int]) -> DataFrame:
    docs = corpus.deduplicate_documents(docs)
    annotated = corpus.to_keyed_rows(docs).join(
        find_repeated_lines(docs, **options), "doc", "left"
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), repeated), at -> lines[at])"
    return annotated.withColumn("lines", split("row.text", "\n")).selectExpr(
        "*",
        "bigint(zeroifnull(array_size(lines))) AS n_lines",
        "bigint(zeroifnull(array_size(repeated))) AS n_removed",
        f"if(repeated IS NULL, row.text, array_join({retained_lines_expr}, chr(10))) AS text",
    )


def find_repeated_lines(
    docs: DataFrame,
    max_hamming: int = 3,
    min_percent: int = 80,
    slice_weight: int = DEFAULT_SLICE_WEIGHT,
) -> DataFrame:
    """Find all but the first line of each cluster, by ``doc_id`` (nulls last) and line number.

    Lines without letters or digits are ignored. Returns each ``doc`` that has duplicates, their
    zero-based line numbers as ``repeated``, and its count of lines with a word as ``n_worded``.
    Lines within ``max_hamming`` SimHash bits are always compared; others can be linked as well.
    """
    if not 0 <= max_hamming < 16:
        raise ValueError("max_hamming must be from 0 to 15")
    texts = corpus.select_texts(docs, corpus.doc())
    with corpus.scratch_tables(
        docs.sparkSession, **_HASH_PARQUET_OPTIONS
    ) as materialize:
        blocks = materialize(build_line_blocks(texts))
        n_lines = blocks.agg(F.sum("n_lines")).first()[0] or 0
        first_occurrences = materialize(find_first_occurrences(blocks, n_lines))
        n_distinct = first_occurrences.agg(F.sum("n_firsts")).first()[0] or 0
        blocks = with_first_occurrences(blocks, first_occurrences, n_lines)
        candidates = materialize(
            _find_bucket_members(
                blocks, n_distinct, max_hamming, min_percent, materialize
            )
        )
        with_home_bucket = candidates.withColumn("home", array_min("buckets"))
        members = with_home_bucket.selectExpr(
            "explode(buckets) AS bucket", "node", "1 AS weight", "home"
        )
        candidate_lines = materialize(_fetch_lines(candidates, texts))
        payloads = candidate_lines.select(
            "node", struct("line", "traits").alias("payload")
        )
        cluster_fn = partial(
            _cluster_similar_lines, max_hamming=max_hamming, min_percent=min_percent
        )
        linker = make_batched_linker(cluster_fn)
        components = link_within_buckets(
            members, payloads, linker, slice_weight, materialize
        )

        groups = with_component(candidates.drop("buckets"), components).groupBy(
            "component"
        )
        representatives = groups.agg(
            F.min(corpus.doc_sort_key("number", "node"))["node"].alias("node")
        )
        near_duplicates = candidates.select("node").join(
            representatives, "node", "left_anti"
        )
        return corpus.keep_result(
            _identify_duplicate_lines(blocks, packets.rows_to_replies(near_duplicates))
        )


def block_masks(n_lines: int, max_hamming: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_hamming`` match on at least one.

    Larger inputs use more blocks, and therefore wider keys, to keep the buckets small.
    """
    key_bits = min(math.log2(n_lines / _LINES_PER_BUCKET + 1), 40)
    n_blocks = max(max_hamming + 1, math.ceil(64 * max_hamming / (64 - key_bits)))
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - max_hamming))
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _find_bucket_members(
    blocks: DataFrame,
    n_lines: int,
    max_hamming: int,
    min_percent: int,
    materialize: corpus.Materializer,
) -> DataFrame:
    """Return ``doc``, ``number``, ``node`` and ``buckets`` for each line with a candidate match.

    Keys are shuffled a few at a time to limit disk usage.
    """

    def resolve_members(block: pa.Table, records: np.ndarray) -> corpus.Columns:
        nodes, buckets = records.reshape(-1, 2).T
        bucket_ids, codes = np.unique(buckets, return_inverse=True)
        memberships = np.sort((nodes & INDEX_MASK) << 32 | codes)
        indexes, codes = np.divmod(memberships[run_starts(memberships)], 1 << 32)
        starts = np.flatnonzero(run_starts(indexes))
        sort_keys = get_line_sort_keys(block)[indexes[starts]]
        bucket_lists = to_list_array(bucket_ids[codes], np.append(starts, len(codes)))
        return (
            sort_keys_to_docs(sort_keys),
            sort_keys[:, -1],
            get_node_ids(block, indexes[starts]),
            bucket_lists,
        )

    searches = [
        *_find_simhash_candidates(blocks, n_lines, max_hamming, min_percent),
        *_find_minhash_candidates(blocks, n_lines, min_percent, materialize),
        _find_deletion_candidates(blocks, min_percent, materialize),
    ]
    candidates = reduce(DataFrame.union, map(materialize, searches))
    schema = (
        f"doc {corpus.DOC_KEY_TYPE}, number int, node bigint, buckets array<bigint>"
    )
    return packets.map_blocks_with_packets(
        blocks.select("block", "places"), candidates, resolve_members, schema
    )


def _count_packet_values(replies: DataFrame) -> int:
    return replies.selectExpr("zeroifnull(sum(length(packet))) DIV 8").first()[0]


def _find_simhash_candidates(
    blocks: DataFrame, n_lines: int, max_hamming: int, min_percent: int
) -> Iterator[DataFrame]:
    def are_simhashes_close(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return hamming_distance(first, second).ravel() <= max_hamming

    def search(masks: list[int]) -> DataFrame:
        n_shards = packets.shard_count(blocks, n_lines * len(masks), KEYS_PER_SHARD)

        def shard_simhashes(
            block: pa.RecordBatch, indexes: np.ndarray
        ) -> corpus.Columns:
            simhashes = unpack_records(block["simhashes"])[indexes]
            unsigned_masks = np.array(masks, np.int64).view(np.uint64)
            keys = [
                mix_hashes(mix_hashes(simhashes.view(np.uint64) & mask) + mask)
                for mask in unsigned_masks
            ]
            payload = [
                unpack_records(block["lengths"])[indexes],
                get_node_ids(block, indexes),
                simhashes,
            ]
            return build_bucket_packets(
                [key.view(np.int64) for key in keys], payload, n_shards
            )

        bucket_packets = map_first_occurrences(
            blocks, ["lengths", "simhashes"], shard_simhashes
        )
        return screen_bucket_packets(
            bucket_packets, 1, are_simhashes_close, min_percent
        )

    all_masks = block_masks(n_lines, max_hamming)
    for start in range(0, len(all_masks), _KEYS_PER_SHUFFLE):
        yield search(all_masks[start : start + _KEYS_PER_SHUFFLE])


def _find_minhash_candidates(
    blocks: DataFrame, n_lines: int, min_percent: int, materialize: corpus.Materializer
) -> Iterator[DataFrame]:
    """Find MinHash candidates, shuffling band keys first and sketches only for shared keys."""
    band_matches = [
        materialize(find_shared_bands(blocks, n_lines, column, min_percent))
        for column in BAND_COLUMNS
    ]
    shared_keys = reduce(DataFrame.union, band_matches)
    n_keys = _count_packet_values(shared_keys)
    n_passes = n_keys // (_KEYS_PER_SHUFFLE * n_lines + 1) + 1
    n_shards = packets.shard_count(blocks, n_keys // n_passes, KEYS_PER_SHARD)

    def search(pass_index: int) -> DataFrame:
        def shard_sketches(block: pa.Table, keys: np.ndarray) -> corpus.Columns:
            keys = keys[(keys >> INDEX_BITS) % n_passes == pass_index]
            indexes = keys & INDEX_MASK
            buckets = mix_hashes(keys.view(np.uint64) >> INDEX_BITS).view(np.int64)
            sketches = unpack_records(block["sketches"], _SKETCH_WORDS).take(
                indexes, axis=0
            )
            payload = [
                unpack_records(block["lengths"])[indexes],
                get_node_ids(block, indexes),
                sketches,
            ]
            return build_bucket_packets([buckets], payload, n_shards)

        sketch_blocks = blocks.select("block", "lengths", "sketches")
        bucket_packets = packets.map_blocks_with_packets(
            sketch_blocks, shared_keys, shard_sketches
        )
        return screen_bucket_packets(
            bucket_packets, _SKETCH_WORDS, _are_sketches_close, min_percent
        )

    return map(search, range(n_passes))


def _find_deletion_candidates(
    blocks: DataFrame, min_percent: int, materialize: corpus.Materializer
) -> DataFrame:
    """Find short-line candidates by bucketing on every deletion variant within the edit budget."""

    def hash_deletion_variants(line: str) -> list[int]:
        min_length = len(line) - len(line) * (100 - min_percent) // 100
        variants = (
            chars
            for n in range(min_length, len(line) + 1)
            for chars in combinations(line, n)
        )
        return list(
            {xxh3_64_intdigest("".join(chars).encode()) >> 1 for chars in variants}
        )

    def build_deletion_keys(
        block: pa.RecordBatch, first_indexes: np.ndarray
    ) -> corpus.Columns:
        short_lines = block["short_lines"][0].values
        is_first = np.isin(short_lines.field("index").to_numpy(), first_indexes)
        indexes, numeric_hashes, lines = short_lines.filter(is_first).flatten()
        keys = pa.array(
            map(hash_deletion_variants, lines.to_pylist()), pa.list_(pa.int64())
        )
        return (
            keys,
            pc.utf8_length(lines),
            get_node_ids(block, indexes.to_numpy()),
            numeric_hashes,
        )

    def are_numeric_hashes_equal(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first == second).ravel()

    schema = "keys array<bigint>, length bigint, node bigint, figures bigint"
    short_lines = materialize(
        map_first_occurrences(blocks, ["short_lines"], build_deletion_keys, schema)
    )
    n_keys = short_lines.agg(F.sum(size("keys"))).first()[0] or 0
    keyed = short_lines.withColumn("key", explode("keys"))
    bucket = xxhash64("key", "figures")
    candidates = find_candidate_lines(
        keyed, n_keys, [bucket], ["figures"], are_numeric_hashes_equal, min_percent
    )
    return packets.rows_to_replies(candidates.select("node", "bucket"))


def _are_sketches_close(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return sketch_distances(first, second) <= _MAX_SKETCH_DISTANCE


def _fetch_lines(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_lines(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in corpus.split_batches(batches):
            doc_lines = pc.split_pattern(batch["text"], "\n")
            row_indexes = batch["wanted"].value_parent_indices().to_numpy()
            line_numbers, nodes = batch["wanted"].flatten().flatten()
            lines = normalise_lines(
                doc_lines.values.take(
                    pc.add(doc_lines.offsets.take(row_indexes), line_numbers)
                )
            )
            *hashes, bands = compute_line_fingerprints(lines)
            fingerprints = np.column_stack([*hashes, bands.view(np.int64)])
            packed = to_binary_array(
                fingerprints, np.arange(len(fingerprints) + 1) * fingerprints.shape[1]
            )
            yield nodes, lines.forms, packed

    candidates_by_doc = candidates.groupBy("doc").agg(
        collect_list(struct("number", "node")).alias("wanted")
    )
    schema = "node bigint, line string, traits binary"
    candidate_docs = corpus.bloom_prefilter(texts, candidates).join(
        candidates_by_doc, "doc"
    )
    return corpus.map_batches(candidate_docs, extract_lines, schema)


def _cluster_similar_lines(
    lines: pa.StructArray, offsets: np.ndarray, max_hamming: int, min_percent: int
) -> np.ndarray:
    """Label each line with the lowest index in its connected component within its group.

    Each line is compared with its nearest candidate, then with growing batches of those it is not
    yet connected to. A cluster of near-duplicates therefore costs about one comparison per line.
    """
    texts = np.array(lines.field("line").to_pylist(), object)
    labels = np.arange(len(lines))
    pairs = _generate_candidate_pairs(lines, offsets, max_hamming, min_percent)
    top_k = 1
    while pairs.size:
        starts = np.flatnonzero(run_starts(pairs[0]))
        in_round = concat_ranges(0, np.diff(starts, append=pairs.shape[1])) < top_k
        round_pairs = pairs[:, in_round]
        pairs = pairs[:, ~in_round]
        if top_k > 1:
            round_pairs = _filter_by_character_counts(texts, round_pairs, min_percent)
        is_similar = are_similar_batch(
            *texts[round_pairs].tolist(), min_percent, are_likely=top_k == 1
        )
        labels = _merge_components(labels, round_pairs[:, is_similar])
        pairs = pairs[:, labels[pairs[0]] != labels[pairs[1]]]
        top_k = min(4 * top_k, _MAX_CANDIDATES_PER_ROUND)
    return labels


def _generate_candidate_pairs(
    lines: pa.StructArray, offsets: np.ndarray, max_hamming: int, min_percent: int
) -> np.ndarray:
    """Return a 2 x N array pairing each line with earlier candidates in its group, nearest first.

    Only pairs that meet a search's criteria are included, so how groups are split does not matter.
    """
    fingerprints = (
        get_string_buffers(lines.field("traits"))[0]
        .view(np.int64)
        .reshape(len(lines), -1)
    )
    simhashes = fingerprints[:, 0]
    numeric_hashes = fingerprints[:, 1]
    sketches = fingerprints[:, 2 : 2 + _SKETCH_WORDS].copy()
    bands = fingerprints.view(np.int32)[:, -N_BANDS:].copy()
    lengths = pc.utf8_length(lines.field("line")).to_numpy().astype(np.int64)
    n_preceding = concat_ranges(0, np.diff(offsets))
    pair_batches = []
    for chunk in iter_row_slices(lengths_to_offsets(n_preceding), _PAIRS_PER_BATCH):
        rows = np.arange(chunk.start, chunk.stop)
        pairs = np.stack(
            [
                rows.repeat(n_preceding[chunk]),
                concat_ranges(rows - n_preceding[chunk], n_preceding[chunk]),
            ]
        )
        max_lengths = np.maximum(*lengths[pairs])
        min_lengths = np.minimum(*lengths[pairs])
        length_mask = (
            max_lengths - min_lengths <= max_lengths * (100 - min_percent) // 100
        )
        pairs = pairs.compress(length_mask, axis=1)
        distances = sketch_distances(*sketches.take(pairs, axis=0))
        is_candidate = np.equal(*bands.take(pairs, axis=0)).any(axis=1)
        is_candidate &= distances <= _MAX_SKETCH_DISTANCE
        is_candidate |= max_lengths[length_mask] <= MAX_SHORT_LINE_LENGTH
        is_candidate &= np.equal(*numeric_hashes[pairs])
        is_candidate |= hamming_distance(*simhashes[pairs]) <= max_hamming
        left, right = pairs.compress(is_candidate, axis=1)
        sorted_keys = np.sort(
            (left << 8 | distances[is_candidate]) * len(lines) + right
        )
        pair_batches.append(np.stack([left, sorted_keys % len(lines)]).astype(np.int32))
    return np.hstack(pair_batches)


def _filter_by_character_counts(
    texts: np.ndarray, pairs: np.ndarray, min_percent: int
) -> np.ndarray:
    """Drop pairs whose character-count lower bound on edit distance exceeds the edit budget."""
    line_indexes, pair_codes = np.unique(pairs, return_inverse=True)
    counts = character_counts(texts[line_indexes]).astype(np.int32)
    max_edits = np.maximum(*counts.sum(axis=1)[pair_codes]) * (100 - min_percent) // 100
    return pairs[:, edit_distance_lower_bound(*counts[pair_codes]) <= max_edits]


def _merge_components(labels: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Merge the components in ``labels`` along ``links``, labeling each with its lowest index."""
    while np.not_equal(*(roots := labels[links])).any():
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _identify_duplicate_lines(
    blocks: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """List each document's lines that are not first occurrences or are in ``near_duplicates``."""

    def group_lines_by_doc(
        block: pa.Table, duplicate_nodes: np.ndarray
    ) -> corpus.Columns:
        sort_keys = get_line_sort_keys(block)
        is_retained = (
            np.bincount(get_first_occurrence_indexes(block), minlength=len(sort_keys))
            > 0
        )
        is_retained[duplicate_nodes & INDEX_MASK] = False
        offsets = np.append(
            np.flatnonzero(run_starts(*sort_keys.T[:-1])), len(sort_keys)
        )
        retained_numbers = to_list_array(
            sort_keys[is_retained, -1], lengths_to_offsets(is_retained)[offsets]
        )
        return (
            sort_keys_to_docs(sort_keys[offsets[:-1]]),
            to_list_array(sort_keys[:, -1], offsets),
            retained_numbers,
        )

    schema = f"doc {corpus.DOC_KEY_TYPE}, numbers array<int>, staying array<int>"
    block_metadata = blocks.select("block", "places", "firsts")
    doc_fragments = packets.map_blocks_with_packets(
        block_metadata, near_duplicates, group_lines_by_doc, schema
    )
    line_numbers, retained_numbers = (
        flatten(collect_list(name)) for name in ("numbers", "staying")
    )
    documents = doc_fragments.groupBy("doc").agg(
        size(array_distinct(line_numbers)).alias("n_worded"),
        sort_array(array_except(line_numbers, retained_numbers)).alias("repeated"),
    )
    return documents.filter("size(repeated) > 0")
