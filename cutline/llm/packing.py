"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Each task tokenizes and packs a few megabytes of its own partition at a time. That is about a
thousand pieces, enough to fill the context windows to within half a percent without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, spark_partition_id

from cutline.llm import corpus
from cutline.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    split_ranges,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from cutline.llm.differencing import pack_windows
from cutline.llm.tokenizer import broadcast_encoder

_GROUP_BYTES = 4 << 20
_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_PIECE_TYPE = "struct<" + ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS) + ">"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_unsplit_fraction: float = 0.75,
) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    A document first fills as many full sequences as it can. The remainder stays in one piece unless
    it exceeds ``max_unsplit_fraction`` of a sequence: that would leave a gap few documents fit, so
    it is split in half. Null or empty text yields only ``end_id``. Rows are not deduplicated.

    Returns ``sequence_id`` (consecutive from 0), ``token_ids`` (little-endian 32-bit integers,
    unpadded) and ``pieces``. Each piece has its ``doc_id``, its ``start`` and ``length`` within the
    document, the document's token count ``doc_tokens``, and its ``offset`` in the sequence.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def pack(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        n_packed = 0
        for group in corpus.split_batches(batches, _GROUP_BYTES):
            ids, offsets = encoder.value.encode(group["text"])
            token_ids, pieces = _pack_group(
                group["doc_id"], ids, offsets, capacity, max_unsplit_fraction
            )
            yield n_packed + np.arange(len(pieces)), token_ids, pieces
            n_packed += len(pieces)

    texts = corpus.select_texts(docs, corpus.doc_id())
    packed = corpus.map_batches(
        texts, pack, f"n bigint, token_ids binary, pieces array<{_PIECE_TYPE}>"
    )
    # Materialize so that sequence contents and ids stay stable if a downstream task is lost.
    materialized = corpus.keep_result(packed.withColumn("task", spark_partition_id()))
    sequence_id = corpus.sum_over_preceding_tasks(materialized, lit(1)) + col("n")
    return materialized.select(sequence_id.alias("sequence_id"), "token_ids", "pieces")


def _pack_group(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    max_unsplit_fraction: float,
) -> tuple[pa.Array, pa.Array]:
    doc_tokens = np.diff(offsets)
    _, starts, lengths = split_ranges(offsets[:-1], doc_tokens, capacity)
    should_split = (lengths < capacity) & (lengths > max_unsplit_fraction * capacity)
    starts = np.union1d(starts, (starts + lengths // 2)[should_split])
    lengths = np.diff(starts, append=len(token_ids))

    is_full = lengths == capacity
    windows = np.cumsum(is_full) - 1
    windows[~is_full] = is_full.sum() + pack_windows(lengths[~is_full], capacity)

    order = np.argsort(windows, kind="stable")
    starts = starts[order]
    lengths = lengths[order]
    windows = windows[order]
    rows = np.searchsorted(offsets, starts, "right") - 1
    token_offsets = lengths_to_offsets(lengths)
    piece_offsets = lengths_to_offsets(np.bincount(windows))
    offsets_in_window = token_offsets[:-1] - token_offsets[piece_offsets[windows]]
    fields = [
        doc_ids.take(rows),
        starts - offsets[rows],
        lengths,
        doc_tokens[rows],
        offsets_in_window,
    ]
    pieces = to_list_array(
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_offsets
    )
    return (
        to_binary_array(
            token_ids[concat_ranges(starts, lengths)], token_offsets[piece_offsets]
        ),
        pieces,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output into one row per piece, with that piece's ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    return pieces.withColumn(
        "token_ids", expr("substr(token_ids, 4 * offset + 1, 4 * length)")
    )


def pad_sequences(sequences: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, and ``input_ids`` padded to ``capacity``.

    A sequence whose length is a power of two is not padded.
    """

    def pad(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in batches:
            data, byte_offsets = get_string_buffers(batch["token_ids"])
            lengths = np.diff(byte_offsets) // 4
            padded_lengths = np.where(lengths & (lengths - 1), capacity, lengths)
            pad_positions = np.repeat(np.cumsum(lengths), padded_lengths - lengths)
            input_ids = to_list_array(
                np.insert(data.view("<i4"), pad_positions, pad_id),
                lengths_to_offsets(padded_lengths),
            )
            yield batch["sequence_id"], lengths, input_ids

    schema = "sequence_id bigint, n_tokens bigint, input_ids array<int>"
    return corpus.map_batches(sequences.select("sequence_id", "token_ids"), pad, schema)
