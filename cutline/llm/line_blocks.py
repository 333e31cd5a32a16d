"""The hashes of all lines of a corpus, with some tens of thousands of lines in a row, or *block*.

Each binary column of a block holds one record for each of its lines. The searches read the columns
that they need, and name a line by its ``node`` until its document has to be known again.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from xxhash import xxh3_128_digest

from cutline.llm import corpus, packets
from cutline.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    run_starts,
)
from cutline.llm.minhash import N_BANDS, compute_signatures
from cutline.llm.packets import INDEX_MASK, INDEX_BITS, PACKET_SCHEMA, unpack_records
from cutline.llm.simhash import (
    Lines,
    hash_numeric_content,
    compute_fingerprints,
    normalise_lines,
)

MAX_SHORT_LINE_LENGTH = 14
# The MinHash keys lie in several columns, so that only some of them are shuffled at a time.
BAND_COLUMNS = ["bands_a", "bands_b"]
BANDS_PER_COLUMN = N_BANDS // len(BAND_COLUMNS)

# Each distinct word of a slice is hashed once, so larger slices hash fewer words in all.
_SLICE_BYTES = 4 << 20
_LINES_PER_BLOCK = 1 << 15
_LINES_PER_SHARD = 1 << 17
_BLOCKS_PER_TASK = 1 << 16
# At a bit for each line, this is 32 MB.
_MAX_BROADCAST_LINES = 1 << 28
_RECORD_COLUMNS = [
    "places",
    "digests",
    "lengths",
    "simhashes",
    "sketches",
    *BAND_COLUMNS,
]
_SHORT_LINES_SCHEMA = (
    "short_lines array<struct<index: bigint, figures: bigint, line: string>>"
)


def build_line_blocks(texts: DataFrame) -> DataFrame:
    """The blocks of the lines that have a word, each with an id ``block`` and its ``n_lines``."""

    def fingerprint(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        hashed = map(_hashed_lines, corpus.split_batches(batches, _SLICE_BYTES))
        for lines in corpus.coalesce_batches(hashed, _LINES_PER_BLOCK):
            for first in range(0, len(lines), 2 * _LINES_PER_BLOCK):
                yield _to_block(lines.slice(first, 2 * _LINES_PER_BLOCK))

    schema = ", ".join(
        [
            "n_lines bigint",
            _SHORT_LINES_SCHEMA,
            *(f"{name} binary" for name in _RECORD_COLUMNS),
        ]
    )
    first_of_task = spark_partition_id().cast("bigint") * _BLOCKS_PER_TASK
    block = first_of_task + monotonically_increasing_id() % _BLOCKS_PER_TASK
    return corpus.map_batches(texts, fingerprint, schema).withColumn("block", block)


def compute_line_fingerprints(lines: Lines) -> tuple[np.ndarray, ...]:
    """Each line's SimHash, hash of figures, sketch and MinHash keys."""
    coded = lines.forms.dictionary_encode()
    codes = coded.indices.to_numpy()
    bands, sketches = (
        own.take(codes, axis=0) for own in compute_signatures(coded.dictionary)
    )
    return (
        compute_fingerprints(lines.words),
        hash_numeric_content(lines.words),
        sketches,
        bands,
    )


def find_first_occurrences(blocks: DataFrame, n_lines: int) -> DataFrame:
    """Each ``block`` with lines that equal no earlier line: ``n_firsts``, and bits as ``firsts``.

    A block sends only its own first copy of a line, so no line is a hot key.
    """
    n_shards = packets.shard_count(blocks, n_lines, _LINES_PER_SHARD)

    def deal_digests(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for block in _iter_single_row_batches(batches):
            digests = unpack_records(block["digests"], 2)
            nodes = get_node_ids(block, np.arange(len(digests)))
            own = _deduplicate_by_digest(
                np.column_stack([digests, get_line_sort_keys(block), nodes])
            )
            yield packets.pack_records(
                packets.assign_shards(own[:, 0].view(np.uint64), n_shards), own
            )

    def choose_firsts(shard: pa.Table) -> corpus.Columns:
        return packets.pack_replies(
            _deduplicate_by_digest(unpack_records(shard["packet"], 7))[:, -1:]
        )

    def mark_firsts(sent: pa.Table) -> corpus.Columns:
        index = unpack_records(sent["packet"]) & INDEX_MASK
        return (
            sent["address"][:1],
            [len(index)],
            [np.packbits(np.bincount(index)).tobytes()],
        )

    dealt = corpus.map_batches(
        blocks.select("block", "digests", "places"), deal_digests, PACKET_SCHEMA
    )
    chosen = packets.map_shards(dealt, choose_firsts)
    return packets.map_shards(
        chosen, mark_firsts, "block bigint, n_firsts bigint, firsts binary"
    )


def with_first_occurrences(
    blocks: DataFrame, firsts: DataFrame, n_lines: int
) -> DataFrame:
    """Add the bits of ``first_copies``. While those can be broadcast, no block has to move."""
    bits = firsts.select("block", "firsts")
    bits = broadcast(bits) if n_lines <= _MAX_BROADCAST_LINES else bits
    return blocks.join(bits, "block", "left").withColumn(
        "firsts", coalesce("firsts", lit(b""))
    )


def map_first_occurrences(
    blocks: DataFrame,
    columns: list[str],
    work: Callable[[pa.RecordBatch, np.ndarray], corpus.Columns],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``work`` to some ``columns`` of each block and the indexes of its first copies."""

    def in_task(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for block in _iter_single_row_batches(batches):
            if len(index := get_first_occurrence_indexes(block)):
                yield work(block, index)

    in_task.__name__ = work.__name__
    return corpus.map_batches(
        blocks.select("block", "firsts", *columns), in_task, schema
    )


def get_first_occurrence_indexes(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The ascending indexes of the lines of a block that equal no earlier line."""
    return np.flatnonzero(np.unpackbits(unpack_records(block["firsts"], kind=np.uint8)))


def get_node_ids(block: pa.Table | pa.RecordBatch, indexes: np.ndarray) -> np.ndarray:
    """The nodes of some lines of a block."""
    return block["block"][0].as_py() << INDEX_BITS | indexes


def get_line_sort_keys(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """For each line, what orders it: whether its id is null, the id, text hash and line number."""
    return unpack_records(block["places"], 4)


def sort_keys_to_docs(places: np.ndarray) -> pa.Array:
    """The ``doc`` of each place."""
    lacks_id, doc_id, text_hash, _ = places.T.copy()
    fields = [pa.array(doc_id, mask=lacks_id > 0), text_hash]
    return pa.StructArray.from_arrays(fields, ["doc_id", "text_hash"])


def _iter_single_row_batches(batches: corpus.Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, 1) for batch in batches for at in range(len(batch)))


def _hashed_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = normalise_lines(batch["text"])
    doc_id, text_hash = batch["doc"].take(lines.row).flatten()
    place = doc_id.is_null().cast(pa.int64()), doc_id.fill_null(0), text_hash
    places = np.column_stack([*(part.to_numpy() for part in place), lines.number])
    digests = b"".join(
        map(xxh3_128_digest, lines.normal_forms().to_numpy(zero_copy_only=False))
    )
    lengths = pc.utf8_length(lines.forms).to_numpy().astype(np.int64)
    simhashes, figures, sketches, bands = compute_line_fingerprints(lines)
    keys = np.hsplit(bands ^ figures.astype(np.int32)[:, None], len(BAND_COLUMNS))
    records = (
        places,
        np.frombuffer(digests, np.int64).reshape(-1, 2),
        lengths,
        simhashes,
        sketches,
    )
    rows = [
        to_binary_array(own, np.arange(len(own) + 1) * own[:1].size)
        for own in (*records, *keys)
    ]
    short = lines.forms.take(
        pa.array(np.arange(len(lengths)), mask=lengths > MAX_SHORT_LINE_LENGTH)
    )
    return pa.record_batch(
        [*rows, figures, short], [*_RECORD_COLUMNS, "figures", "line"]
    )


def _to_block(lines: pa.RecordBatch) -> corpus.Columns:
    indexed = lines.append_column("index", pa.array(np.arange(len(lines))))
    short = indexed.select(["index", "figures", "line"]).drop_null().to_struct_array()
    columns = (get_string_buffers(lines[name])[0] for name in _RECORD_COLUMNS)
    records = [to_binary_array(column, [0, len(column)]) for column in columns]
    return [len(lines)], to_list_array(short, [0, len(short)]), *records


def _deduplicate_by_digest(records: np.ndarray) -> np.ndarray:
    """Of the records that agree in their first two columns, the least; sorted by the first."""
    records = records.take(np.argsort(records[:, 0]), axis=0)
    follows = ~run_starts(records[:, 0])
    tied = np.flatnonzero(follows | np.roll(follows, -1))
    records[tied] = records[tied[np.lexsort(records[tied].T[::-1])]]
    return records.compress(run_starts(records[:, 0], records[:, 1]), axis=0)
