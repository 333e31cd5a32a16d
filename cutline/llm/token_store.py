"""Store a corpus as a single stream of token ids with random access to any token.

A store is a folder of ``.dac`` files and a Parquet ``manifest`` that records each file's ``start``
offset in the stream. The manifest is written last and unlisted files are ignored, so task retries
and aborted jobs cannot corrupt the store. Each file consists of little-endian 64-bit words::

    header: magic bytes and document count
    index: document ids, id validity flags and token end offsets
    data: tokens in the ``direct_codes`` layout
"""

import posixpath
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from cutline.llm import corpus, direct_codes
from cutline.llm.arrays import to_binary_array, run_starts
from cutline.llm.direct_codes import WORD, DirectCodes
from cutline.llm.tokenizer import broadcast_encoder
from cutline.operators.skew import lookup_join
from cutline.sinks.files import resolve_arrow_location, file_writer
from cutline.sizing import get_task_count
from cutline.storage import (
    join_uri,
    exists,
    qualify_uri,
    generate_unique_token,
    write_table,
)

_MAGIC_BYTES = b"CUTLDAC1"
_MANIFEST = "manifest"
_TEXT_BYTES_PER_FILE = 4 << 20
_TOKENS_PER_BIN = 1 << 18


class _TokenFile(NamedTuple):
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: DirectCodes


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, in ``doc_id`` order.

    Null ids sort first, ties are broken by text hash, and duplicate rows are preserved. A null or
    empty text produces only ``end_id``. An existing store is never overwritten.
    Returns the manifest: ``file_name``, ``start``, ``n_tokens``, ``n_docs`` and ``n_bytes``.
    """
    spark = docs.sparkSession
    if exists(spark, join_uri(folder, _MANIFEST)):
        raise FileExistsError(f"{folder} already holds a token store")
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    store_uri = qualify_uri(spark, folder)

    def write_files(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        write_file, start = file_writer(store_uri), 0
        for batch in corpus.split_batches(batches, _TEXT_BYTES_PER_FILE):
            ids, offsets = encoder.value.encode(batch["text"])
            file_name = f"{generate_unique_token()}.dac"
            content = _serialise_token_file(batch["doc_id"], offsets, ids)
            write_file(file_name, content)
            yield [file_name], [start], [len(ids)], [len(batch)], [len(content)]
            start += len(ids)

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(corpus.doc_id(), corpus.text())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = (
        "file_name string, start bigint, n_tokens bigint, n_docs bigint, n_bytes bigint"
    )
    manifest_entries = corpus.map_batches(sorted_texts, write_files, schema)
    with corpus.scratch_tables(spark) as materialize:
        files = materialize(manifest_entries.withColumn("task", spark_partition_id()))
        start = corpus.sum_over_preceding_tasks(files, col("n_tokens")) + col("start")
        return write_table(
            files.withColumn("start", start).drop("task"), join_uri(folder, _MANIFEST)
        )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream ``start`` offset and 32-bit ``token_ids``."""
    store_uri = qualify_uri(spark, folder)

    def read_files(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, offsets, tokens = _open_token_file(store_uri, entry["file_name"])
            yield doc_ids, entry["start"] + offsets[:-1], to_binary_array(
                tokens.all(), offsets
            )

    files = (
        _read_manifest(spark, folder)
        .select("file_name", "start")
        .repartition(get_task_count(spark))
    )
    return corpus.map_batches(
        files, read_files, "doc_id bigint, start bigint, token_ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` and ``doc_id`` at each ``position`` without decoding other tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    store_uri = qualify_uri(spark, folder)

    def read_tokens(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in batches:
            file_starts = batch["start"].to_numpy()
            batch_positions = batch["position"].to_numpy()
            group_starts = np.flatnonzero(run_starts(file_starts))
            for group_start, group_positions in zip(
                group_starts, np.split(batch_positions, group_starts[1:])
            ):
                doc_ids, offsets, tokens = _open_token_file(
                    store_uri, batch["file_name"][group_start].as_py()
                )
                rows = (
                    np.searchsorted(
                        offsets, group_positions - file_starts[group_start], "right"
                    )
                    - 1
                )
                yield group_positions, tokens.at(
                    group_positions - file_starts[group_start]
                ), doc_ids.take(rows)

    bins_expr = f"sequence(start DIV {_TOKENS_PER_BIN}, (start + n_tokens - 1) DIV {_TOKENS_PER_BIN})"
    files = _read_manifest(spark, folder).selectExpr(
        "*", f"explode({bins_expr}) AS bin"
    )
    binned_positions = positions.selectExpr(
        "bigint(position)", f"position DIV {_TOKENS_PER_BIN} AS bin"
    )
    matched_positions = (
        lookup_join(binned_positions, files, ["bin"], "inner")
        .filter("position >= start AND position < start + n_tokens")
        .select("file_name", "start", "position")
        .sortWithinPartitions("position")
    )
    return corpus.map_batches(
        matched_positions, read_tokens, "position bigint, token_id int, doc_id bigint"
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(join_uri(folder, _MANIFEST))


def _serialise_token_file(
    doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray
) -> bytes:
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    index = np.concatenate(
        [[len(doc_ids)], doc_ids.fill_null(0).to_numpy(), has_id, offsets[1:]]
    )
    return (
        _MAGIC_BYTES
        + index.astype("<i8").tobytes()
        + direct_codes.encode(ids).tobytes()
    )


def _open_token_file(folder: str, file_name: str) -> _TokenFile:
    """Open a token file, memory-mapping it if local and reading it in full otherwise."""
    file_system, root = resolve_arrow_location(folder)
    open_file = (
        pa.memory_map
        if file_system.type_name == "local"
        else file_system.open_input_file
    )
    with open_file(posixpath.join(root, file_name)) as file:
        words = np.frombuffer(file.read_buffer(), WORD)
    if words[:1].tobytes() != _MAGIC_BYTES:
        raise ValueError(f"{file_name} is not a token file")
    index, codes = np.split(words[2:], [3 * int(words[1])])
    doc_ids, has_id, ends = index.astype(np.int64).reshape(3, -1)
    return _TokenFile(
        pa.array(doc_ids, mask=has_id == 0), np.append(0, ends), DirectCodes(codes)
    )
