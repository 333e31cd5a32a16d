"""Exact round-trip tests for sequence packing and the token store."""

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from cutline.llm import packing, queries, token_store
from cutline.llm.tokenizer import resolve_vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.texts import make_edge_case_rows, generate_text, read_sample_rows, table


def reference_token_ids(rows, vocabulary_name, end_id):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (row[0], np.array([*encoding.ids, end_id], "<u4"))
        for row, encoding in zip(rows, encodings)
    ]


def test_each_token_is_packed_exactly_once(spark):
    rows = [
        (seed, generate_text(seed, seed)) for seed in range(80)
    ] + make_edge_case_rows()
    path = resolve_vocabulary_path(queries.PACKING_VOCABULARY)
    sequences = packing.pack_documents(table(spark, rows), path, end_id=1, capacity=100)
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in packing.explode_pieces(sequences).collect()
        for i, token in enumerate(np.frombuffer(piece.token_ids, "<u4"))
    )
    documents = reference_token_ids(rows, queries.PACKING_VOCABULARY, 1)
    assert packed == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in documents
        for indexed_token in enumerate(ids)
    )
    padded = packing.pad_sequences(sequences, pad_id=-1, capacity=100).collect()
    assert sorted(row.sequence_id for row in padded) == list(range(len(padded)))
    for _, n_tokens, input_ids in padded:
        assert input_ids[n_tokens:] == [-1] * (100 - n_tokens) * (
            n_tokens.bit_count() > 1
        )


def test_sample_is_packed_contiguously_with_little_padding(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ids = dict(reference_token_ids(rows, queries.PACKING_VOCABULARY, 1))
    pieces = (
        queries.packed_sequences(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    n_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert n_tokens > 0.99 * 2048 * (pieces[-1].sequence_id + 1)


def test_token_store_round_trips_sample_in_order(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    documents = reference_token_ids(rows, queries.STORE_VOCABULARY, 2)
    starts = accumulate((len(ids) for _, ids in documents), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(documents, starts)
    ]
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_token_store_supports_random_access(spark, settings, tmp_path):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_edge_case_rows()
    store_dir = str(tmp_path / "my store")
    path = resolve_vocabulary_path(queries.STORE_VOCABULARY)
    assert (
        token_store.write_token_store(
            table(spark, rows), store_dir, path, end_id=2
        ).count()
        > 1
    )

    stored = token_store.read_token_store(spark, store_dir).orderBy("start").collect()
    expected = [
        (doc_id, ids.tobytes())
        for doc_id, ids in reference_token_ids(rows, queries.STORE_VOCABULARY, 2)
    ]
    assert Counter((row.doc_id, bytes(row.token_ids)) for row in stored) == Counter(
        expected
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]

    token_stream = [
        (token, doc_id)
        for doc_id, _, ids in stored
        for token in np.frombuffer(ids, "<u4").tolist()
    ]
    valid_positions = [*range(0, len(token_stream), 97), len(token_stream) - 1, 0]
    positions = table(
        spark,
        [(pos,) for pos in [*valid_positions, -1, len(token_stream), None]],
        "position bigint",
    )
    assert_same_rows(
        token_store.lookup_tokens(positions, store_dir),
        [(pos, *token_stream[pos]) for pos in valid_positions],
    )
    with pytest.raises(FileExistsError):
        token_store.write_token_store(table(spark, []), store_dir, path, end_id=2)


def test_task_retry_after_write_does_not_duplicate_tokens(spark, tmp_path, monkeypatch):
    file_writer = token_store.file_writer

    def make_flaky_writer(store_dir):
        def write(name, content):
            file_writer(store_dir)(name, content)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

        return write

    monkeypatch.setattr(token_store, "file_writer", make_flaky_writer)
    docs = table(spark, [(1, ""), (2, "")])
    path = resolve_vocabulary_path(queries.STORE_VOCABULARY)
    manifest = token_store.write_token_store(docs, str(tmp_path), path, end_id=2)
    assert len(list(tmp_path.glob("*.dac"))) == 2 * manifest.count()
    stored = token_store.read_token_store(spark, str(tmp_path))
    assert_same_rows(stored, [(1, 0, b"\2\0\0\0"), (2, 1, b"\2\0\0\0")])
