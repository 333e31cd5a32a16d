"""Per-document text statistics used as quality signals."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cutline.llm import corpus
from cutline.llm.arrays import (
    get_string_buffers,
    mix_hashes,
    offsets_to_row_indexes,
    count_remaining_in_row,
    run_starts,
    window_hashes,
)
from cutline.llm.words import WHITE_SPACE, Words, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_top_word",
]

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_PUNCTUATION = bytes(byte for byte in range(ord("!"), 127) if not chr(byte).isalnum())
_UTF8_LEAD_BYTES = bytes(byte for byte in range(256) if byte >> 6 != 0b10)


def compute_text_counts(docs: DataFrame, *passthrough: Column) -> DataFrame:
    """Return the ``passthrough`` columns and the ``COUNTS`` for each row. Counts are 0 for null text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, and ``n_symbols``
    the ``SYMBOLS`` among those. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by repeated n-grams of
    length ``REPEAT_WINDOW``, and ``n_top_word`` the occurrences of the most frequent word.
    """
    texts = corpus.select_texts(docs, *passthrough)

    def compute_counts(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in corpus.split_batches(batches):
            counts = _compute_batch_counts(batch["text"])
            yield *batch.columns[:-1], *(counts[name] for name in COUNTS)

    fields = [*texts.dtypes[:-1], *((name, "bigint") for name in COUNTS)]
    return corpus.map_batches(texts, compute_counts, ", ".join(map(" ".join, fields)))


def _compute_batch_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    vocab_bytes, vocab_offsets = get_string_buffers(words.vocabulary)

    def count_bytes_in(byte_set: bytes) -> np.ndarray:
        is_match = np.isin(np.arange(256), list(byte_set))[vocab_bytes]
        return words.sums(np.add.reduceat(is_match, vocab_offsets[:-1], dtype=np.int64))

    not_blank = pc.match_substring_regex(lines.vocabulary, f"[^{WHITE_SPACE.decode()}]")
    has_word = not_blank.to_numpy(zero_copy_only=False)
    line_rows, line_codes, line_counts = _count_word_frequencies(lines)
    word_rows, _, word_counts = _count_word_frequencies(words)
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, word_rows, word_counts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": count_bytes_in(_UTF8_LEAD_BYTES),
        "n_symbols": count_bytes_in(SYMBOLS),
        "n_dup_lines": np.bincount(
            line_rows, (line_counts - 1) * has_word[line_codes], len(texts)
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.sums(has_word),
        "n_capitals": count_bytes_in(_CAPITALS),
        "n_digits": count_bytes_in(_DIGITS),
        "n_punctuation": count_bytes_in(_PUNCTUATION),
        "n_top_word": n_top_word,
    }


def _count_word_frequencies(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word code and frequency of each distinct word in each text."""
    keys = np.sort(offsets_to_row_indexes(words.offsets) << 32 | words.codes)
    starts = np.flatnonzero(run_starts(keys))
    return (
        keys[starts] >> 32,
        keys[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    rows = offsets_to_row_indexes(words.offsets)
    starts = np.flatnonzero(count_remaining_in_row(words.offsets) >= REPEAT_WINDOW)
    hashes = window_hashes(words.codes, REPEAT_WINDOW)[starts] + mix_hashes(
        rows[starts].astype(np.uint64)
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(hashes, pa.array(sorted_hashes[~run_starts(sorted_hashes)]))
    starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    n_newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return np.bincount(rows[starts], n_newly_covered, len(words.offsets) - 1)
