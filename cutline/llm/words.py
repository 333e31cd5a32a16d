"""Split batches of UTF-8 texts into words without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cutline.llm.arrays import to_binary_array, get_string_buffers, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_PUNCTUATION_AND_SPACE = bytes(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class Words(NamedTuple):
    """Dictionary-encoded words, stored as ``codes`` into ``vocabulary`` with one row per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sums(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one value per vocabulary entry."""
        values = np.append(vocabulary_values[self.codes], 0)
        return np.add.reduceat(values, self.offsets[:-1]) * (np.diff(self.offsets) > 0)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts on ASCII ``separators``, lowercasing ASCII letters if ``lower`` is set."""
    data, offsets = get_string_buffers(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_continuation = np.zeros(len(raw) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[offsets] = False
    word_starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    word_ends = np.flatnonzero(in_word & ~is_continuation[1:])
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    words = to_binary_array(
        word_bytes, lengths_to_offsets(word_ends - word_starts + 1)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_starts, offsets),
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return each word's 64-bit hash. Unlike dictionary codes, hashes are stable across batches."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
