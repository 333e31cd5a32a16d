"""Line normalisation and 64-bit SimHash fingerprints (Charikar, 2002) for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cutline.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    split_ranges,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indexes,
    concat_ranges,
    run_starts,
)
from cutline.llm.words import ASCII_PUNCTUATION_AND_SPACE, Words, hash_words

_SPACE, _LINE_FEED = b" \n"
_ASCII_NORMALISATION_TABLE = bytes(
    _SPACE if b in ASCII_PUNCTUATION_AND_SPACE else b for b in range(256)
).lower()
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_MINOR_NUMBER_RATIO = 0.2
_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.int32(2) - 1
)
_WEIGHT_ROWS = 1 << 12
_WORD_BATCH_SIZE = 1024
_WORDS_PER_CHUNK = 128


class Lines(NamedTuple):
    """Lines with at least one word, identified by source ``row`` and zero-based line ``number``.

    ``forms`` holds each line's normalised text: its words joined by single spaces.
    """

    row: np.ndarray
    number: np.ndarray
    words: Words
    forms: pa.Array

    def normal_forms(self) -> pa.Array:
        """Return the normalised lines as a binary array."""
        return self.forms.view(pa.large_binary())


def normalise_lines(texts: pa.Array) -> Lines:
    """Split texts on line feeds and tokenise each line into lowercase alphanumeric words.

    Each Chinese or Japanese character is treated as a separate word.
    """
    data, text_offsets = _normalise_non_ascii(texts)
    line_ends = np.flatnonzero(data == _LINE_FEED) + 1
    normalised = np.frombuffer(
        data.tobytes().translate(_ASCII_NORMALISATION_TABLE), np.uint8
    )
    # Keep only the first space after each word, so lines and words are slices of the same buffer.
    is_extra_space = normalised == _SPACE
    is_extra_space[1:] &= normalised[:-1] == _SPACE
    collapsed = normalised[~is_extra_space]
    line_offsets = np.append(
        0, line_ends - np.searchsorted(np.flatnonzero(is_extra_space), line_ends)
    )
    has_word = np.diff(line_offsets) > 0
    line_offsets = line_offsets[run_starts(line_offsets)]
    word_offsets = np.append(0, np.flatnonzero(collapsed == _SPACE) + 1)
    encoded = to_binary_array(collapsed, word_offsets).dictionary_encode()
    vocabulary = pc.binary_slice(encoded.dictionary, 0, -1)
    words = Words(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, line_offsets),
    )
    forms = pc.binary_slice(to_binary_array(collapsed, line_offsets), 0, -1).view(
        pa.large_string()
    )
    offsets = np.searchsorted(line_ends, text_offsets, "right")
    return Lines(
        offsets_to_row_indexes(offsets)[has_word],
        concat_ranges(0, np.diff(offsets))[has_word],
        words,
        forms,
    )


def _normalise_non_ascii(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a line feed to each text, normalise non-ASCII characters, and return bytes and offsets.

    Unicode operations are slow, so they are applied once per distinct run of non-ASCII characters.
    """
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    non_ascii = np.flatnonzero(data > 0x7F)
    run_offsets = np.append(
        np.flatnonzero(run_starts(non_ascii - np.arange(len(non_ascii)))),
        len(non_ascii),
    )
    runs = to_binary_array(data[non_ascii], run_offsets).dictionary_encode()
    normalised = pc.utf8_lower(_decode_utf8(runs.dictionary))
    normalised = pc.replace_substring_regex(normalised, _NON_ASCII_PUNCTUATION, " ")
    normalised = pc.replace_substring_regex(
        normalised, _UNSPACED_SCRIPTS, r" \0 "
    ).view(pa.large_binary())
    codes = runs.indices.to_numpy()
    changed = np.flatnonzero(pc.not_equal(normalised, runs.dictionary).take(codes))
    spans = np.column_stack(
        [non_ascii[run_offsets[changed]], non_ascii[run_offsets[changed + 1] - 1] + 1]
    )
    split_points = np.sort(np.append(spans, offsets))
    segments = to_binary_array(data, split_points)
    source_indexes = np.arange(len(split_points) - 1)
    source_indexes[np.searchsorted(split_points, spans[:, 1]) - 1] = (
        len(segments) + codes[changed]
    )
    data, new_offsets = get_string_buffers(
        pa.concat_arrays([segments, normalised]).take(source_indexes)
    )
    return data, new_offsets[np.searchsorted(split_points, offsets)]


def _decode_utf8(runs: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    try:
        return runs.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = [run.decode(errors="replace") for run in runs.to_pylist()]
        return pa.array(texts, pa.large_string())


def compute_fingerprints(words: Words) -> np.ndarray:
    """Compute each row's SimHash: the signs of the 64 summed weights of its distinct words.

    A word's hash bits give the signs of its weights. With equal weights, changing a fraction ``s``
    of the words would flip bits in proportion to ``sqrt(s)``, too many for a short line. Drawing
    the weights from a heavy-tailed distribution makes the flip rate proportional to ``s`` instead.
    """
    signed_weights = _compute_signed_weights(hash_words(words.vocabulary))
    ignored_positions, _ = _classify_numeric_tokens(words)
    keys = np.sort(
        np.delete(
            offsets_to_row_indexes(words.offsets) << 32 | words.codes, ignored_positions
        )
    )
    keys = keys[run_starts(keys)]
    codes = keys & 0xFFFFFFFF
    offsets = lengths_to_offsets(np.bincount(keys >> 32))
    return np.packbits(_sum_weights_per_row(signed_weights, codes, offsets) > 0).view(
        np.int64
    )


def _compute_signed_weights(hashes: np.ndarray) -> np.ndarray:
    """Compute each word's signed weights, in batches small enough to fit in the CPU cache."""
    weights = _weights()
    signed_weights = np.empty((len(hashes), 64), np.int32)
    rows = (mix_hashes(hashes) & (_WEIGHT_ROWS - 1)).view(np.int64)
    for start in range(0, len(hashes), _WORD_BATCH_SIZE):
        batch = slice(start, start + _WORD_BATCH_SIZE)
        signs = _BYTE_TO_SIGNS.take(hashes[batch].view(np.uint8), axis=0).reshape(
            -1, 64
        )
        np.multiply(weights.take(rows[batch], axis=0), signs, out=signed_weights[batch])
    return signed_weights


def _sum_weights_per_row(
    weights: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum each row's word weights by splitting rows into chunks and vectorising across chunks."""
    chunk_rows, starts, lengths = split_ranges(
        offsets[:-1], np.diff(offsets), _WORDS_PER_CHUNK
    )
    chunk_sums = np.empty((len(chunk_rows), 64), np.int32)
    by_length = np.argsort(lengths)
    for length_group in np.split(
        by_length, np.flatnonzero(run_starts(lengths[by_length]))
    )[1:]:
        steps = np.arange(lengths[length_group[0]])[:, None]
        for batch in np.array_split(
            length_group, len(length_group) * len(steps) // _WORD_BATCH_SIZE + 1
        ):
            chunk_sums[batch] = weights.take(codes[starts[batch] + steps], axis=0).sum(
                0, np.int32
            )
    if len(chunk_rows) < len(offsets):
        return chunk_sums
    return _sum_weights_per_row(
        chunk_sums,
        np.arange(len(chunk_rows)),
        lengths_to_offsets(np.bincount(chunk_rows)),
    )


def hash_numeric_content(words: Words) -> np.ndarray:
    """Return a hash of each row's numeric tokens, or 0 if the row is mostly text."""
    _, positions = _classify_numeric_tokens(words)
    sums = np.zeros(len(words.offsets) - 1, np.uint64)
    hashes = hash_words(words.vocabulary.take(words.codes[positions]))
    np.add.at(sums, np.searchsorted(words.offsets, positions, "right") - 1, hashes)
    return sums.view(np.int64)


def _classify_numeric_tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of numeric tokens in mostly-text lines, and of those in other lines.

    The former are treated as dates and counters and excluded from the fingerprint.
    """
    is_number = pc.ascii_is_decimal(words.vocabulary.view(pa.large_string()))
    positions = np.flatnonzero(
        is_number.to_numpy(zero_copy_only=False).take(words.codes)
    )
    token_rows = np.searchsorted(words.offsets, positions, "right") - 1
    rows, inverse = np.unique(token_rows, return_inverse=True)
    n_words = np.diff(words.offsets)[rows]
    lengths = pc.binary_length(words.vocabulary).to_numpy()
    codes = words.codes[concat_ranges(words.offsets[rows], n_words)]
    n_bytes = Words(words.vocabulary, codes, lengths_to_offsets(n_words)).sums(
        lengths + 1
    )
    is_mostly_text = (
        np.bincount(inverse, lengths[words.codes[positions]])
        <= _MINOR_NUMBER_RATIO * n_bytes
    )[inverse]
    return positions[is_mostly_text], positions[~is_mostly_text]


def _weights() -> np.ndarray:
    counter = np.arange(_WEIGHT_ROWS * 64, dtype=np.uint64).reshape(-1, 64)
    uniform = (mix_hashes(mix_hashes(counter)) >> 52).astype(np.int32) + 1
    return (1 << 26) // uniform**2


def hamming_distance(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of fingerprints."""
    return np.bitwise_count((first ^ second).view(np.uint64))
