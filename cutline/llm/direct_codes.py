"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for one file of integers.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that need one, and so on. A level's bitmap holds the
continuation bits, and the rank of a set bit is the value's index in the next level.

Everything is stored as little-endian 64-bit words::

    header: the number of levels, then each level's chunk width and chunk count
    for each level: its chunks, packed 64 // width per word
    and, except for the last level: its bitmap, then the set bit count before each 512-bit block
"""

from typing import NamedTuple

import numpy as np

from cutline.llm.arrays import lengths_to_offsets

WORD = np.dtype("<u8")

_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK


class _Level(NamedTuple):
    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit ``values`` as words, using the chunk widths that minimize size."""
    widths = _find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        chunks = _pad_and_reshape(
            values & np.uint32((1 << width) - 1), 64 // width
        ).astype(WORD)
        sections.append(chunks @ (np.uint64(1) << _shifts(width)))
        if level < len(widths):
            values = values >> width
            has_next = values > 0
            bitmap = np.packbits(
                _pad_and_reshape(has_next, _BITS_PER_RANK), 1, "little"
            ).view(WORD)
            directory = lengths_to_offsets(np.bitwise_count(bitmap).sum(axis=1))[:-1]
            sections += [bitmap.ravel(), directory.astype(WORD)]
            values = values.compress(has_next)
    return np.concatenate([np.array(header, WORD), *sections])


class DirectCodes:
    """A random-access view of encoded values that reads only the words each lookup needs."""

    def __init__(self, words: np.ndarray):
        n_levels = int(words[0])
        shapes, words = np.split(words[1:], [2 * n_levels])
        self._levels = []
        for level, (width, size) in enumerate(shapes.reshape(-1, 2).tolist(), 1):
            n_ranks = -(-size // _BITS_PER_RANK) if level < n_levels else 0
            ends = np.cumsum(
                [-(-size // (64 // width)), n_ranks * _WORDS_PER_RANK, n_ranks]
            )
            *sections, words = np.split(words, ends)
            self._levels.append(_Level(width, size, *sections))

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Decode the values at ``indexes``, using one rank query per level for each."""
        values, shift = np.zeros(len(indexes), WORD), 0
        pending = np.arange(len(indexes))
        positions = indexes.astype(WORD)
        for level in self._levels:
            word, slot = np.divmod(positions, 64 // level.width)
            chunks = (level.chunks[word] >> (slot * level.width)) & (
                (1 << level.width) - 1
            )
            values[pending] |= chunks << shift
            if len(level.bitmap):
                has_next = (
                    (level.bitmap[positions // 64] >> (positions % 64)) & 1
                ).astype(bool)
                pending = pending[has_next]
                positions = _rank(level, positions[has_next])
                shift += level.width
        return values.astype("<u4")

    def all(self) -> np.ndarray:
        """Decode all values in order."""
        high_bits = None
        for level in reversed(self._levels):
            shifted = (level.chunks[:, None] >> _shifts(level.width)).astype("<u4")
            values = shifted.ravel()[: level.size] & np.uint32((1 << level.width) - 1)
            if high_bits is not None:
                has_next = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little")
                values[np.flatnonzero(has_next.view(bool))] |= high_bits << level.width
            high_bits = values
        return high_bits


def _rank(level: _Level, positions: np.ndarray) -> np.ndarray:
    """Count the set bits before each position in the level's bitmap."""
    block, bit = np.divmod(positions, _BITS_PER_RANK)
    counts = np.bitwise_count(level.bitmap.reshape(-1, _WORDS_PER_RANK)[block])
    full_word_bits = (counts * (np.arange(_WORDS_PER_RANK) < bit[:, None] // 64)).sum(
        1, WORD
    )
    low_mask = (np.uint64(1) << (positions % 64)) - 1
    partial_word_bits = np.bitwise_count(level.bitmap[positions // 64] & low_mask)
    return level.directory[block] + full_word_bits + partial_word_bits


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the most compact chunk widths by dynamic programming over each level's start bit."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_by_start = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        n_values = np.count_nonzero(values >> low) if low else len(values)
        candidates = []
        for high in range(low + 1, n_bits + 1):
            bits_per_value = 64 / (64 // (high - low)) + (high < n_bits) * (
                1 + 64 / _BITS_PER_RANK
            )
            cost, widths = best_by_start[high]
            candidates.append((n_values * bits_per_value + cost, [high - low, *widths]))
        best_by_start[low] = min(candidates)
    return best_by_start[0][1]


def _shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=WORD) * width


def _pad_and_reshape(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % width)).reshape(-1, width)
