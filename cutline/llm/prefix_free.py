"""Suffix sorting for repetitive shards using prefix-free parsing (Boucher et al., 2019).

A trigger is a window of a few bytes whose rolling hash is a multiple of the modulus. A phrase runs
from one trigger to the end of the next, so no phrase suffix longer than a trigger is a proper
prefix of another. Text suffixes can therefore be ordered by their phrase suffixes in the dictionary
of distinct phrases, with ties broken by the rest of the parse. Only the dictionary and the parse
are sorted, and for repetitive input they are far smaller than the text.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cutline.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    offsets_to_row_indexes,
    concat_ranges,
    count_remaining_in_row,
    window_hashes,
)
from cutline.llm.suffixes import sort_suffixes

TRIGGER_BYTES = 6
TRIGGER_MODULUS = 64

_COMPARISON_BATCH_BYTES = 1 << 22


class Parse(NamedTuple):
    """Each text as a sequence of phrases, with their ``starts`` and dictionary ``codes``."""

    dictionary: np.ndarray
    dictionary_offsets: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class SuffixOrder(NamedTuple):
    """Sorted suffix ``positions``, each with its ``phrase`` index and phrase-suffix ``rank``."""

    parse: Parse
    positions: np.ndarray
    phrase: np.ndarray
    rank: np.ndarray


def parse_texts(data: np.ndarray, offsets: np.ndarray) -> Parse:
    """Split each text into phrases that overlap by a trigger. Text boundaries count as triggers."""
    remaining = count_remaining_in_row(offsets)
    triggers = np.flatnonzero(window_hashes(data, TRIGGER_BYTES) % TRIGGER_MODULUS == 0)
    starts = np.union1d(
        triggers[remaining[triggers] >= TRIGGER_BYTES], offsets[offsets < len(data)]
    )
    lengths = np.minimum(
        np.diff(starts, append=len(data)) + TRIGGER_BYTES, remaining[starts]
    )
    phrases = to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    codes = phrases.indices.to_numpy()
    return Parse(
        *get_string_buffers(phrases.dictionary),
        starts,
        codes,
        np.searchsorted(starts, offsets)
    )


def order_suffixes(data: np.ndarray, offsets: np.ndarray, depth: int) -> SuffixOrder:
    """Sort the suffixes of at least ``depth`` bytes by their first ``depth`` bytes."""
    parse = parse_texts(data, offsets)
    _, dictionary_ranks = sort_suffixes(
        parse.dictionary, parse.dictionary_offsets, depth
    )
    entry_offsets = parse.dictionary_offsets[parse.codes]
    _, parse_ranks = sort_suffixes(
        dictionary_ranks[entry_offsets], parse.offsets, depth
    )
    next_ranks = np.append(parse_ranks[1:] + 1, 0) * (
        count_remaining_in_row(parse.offsets) > 1
    )

    positions = np.flatnonzero(count_remaining_in_row(offsets) >= depth)
    phrase = offsets_to_row_indexes(np.append(parse.starts, len(data)))[positions]
    rank = dictionary_ranks[positions + (entry_offsets - parse.starts)[phrase]]
    order = np.argsort(rank * (len(entry_offsets) + 1) + next_ranks[phrase])
    return SuffixOrder(parse, positions[order], phrase[order], rank[order])


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of positions whose ``width``-byte window in a text also occurs elsewhere."""
    parse, positions, phrase, rank = order_suffixes(data, offsets, width)
    # Equal windows are adjacent in suffix order and have equal phrase suffixes, trigger included.
    pairs = np.flatnonzero(rank[1:] == rank[:-1])
    ends = np.append(parse.starts[1:], len(data))
    end_pairs, inverse = np.unique(
        ends[phrase[pairs]] << 32 | ends[phrase[pairs + 1]], return_inverse=True
    )
    extension_lengths = _common_prefix_lengths(
        data, end_pairs >> 32, end_pairs & 0xFFFFFFFF, width
    )[inverse]
    match_lengths = (
        ends[phrase[pairs]]
        - positions[pairs]
        + np.maximum(extension_lengths, TRIGGER_BYTES)
    )
    pairs = pairs[match_lengths >= width]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[positions[pairs]] = is_repeated[positions[pairs + 1]] = True
    return is_repeated


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at ``max_length`` bytes."""
    windows = sliding_window_view(np.pad(data, (0, max_length + 1)), max_length + 1)
    lengths = np.empty(len(left), np.int64)
    batch_size = _COMPARISON_BATCH_BYTES // max_length + 1
    for start in range(0, len(left), batch_size):
        mismatches = (
            windows[left[start : start + batch_size]]
            != windows[right[start : start + batch_size]]
        )
        mismatches[:, max_length] = True
        lengths[start : start + batch_size] = mismatches.argmax(axis=1)
    return lengths
