"""MinHash over the character n-grams of each line, producing LSH band keys and a compact sketch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cutline.llm.arrays import (
    mix_hashes,
    lengths_to_offsets,
    iter_row_slices,
    window_hashes,
)

N_BANDS = 32

_GRAM_CHARS = 5
_BIN_BITS = 7
_N_BINS = 1 << _BIN_BITS
_CHARS_PER_BATCH = 1 << 17
_CACHED_GRAMS = 1 << 14
_CACHED_POSITIONS = np.arange(_CACHED_GRAMS, dtype=np.uint64)
_PROBES_PER_BATCH = 1 << 11
_EMPTY_BIN = np.iinfo(np.uint64).max
_POSITION_BITS = 24
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)
_BIN_FACTORS = mix_hashes(mix_hashes(np.arange(1, _N_BINS + 1, dtype=np.uint64))) | 1
_PROBE_ORDER = (
    mix_hashes(mix_hashes(np.arange(_N_BINS**2, dtype=np.uint64)))
    .reshape(_N_BINS, -1)
    .argsort(axis=0)
)
_HALF_EXCERPT = 128
_CELL_CHARS = 16
# Each band switches to an excerpt at a different line length, so lines of similar length differ in
# few keys.
_EXCERPTS_FROM = (1024 * 4 ** (np.arange(N_BANDS) / N_BANDS)).round()


def compute_signatures(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``N_BANDS`` band keys and a sketch of four 64-bit words for each line.

    A key hashes four n-grams and their order in the line, which tends to survive edits but differ
    in chance matches (Marçais et al., 2019). Any two long lines in the same language share many
    n-grams, so for long lines a key's first n-gram anchors an excerpt, which supplies two more
    n-grams and their approximate positions. The sketch stores two bits for each of 128 n-grams.
    """
    lines = lines.cast(pa.large_string())
    lengths = pc.utf8_length(lines).to_numpy()
    keys = np.empty((len(lines), N_BANDS), np.int32)
    sketches = np.empty((len(lines), 4), np.int64)
    for rows in iter_row_slices(
        lengths_to_offsets(lengths + _N_BINS), _CHARS_PER_BATCH
    ):
        texts = lines[rows].to_numpy(zero_copy_only=False).tolist()
        min_hashes = _min_hash_per_bin(texts)
        empty_bins = np.flatnonzero(min_hashes == _EMPTY_BIN)
        min_hashes.ravel()[empty_bins] = _densify_empty_bins(min_hashes, empty_bins)
        bits = ((min_hashes >> _POSITION_BITS) * _BIN_FACTORS >> 62).astype(np.uint8)
        sketches[rows] = (
            np.packbits(np.hstack([bits & 2, bits & 1])).view(np.int64).reshape(-1, 4)
        )
        row, band = np.nonzero(lengths[rows, None] > _EXCERPTS_FROM)
        bands = min_hashes.reshape(len(texts), -1, N_BANDS)
        if len(row):
            anchors = zip(
                row.tolist(), (min_hashes[row, band] & _POSITION_MASK).tolist()
            )
            excerpts = [
                texts[i][max(pos - _HALF_EXCERPT, 0) : pos + _HALF_EXCERPT]
                for i, pos in anchors
            ]
            excerpt_hashes = _min_hash_per_bin(excerpts)
            bins = (
                np.arange(0, excerpt_hashes.size, N_BANDS).reshape(len(row), -1)
                + band[:, None]
            )
            grams = excerpt_hashes.take(bins)
            grams[grams == _EMPTY_BIN] = _densify_empty_bins(
                excerpt_hashes, bins[grams == _EMPTY_BIN]
            )
            cells = (grams & _POSITION_MASK) // _CELL_CHARS
            grams[:, -1] = (cells[:, 1] << 8 | cells[:, 2]) << _POSITION_BITS
            bands[row, :, band] = grams
        keys[rows] = _keys(bands.transpose(1, 0, 2).copy())
    return keys, sketches


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bins where sketches differ: about ``96 * (1 - j)`` at Jaccard similarity ``j``."""
    a, b, c, d = (left ^ right).view(np.uint64).T
    return np.bitwise_count(a | c) + np.bitwise_count(b | d)


def _keys(min_hashes: np.ndarray) -> np.ndarray:
    key = np.arange(N_BANDS, dtype=np.uint64)
    positions = (min_hashes & _POSITION_MASK).astype(np.int32)
    for gram, position in zip(mix_hashes(min_hashes >> _POSITION_BITS), positions):
        key = mix_hashes(
            key + gram + (positions < position).sum(axis=0, dtype=np.uint8)
        )
    return key.view(np.int64) >> 32


def _min_hash_per_bin(lines: list[str]) -> np.ndarray:
    """Return the minimum hash per line and bin, with its n-gram's position in the low bits."""
    padding = "\n" * (_GRAM_CHARS - 1)
    lengths = np.fromiter(map(len, lines), np.int64)
    chars = np.frombuffer(padding.join(["", *lines, ""]).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(lengths + len(padding))
    bin_offsets = (np.arange(len(lines), dtype=np.int32) * _N_BINS).repeat(
        np.diff(offsets)
    )
    min_hashes = np.full((len(lines), _N_BINS), _EMPTY_BIN, np.uint64)
    for start in range(0, offsets[-1], _CACHED_GRAMS):
        hashes = window_hashes(
            chars[start : start + _CACHED_GRAMS + len(padding)], _GRAM_CHARS
        )
        bins = (hashes >> (64 - _BIN_BITS)).view(np.int64)
        bins += bin_offsets[start : start + _CACHED_GRAMS]
        hashes &= ~_POSITION_MASK
        hashes |= _CACHED_POSITIONS[: len(hashes)] + (start & _POSITION_MASK)
        np.minimum.at(min_hashes.ravel(), bins, hashes)
    # Convert positions from batch-relative to line-relative.
    min_hashes -= offsets[:-1, None].view(np.uint64) * (min_hashes != _EMPTY_BIN)
    return min_hashes


def _densify_empty_bins(min_hashes: np.ndarray, empty_bins: np.ndarray) -> np.ndarray:
    """Return a fill value for each empty bin (Shrivastava, 2017).

    Each empty bin copies the first non-empty bin in its own random probe order. As fewer bins
    remain unfilled, more probes are tried per iteration.
    """
    is_empty = min_hashes == _EMPTY_BIN
    sources = empty_bins.copy()
    pending = np.arange(len(empty_bins))
    n_probed = 0
    while len(pending):
        n_steps = max(_PROBES_PER_BATCH // len(pending), 1)
        probes = (
            _PROBE_ORDER[n_probed : n_probed + n_steps].take(
                empty_bins & (_N_BINS - 1), axis=1
            )
            ^ empty_bins
        )
        if n_steps > 1:
            probes = np.take_along_axis(
                probes, is_empty.take(probes).argmin(axis=0)[None], axis=0
            )
        sources[pending] = probes[0]
        remaining = np.flatnonzero(is_empty.take(probes[0]))
        pending = pending.take(remaining)
        empty_bins = empty_bins.take(remaining)
        n_probed = n_probed + n_steps
    return min_hashes.take(sources)
