"""String similarity checks based on bounded edit distance."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from cutline.llm.arrays import lengths_to_offsets, iter_row_slices

_ANCHOR_CHARS = 12
_MIN_COLUMNS = 64
_MAX_FULL_ALIGNMENT_CHARS = 1 << 14
_MAX_BATCH_ALIGNMENT_CHARS = 1 << 12
_MAX_UNANCHORED_CHARS = 1 << 11
_BITS_PER_BATCH = 1 << 15
_CHARS_PER_BATCH = 1 << 16
_COLUMNS_PER_BATCH = 32
_NARROW_BAND_WIDTH = 31
_N_CHAR_CLASSES = 64


def are_similar(first: str, second: str, min_percent: int) -> bool:
    """Return whether edit similarity, relative to the longer string, is at least ``min_percent``.

    The result is exact. Edit distance takes quadratic time, so cheaper alignments are tried first.
    These give upper bounds, so they can accept a pair but never reject one.
    """
    max_length = max(len(first), len(second))
    max_edits = max_length * (100 - min_percent) // 100
    if abs(len(first) - len(second)) > max_edits:
        return False
    if _edit_distance_upper_bound(first, second) <= max_edits:
        return True
    n_parts = -(-max_length // _MAX_FULL_ALIGNMENT_CHARS)
    distances = map(edit_distance, _parts(first, n_parts), _parts(second, n_parts))
    if max_edits > _MAX_FULL_ALIGNMENT_CHARS and all(
        cost <= max_edits for cost in accumulate(distances)
    ):
        return True
    return edit_distance(first, second, max_edits) <= max_edits


def _parts(text: str, n_parts: int) -> list[str]:
    return [
        text[len(text) * i // n_parts : len(text) * (i + 1) // n_parts]
        for i in range(n_parts)
    ]


def edit_distance(first: str, second: str, limit: int | None = None) -> int:
    """Return the Levenshtein distance, or ``limit + 1`` if it exceeds ``limit``.

    Runs the bit-vector algorithm of Myers (1999) on a sliding window of rows, which follows the
    band of diagonals reachable within the limit (Ukkonen, 1985). ``vp``/``vn`` and ``hp``/``hn``
    are the positive/negative vertical and horizontal deltas; ``d0`` marks zero diagonal deltas.
    """
    shorter, longer = sorted(_strip_common_affixes(first, second), key=len)
    limit = len(longer) if limit is None else limit
    distance = length_diff = len(longer) - len(shorter)
    slack = (limit - length_diff) // 2
    step = max(_MIN_COLUMNS, limit // 16)
    char_masks: dict[str, int] = {}
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(shorter), step):
        if distance > limit:
            break
        stop = min(start + step, len(shorter))
        n_dropped = max(start - slack - top, 0)
        top_distance = top_distance + _distance_delta(vp, vn, n_dropped)
        top = top + n_dropped
        new_chars = longer[bottom : stop + length_diff + slack]
        n_retained = bottom - top
        char_masks = {char: bits >> n_dropped for char, bits in char_masks.items()}
        for char, bits in _char_position_masks(new_chars).items():
            char_masks[char] = char_masks.get(char, 0) | bits << n_retained
        bottom += len(new_chars)
        row_mask = (1 << bottom - top) - 1
        vp = vp >> n_dropped | row_mask >> n_retained << n_retained
        vn = vn >> n_dropped
        for char in shorter[start:stop]:
            match_mask = char_masks.get(char, 0)
            d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | row_mask ^ (d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | row_mask ^ (d0 | hp)) & row_mask
            vn = hp & d0 & row_mask
        top_distance += stop - start
        # This cell is a lower bound: it shares the final cell's diagonal, and distances never
        # decrease along a diagonal.
        distance = top_distance + _distance_delta(vp, vn, stop + length_diff - top)
    return min(distance, limit + 1)


def are_similar_batch(
    texts: list[str], others: list[str], min_percent: int, are_likely: bool = False
) -> np.ndarray:
    """Evaluate ``are_similar`` for many pairs, aligning all but the longest in batches.

    Set ``are_likely`` when the pairs are expected to be similar. A narrow band is then tried
    first, which can accept a pair but never reject one.
    """

    def select_pairs(indexes: np.ndarray) -> list[list[str]]:
        return [[side[i] for i in indexes.tolist()] for side in (texts, others)]

    max_lengths = np.maximum(_lengths(texts), _lengths(others))
    max_edits = max_lengths * (100 - min_percent) // 100
    is_similar = np.zeros(len(texts), bool)
    is_oversized = max_lengths > _MAX_BATCH_ALIGNMENT_CHARS
    for i in np.flatnonzero(is_oversized):
        is_similar[i] = are_similar(texts[i], others[i], min_percent)
    for i in np.flatnonzero(~is_oversized & (max_lengths > _MAX_UNANCHORED_CHARS)):
        is_similar[i] = _edit_distance_upper_bound(texts[i], others[i]) <= max_edits[i]
    if are_likely:
        pending = np.flatnonzero(~is_oversized & ~is_similar)
        is_similar[pending] = _fits_narrow_band(
            *select_pairs(pending), max_edits[pending]
        )
    pending = np.flatnonzero(~is_oversized & ~is_similar)
    is_similar[pending] = (
        edit_distances(*select_pairs(pending), max_edits[pending]) <= max_edits[pending]
    )
    return is_similar


def edit_distances(
    texts: str | Sequence[str], others: Sequence[str], limits: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``edit_distance`` element-wise, or from a single string to each of ``others``."""
    texts = [texts] * len(others) if isinstance(texts, str) else texts
    limits = np.maximum(_lengths(texts), _lengths(others)) if limits is None else limits
    return np.minimum(_banded_edit_distances(texts, others, limits, limits), limits + 1)


def _fits_narrow_band(
    texts: list[str], others: list[str], limits: np.ndarray
) -> np.ndarray:
    """Return whether each pair, minus common affixes, aligns within its limit in a narrow band."""
    for _ in ("start", "end"):
        prefix_lengths = _common_prefix_lengths(texts, others)
        texts, others = (
            [s[n:][::-1] for s, n in zip(side, prefix_lengths)]
            for side in (texts, others)
        )
    fits = np.maximum(_lengths(texts), _lengths(others)) <= limits
    length_diffs = abs(_lengths(texts) - _lengths(others))
    pending = np.flatnonzero(~fits & (length_diffs <= _NARROW_BAND_WIDTH))
    texts, others = ([side[i] for i in pending.tolist()] for side in (texts, others))
    band_widths = np.minimum(length_diffs + _NARROW_BAND_WIDTH // 2, limits)[pending]
    fits[pending] = (
        _banded_edit_distances(texts, others, limits[pending], band_widths)
        <= limits[pending]
    )
    return fits


def _common_prefix_lengths(texts: list[str], others: list[str]) -> list[int]:
    lengths = np.minimum(_lengths(texts), _lengths(others))
    prefix_lengths = []
    for batch in iter_row_slices(lengths_to_offsets(lengths), _CHARS_PER_BATCH):
        # Append a different sentinel to each side so the mismatch search stops at the pair's end.
        codes, other_codes = (
            _to_code_points(
                "".join(
                    [
                        s[:n] + sentinel
                        for s, n in zip(side[batch], lengths[batch].tolist())
                    ]
                )
            )
            for side, sentinel in ((texts, "a"), (others, "b"))
        )
        mismatches = (codes != other_codes).tobytes()
        prefix_lengths += [
            mismatches.find(1, offset) - offset
            for offset in lengths_to_offsets(lengths[batch] + 1)[:-1].tolist()
        ]
    return prefix_lengths


def _banded_edit_distances(
    texts: Sequence[str],
    others: Sequence[str],
    limits: np.ndarray,
    band_widths: np.ndarray,
) -> np.ndarray:
    """Return each pair's best alignment cost within its band, or some value above its limit."""
    pairs = [(a, b) if len(a) <= len(b) else (b, a) for a, b in zip(texts, others)]
    distances = abs(_lengths(texts) - _lengths(others))
    pending = np.argsort(-band_widths)
    pending = pending[(distances <= limits)[pending]]
    while len(pending):
        n_lanes = _BITS_PER_BATCH // _lane_bits(band_widths[pending[0]]) + 1
        batch, pending = pending[:n_lanes], pending[n_lanes:]
        shorter, longer = zip(*(pairs[i] for i in batch.tolist()))
        distances[batch] = _align_bit_parallel(
            shorter, longer, limits[batch], band_widths[batch]
        )
    return distances


def _lengths(texts: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def _lane_bits(limit: int) -> int:
    """Return a byte-aligned width for the diagonals within ``limit``, plus a carry guard bit."""
    return max((int(limit) + 1) // 8 + 1, 2) * 8


def _align_bit_parallel(
    shorter: Sequence[str],
    longer: Sequence[str],
    limits: np.ndarray,
    band_widths: np.ndarray,
) -> np.ndarray:
    """Align pairs by packing their diagonal bands (Hyyrö, 2003) into lanes of one bit vector.

    All strings are padded with the same character, since a common suffix does not change the
    distance. A pair's lane is released soon after it is fully aligned or exceeds its limit.
    """

    def to_bit_vector(packed: np.ndarray) -> int:
        return int.from_bytes(packed, "little")

    def to_byte_array(bits: int, n_bytes: int) -> np.ndarray:
        return np.frombuffer(bits.to_bytes(n_bytes, "little"), np.uint8)

    lengths = _lengths(shorter)
    distances = _lengths(longer) - lengths
    slacks = (band_widths - distances) // 2
    n_columns = int(lengths.max()) + _COLUMNS_PER_BATCH
    target_bits = slacks + distances
    # Leave room above each target bit so that its counter cannot overflow into the next lane.
    lane_width = _lane_bits(
        max(band_widths.max(), target_bits.max() + _COLUMNS_PER_BATCH.bit_length())
    )
    shifted = [" " * slack + text for slack, text in zip(slacks.tolist(), longer)]
    rows = _to_padded_code_points(shifted, n_columns + lane_width)
    columns = _to_padded_code_points(shorter, n_columns)
    bit = np.arange(lane_width)
    is_row = np.tile(bit < lane_width - 1, (len(limits), 1))
    is_above = bit < slacks[:, None]
    initial_masks = [is_row, bit == target_bits[:, None], is_row & ~is_above, is_above]
    state = np.packbits(initial_masks, axis=2, bitorder="little")
    lanes = np.arange(len(limits))
    stop = 0
    while len(lanes):
        row_mask, target_mask, vp, vn = map(to_bit_vector, state)
        byte_idx, shift = np.divmod(
            np.arange(len(lanes)) * lane_width + target_bits[lanes], 8
        )
        costs = distances[lanes]
        max_costs = limits[lanes]
        ends = lengths[lanes]
        while 8 * np.count_nonzero(
            is_active := (costs <= max_costs) & (ends > stop)
        ) > 7 * len(lanes):
            start = stop
            stop = stop + _COLUMNS_PER_BATCH
            packed_counts = 0
            match_masks = _build_match_masks(
                rows[lanes, start : stop + lane_width - 1], columns[lanes, start:stop]
            )
            for match_mask in map(to_bit_vector, match_masks):
                d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & row_mask
                hp = vn | row_mask ^ (d0 | vp)
                d0_shifted = d0 >> 1
                vp = (vp & d0 | row_mask ^ (d0_shifted | hp)) & row_mask
                vn = d0_shifted & hp
                packed_counts += d0 & target_mask
            # Each lane's counter starts at its target bit and holds the number of zero-cost steps
            # along the final cell's diagonal.
            counts = np.ndarray(
                state[0].size,
                "<u2",
                to_byte_array(packed_counts, state[0].size + 1),
                0,
                (1,),
            )
            costs += _COLUMNS_PER_BATCH - (counts[byte_idx] >> shift) % (
                2 * _COLUMNS_PER_BATCH
            )
        distances[lanes] = costs
        for row, bits in (2, vp), (3, vn):
            state[row] = to_byte_array(bits, state[0].size).reshape(len(lanes), -1)
        state = state.compress(is_active, axis=1)
        lanes = lanes[is_active]
    return distances


def _build_match_masks(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Build a packed mask per column marking each lane's matching rows, from that column's index on.

    NumPy is only fast along the last axis, so the short diagonal axis is placed first.
    """
    rows, width = rows.T.copy(), rows.shape[1] - columns.shape[1] + 1
    strides = len(columns) * rows.itemsize, rows.itemsize
    diagonals = np.ndarray((width, columns.size), rows.dtype, rows, strides=strides)
    flags = np.equal(diagonals, columns.T.ravel(), order="C").view(np.uint64)
    flag_groups = flags.reshape(-1, 8, flags.shape[1])
    packed = np.einsum(
        "b,wbc->wc", 1 << np.arange(8, dtype=np.uint64), flag_groups
    ).view(np.uint8)
    return packed.T.copy().reshape(columns.shape[1], -1)


def _to_padded_code_points(texts: Sequence[str], length: int) -> np.ndarray:
    return _to_code_points("".join([text.ljust(length) for text in texts])).reshape(
        len(texts), length
    )


def _to_code_points(text: str) -> np.ndarray:
    """Return the code points of ``text`` in the smallest dtype that fits them."""
    try:
        return np.frombuffer(text.encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return codes.astype(np.min_scalar_type(codes.max()))


def character_counts(texts: Sequence[str]) -> np.ndarray:
    """Return a histogram of each text's characters over a fixed set of character classes."""
    encoded = (np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts)
    return np.array(
        [
            np.bincount(codes % _N_CHAR_CLASSES, minlength=_N_CHAR_CLASSES)
            for codes in encoded
        ]
    )


def edit_distance_lower_bound(
    counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return lower bounds on edit distance from character histograms.

    A single edit fixes at most one extra character and one missing character.
    """
    count_diffs = other_counts - counts
    return (abs(count_diffs).sum(axis=1) + abs(count_diffs.sum(axis=1))) // 2


def _char_position_masks(text: str) -> dict[str, int]:
    char_masks: dict[str, int] = {}
    for i, char in enumerate(text):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    return char_masks


def _distance_delta(vp: int, vn: int, n_rows: int) -> int:
    """Return the net change in distance over the first ``n_rows`` of the window."""
    row_mask = (1 << n_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _edit_distance_upper_bound(first: str, second: str) -> int:
    """Return a cheap upper bound by recursively splitting both strings at shared anchors."""
    first, second = _strip_common_affixes(first, second)
    for fraction in (
        (0.5, 0.3, 0.7) if min(len(first), len(second)) >= 2 * _ANCHOR_CHARS else ()
    ):
        anchor_pos = int(fraction * len(first))
        max_shift = abs(len(first) - len(second)) + len(first) // 16
        match_pos = second.find(
            first[anchor_pos : anchor_pos + _ANCHOR_CHARS],
            max(anchor_pos - max_shift, 0),
        )
        if 0 <= match_pos <= anchor_pos + max_shift:
            prefix_cost = _edit_distance_upper_bound(
                first[:anchor_pos], second[:match_pos]
            )
            return prefix_cost + _edit_distance_upper_bound(
                first[anchor_pos:], second[match_pos:]
            )
    return max(map(len, _strip_common_affixes(first, second)))


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    for _ in ("start", "end"):
        length = min(len(first), len(second))
        diff_bits = _text_to_int(first[:length]) ^ _text_to_int(second[:length])
        prefix_length = length - (diff_bits.bit_length() + 31) // 32
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def _text_to_int(text: str) -> int:
    return int.from_bytes(text.encode("utf-32-be", "surrogatepass"))
