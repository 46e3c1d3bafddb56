"""Vectorized bounded Levenshtein distance checks for pairs of strings.

Strings are passed as a flat code point array with ``offsets``. An edit inserts, deletes or substitutes one code point.
"""

import numpy as np

MAX_EDITS = 31
"""The largest edit distance whose diagonal band fits in a 64-bit word."""

_COMPARISON_OFFSETS = np.arange(32)


def bigram_parities(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit signature per string, which must be non-empty. Each bigram flips one bit; an edit flips at most 4."""
    hashes = (
        code_points * np.uint32(0x01000193) + np.roll(code_points, 1)
    ) * np.uint32(0x9E3779B1)
    bit_masks = np.uint64(1) << (hashes >> np.uint32(26))
    bit_masks[offsets[:-1]] = 0
    return np.bitwise_xor.reduceat(bit_masks, offsets[:-1])


def _common_run_length(
    code_points: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching characters from positions ``a`` and ``b``, scanning forward (1) or backward (-1)."""
    lengths = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    while len(active):
        steps = direction * (lengths[active, None] + _COMPARISON_OFFSETS)
        equal = code_points.take(
            a[active, None] + steps, mode="clip"
        ) == code_points.take(b[active, None] + steps, mode="clip")
        all_equal = equal.all(axis=1)
        lengths[active] += np.where(all_equal, equal.shape[1], equal.argmin(axis=1))
        active = active[all_equal & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def within_edit_distance(
    code_points: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of strings, indexed by ``left`` and ``right``, is within its ``max_edits``.

    Trims the common prefix and suffix, then runs Hyyrö's banded variant of Myers' bit-vector algorithm. A word holds
    the vertical deltas of the cells around the diagonal in one column of the edit matrix, and shifts down one row
    per column. The distance never decreases along the diagonal that ends in the last cell, so a pair is pruned
    as soon as that diagonal exceeds its limit.
    """
    a = offsets[left]
    a_end = offsets[left + 1]
    b = offsets[right]
    b_end = offsets[right + 1]
    length_diff = (a_end - a) - (b_end - b)
    min_length = np.minimum(a_end - a, b_end - b)
    prefix = _common_run_length(code_points, a, b, min_length, 1)
    a = a + prefix
    b = b + prefix
    b_end = b_end - _common_run_length(
        code_points, a_end - 1, b_end - 1, min_length - prefix, -1
    )

    radius = int(max_edits.max(initial=0))
    band = np.arange(-radius, radius + 1)
    bit_masks = np.uint64(1) << np.arange(2 * radius + 1, dtype=np.uint64)
    distance = np.abs(length_diff)
    pairs = np.arange(len(left))
    vert_neg = np.full(len(left), 2**radius - 1, np.uint64)
    vert_pos, column = ~vert_neg, 0
    while (
        is_active := (distance[pairs] <= max_edits[pairs])
        & (b[pairs] + column < b_end[pairs])
    ).any():
        pairs = pairs[is_active]
        vert_pos = vert_pos[is_active]
        vert_neg = vert_neg[is_active]
        matches = (
            code_points.take(a[pairs, None] + column + band, mode="clip")
            == code_points[b[pairs, None] + column]
        ) @ bit_masks
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        diag_shifted = diag_zero >> np.uint64(1)
        vert_pos = horiz_neg | ~(diag_shifted | horiz_pos)
        vert_neg = diag_shifted & horiz_pos
        distance[pairs] += diag_zero & bit_masks[radius + length_diff[pairs]] == 0
        column += 1
    return distance <= max_edits
