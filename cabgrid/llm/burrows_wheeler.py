"""Compute a capped longest common prefix (LCP) array from a Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), with early termination. The text is treated as
cyclic, so no sentinel byte needs to be reserved.
"""

import numpy as np

from cabgrid.llm.arrays import concat_ranges, run_starts


def _sort(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys`, and the sorted keys."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Sorting packed (key, index) integers is several times faster than argsort.
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array by prefix doubling, sorted on at least `depth` leading bytes."""
    keys = np.zeros(len(text), np.int64)
    key_bits = 32
    prefix_len = 4
    for shift in range(prefix_len):
        keys = (keys << 8) | np.roll(text, -shift)
    ranks = np.empty(len(text), np.int32)
    while True:
        order, sorted_keys = _sort(keys, key_bits)
        is_new_key = run_starts(sorted_keys)
        if prefix_len >= depth or is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key, dtype=np.int32)
        rank_bits = len(text).bit_length()
        keys = (ranks.astype(np.int64) << rank_bits) | np.roll(ranks, -prefix_len)
        key_bits = 2 * rank_bits
        prefix_len = 2 * prefix_len


def common_prefixes(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at `threshold`.

    The queue holds intervals of rotations that share a prefix. Each iteration extends these
    prefixes one byte to the left (backward search). If an extended interval ends at an unvisited
    boundary, that boundary's LCP is set and the interval is enqueued. Boundaries that are never
    visited separate rotations that share at least `threshold` bytes.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_new_byte = run_starts(bwt[order])
    # Per row: the LF mapping, and the previous and next rows with the same BWT byte.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size, dtype=np.int32)
    prev_occurrence[order] = np.where(is_new_byte, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(
        np.roll(is_new_byte, -1), size, np.roll(order, -1)
    )

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(threshold):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        # The extended intervals are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = lcp[ends] == threshold
        starts, ends = starts[unvisited], ends[unvisited]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]


def substring_ids(text: np.ndarray, length: int) -> np.ndarray:
    """Assign each position an ID. IDs match if and only if the next `length` bytes match."""
    order = suffix_array(text, length)
    ids = np.empty(len(text), np.int64)
    ids[order] = np.cumsum(common_prefixes(text[order - 1], length) < length)
    return ids
