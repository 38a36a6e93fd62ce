"""Weighted word-shingle sets and their DartMinHash signatures.

Implements Christiani, "DartMinHash: fast sketching for weighted sets" (2020). Each element defines
a weight-rank plane, partitioned into unit-area regions. A region's hash determines the number and
position of its darts, so darts are consistent across sets. A dart hits a set if it lies below the
set's weight for that element. Each dart maps to one signature coordinate, which stores the minimum
rank of its hits. Two signatures then match in a coordinate with probability equal to the weighted
Jaccard similarity. For n elements and k coordinates, the cost is O(n + k log k) rather than O(nk).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from cabgrid.llm.arrays import GOLDEN_GAMMA, concat_ranges, mix64, window_hashes

# Poisson(1) CDF scaled to the uint64 range, used to map a region's hash to its dart count.
DART_COUNT_LIMITS = (
    np.cumsum([math.exp(-1) / math.factorial(num_darts) for num_darts in range(12)])
    * 2.0**64
).astype(np.uint64)


class WeightedSet(NamedTuple):
    """Distinct 64-bit elements in ascending order, with their positive weights."""

    elements: np.ndarray
    weights: np.ndarray


def shingle_set(text: bytes, width: int) -> WeightedSet:
    """Return the `width`-word shingles of a text, weighted by 1 + ln(count).

    Text is ASCII-lowercased and split on ASCII whitespace. Fewer than `width` words yield a single
    shingle, and no words yield an empty set.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = window_hashes(hashes, min(width, len(words))) if words else hashes
    elements, counts = np.unique(shingles, return_counts=True)
    return WeightedSet(elements, 1 + np.log(counts))


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the weighted Jaccard similarity: sum(min weights) / sum(max weights)."""
    _, left_idx, right_idx = np.intersect1d(left.elements, right.elements, True, True)
    overlap = np.minimum(left.weights[left_idx], right.weights[right_idx]).sum()
    return float(
        overlap and overlap / (left.weights.sum() + right.weights.sum() - overlap)
    )


def _split_seeds(
    seeds: np.ndarray, start: np.ndarray | int, counts: np.ndarray
) -> np.ndarray:
    """Derive `counts` child seeds from each seed, indexed consecutively from `start`."""
    child_indices = concat_ranges(start + 1, counts).view(np.uint64)
    return mix64(np.repeat(seeds, counts) + child_indices * GOLDEN_GAMMA)


def signatures(sets: Sequence[WeightedSet], size: int) -> np.ndarray:
    """Return each set's minimum dart rank in `size` coordinates, or infinity for an empty set."""
    weights = np.concatenate([s.weights for s in sets])
    # Split each element's weight into unit strips; the set covers each strip up to `heights`.
    strip_counts = np.ceil(weights).astype(np.int64)
    strip_seeds = _split_seeds(
        np.concatenate([s.elements for s in sets]), 0, strip_counts
    )
    heights = np.repeat(weights, strip_counts) - concat_ranges(0, strip_counts)
    set_sizes = [len(s.weights) for s in sets]
    set_ids = np.repeat(np.repeat(np.arange(len(sets)), set_sizes), strip_counts)

    total_weights = np.array([s.weights.sum() for s in sets])
    pending = total_weights > 0
    # Size the rank step so that most sets fill every coordinate in one iteration.
    rank_steps = np.ceil(
        size * (math.log(size) + 2) / np.where(pending, total_weights, 1)
    ).astype(int)
    min_ranks = np.full((len(sets), size), np.inf)
    rank_offsets = np.zeros_like(rank_steps)
    while pending.any():
        active = pending[set_ids].nonzero()[0]
        starts = rank_offsets[set_ids[active]]
        steps = rank_steps[set_ids[active]]
        region_seeds = _split_seeds(strip_seeds[active], starts, steps)
        counts = DART_COUNT_LIMITS.searchsorted(region_seeds)
        darts = _split_seeds(region_seeds, 0, counts)
        strip_idx = np.repeat(np.repeat(active, steps), counts)
        ranks = (
            np.repeat(concat_ranges(starts, steps), counts)
            + (darts >> np.uint64(11)) * 2.0**-53
        )
        height, coordinate = mix64(darts).view(np.uint32).reshape(-1, 2).T
        ranks[height * 2.0**-32 >= heights[strip_idx]] = np.inf
        np.minimum.at(
            min_ranks.reshape(-1), set_ids[strip_idx] * size + coordinate % size, ranks
        )
        pending &= np.isinf(min_ranks).any(axis=1)
        rank_offsets += rank_steps
    return min_ranks


def band_hashes(signature_rows: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal-sized LSH bands and hash each band."""
    banded = mix64(signature_rows.view(np.uint64)).reshape(
        len(signature_rows), num_bands, -1
    )
    return window_hashes(banded, banded.shape[-1])[..., 0].view(np.int64)
