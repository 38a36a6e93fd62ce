"""Character n-gram extraction and interpolated Kneser-Ney models backed by sorted hash arrays.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). Each n-gram is a row of code points: the context, then the predicted character.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabgrid.llm.arrays import lengths_to_offsets, concat_ranges, window_hashes

SPACE = ord(" ")
SLICE_CHARS = 1 << 20
# Every model ultimately backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16


class GramSlice(NamedTuple):
    """Dictionary-encoded n-grams of text chunks, in chunk order; `numbers` indexes `distinct`."""

    texts: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    distinct: np.ndarray


class GramReader:
    """Extracts n-grams of lowercased letters and marks, collapsing anything between to a space."""

    def __init__(self, order: int):
        self._order = order
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def _fold(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        normalized = self._folded[code_points]
        if normalized.all():
            return normalized
        for char in map(chr, np.unique(code_points[normalized == 0])):
            is_letter = unicodedata.category(char)[0] in "LM"
            self._folded[ord(char)] = ord(char.lower()[0]) if is_letter else SPACE
        return self._folded[code_points]

    def _symbols(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized symbols and the symbol count per chunk.

        Each chunk must be prefixed with the preceding n-gram.
        """
        starts = lengths_to_offsets(map(len, pieces))[:-1]
        symbols = self._fold("".join(pieces))
        keep_mask = symbols != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[concat_ranges(starts, np.full(len(starts), self._order))] = True
        return symbols[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)

    def _pieces(self, text: str) -> Iterator[str]:
        """Split a text into overlapping chunks that yield the same n-grams as the full text."""
        chunk = " " * self._order + text[:SLICE_CHARS]
        for start in range(SLICE_CHARS, len(text), SLICE_CHARS):
            yield chunk
            last_gram = self._symbols([chunk])[0][-self._order :]
            chunk = "".join(map(chr, last_gram)) + text[start : start + SLICE_CHARS]
        yield chunk + " "

    def _slice(self, text_indices: list[int], pieces: list[str]) -> GramSlice:
        symbols, sizes = self._symbols(pieces)
        offsets = concat_ranges(lengths_to_offsets(sizes)[:-1] + 1, sizes - self._order)
        hashes = window_hashes(symbols, self._order)[offsets]
        encoded = pa.array(hashes).dictionary_encode()
        gram_ids = encoded.indices.to_numpy()
        distinct_offsets = np.empty(len(encoded.dictionary), np.int64)
        distinct_offsets[gram_ids] = offsets
        distinct = symbols[distinct_offsets[:, None] + np.arange(self._order)]
        return GramSlice(
            np.array(text_indices), sizes - self._order, gram_ids, distinct
        )

    def read(self, texts: Iterable[str]) -> Iterator[GramSlice]:
        """Yield all n-grams of the texts in slices of bounded size, chunking large texts."""
        text_indices, chunks, size = [], [], 0
        for text_idx, text in enumerate(texts):
            for chunk in self._pieces(text):
                text_indices.append(text_idx)
                chunks.append(chunk)
                size += len(chunk)
                if size >= SLICE_CHARS:
                    yield self._slice(text_indices, chunks)
                    text_indices, chunks, size = [], [], 0
        if chunks:
            yield self._slice(text_indices, chunks)


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    return window_hashes(grams, grams.shape[1])[:, 0]


def sum_gram_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, sorted by hash, and the total count of each."""
    _, first_idx, inverse = np.unique(
        gram_hashes(grams), return_index=True, return_inverse=True
    )
    return grams[first_idx], np.bincount(inverse, counts).astype(np.int64)


@dataclass(frozen=True)
class HashArray:
    """Lookup table from n-gram to value, using binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, grams: np.ndarray, default: float) -> np.ndarray:
        keys = gram_hashes(grams)
        indices = np.minimum(self.hashes.searchsorted(keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class KneserNey:
    """A character language model estimated from positive counts of its highest-order n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        # One entry per order, lowest first: the discounted probability of each n-gram given its
        # context, and the backoff weight of each context.
        self._orders: list[tuple[HashArray, HashArray]] = []
        while grams.size:
            grams, counts = sum_gram_counts(grams, counts)
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
            context_hashes, context_idx = np.unique(
                gram_hashes(grams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs = HashArray(
                gram_hashes(grams), (counts - discount) / totals[context_idx]
            )
            backoffs = HashArray(
                context_hashes, discount * np.bincount(context_idx) / totals
            )
            self._orders.insert(0, (discounted_probs, backoffs))
            # Lower orders use continuation counts (distinct preceding characters), not raw counts.
            grams, counts = grams[:, 1:], np.ones(len(grams))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probs = np.full(len(grams), 1 / ALPHABET_SIZE)
        for order, (discounted_probs, backoffs) in enumerate(self._orders, start=1):
            suffixes = grams[:, -order:]
            probs = (
                discounted_probs.get(suffixes, 0)
                + backoffs.get(suffixes[:, :-1], 1) * probs
            )
        return -np.log2(probs)
