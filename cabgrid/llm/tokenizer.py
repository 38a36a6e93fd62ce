"""Encode text as token ids using a `tokenizers` vocabulary file."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from cabgrid.llm.arrays import lengths_to_offsets, run_starts
from cabgrid.llm.frames import shared, text_bytes

ID_TYPE = np.dtype("<u4")
# Bytes of text per cache lookup, and the size above which the word cache is cleared.
LOOKUP_BYTES = 20 << 20
DICTIONARY_BYTES = 64 << 20
WORDS_PER_CALL = 256
WORD_SEPARATOR = b" ~ "
# Detects whether a tokenizer uses context across whitespace or emits tokens for it.
SPACING_PROBE = " It's  a test ,\n\nof 12 34\twords .\r\n'll \x0b\x0cÉnd "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary's path; `directory` defaults to the `TOKENIZER_DIR` env variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], f"{name}.json")


class Encoder:
    """Encodes UTF-8 texts as little-endian 32-bit token ids, without adding special tokens.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. Each word is
    then tokenized once and cached, which produces the same ids several times faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._mark = self._ids(WORD_SEPARATOR)
        probe = SPACING_PROBE.encode()
        per_word_ids = np.concatenate([self._ids(word) for word in probe.split()])
        self._by_word = len(self._mark) == 1 and np.array_equal(
            self._ids(probe), per_word_ids
        )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = [text.decode(errors="replace")]
        [encoding] = self._tokenizer.encode_batch_fast(
            decoded, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _ids_of_words(self, words: list[bytes]) -> pa.ListArray:
        """Tokenize words in one call, using a separator token to delimit each word's ids."""
        ids = self._ids(WORD_SEPARATOR.join([*words, b""]))
        separator_indices = (ids == self._mark).nonzero()[0]
        if len(separator_indices) != len(words):
            return pa.array(map(self._ids, words), self._word_ids.type)
        offsets = lengths_to_offsets(np.diff(separator_indices, prepend=-1) - 1).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, tokenizing and caching any new ones."""
        if self._words.nbytes + self._word_ids.nbytes > DICTIONARY_BYTES:
            self._forget()
        # Build the hash table from the input words rather than the cache, to keep it small.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = (
            input_indices >= 0
        ).nonzero()[0]
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + WORDS_PER_CALL]
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        new_ids = [self._ids_of_words(batch.to_pylist()) for batch in batches]
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, misses]),
            pa.concat_arrays([self._word_ids, *new_ids]),
        )
        return self._word_ids.take(cache_indices)

    def _encode_by_word(self, texts: pa.Array) -> Iterator[bytes]:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        dict_encoded = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary)
        word_indices = dict_encoded.indices
        for start, end in pairwise(word_lists.offsets.to_pylist()):
            yield ids.take(word_indices[start:end]).values.to_numpy().tobytes()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text, without truncation."""
        if not self._by_word:
            yield from (self._ids(text.as_py()).tobytes() for text in texts)
            return
        batch_ids = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // LOOKUP_BYTES
        )
        starts = run_starts(batch_ids).nonzero()[0].tolist()
        for start, end in pairwise([*starts, len(texts)]):
            yield from self._encode_by_word(texts[start:end])
            # Growing the cache reallocates it, and Arrow would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()


def token_count(spark: SparkSession, path: str) -> Column:
    """Return the token count of `text` using the vocabulary at `path`, or 0 for a null text."""
    encoder = shared(spark, Encoder(path))

    def count(texts: pa.Array) -> pa.Array:
        counts = [len(ids) // ID_TYPE.itemsize for ids in encoder.value.encode(texts)]
        return pa.array(counts, pa.int64())

    return arrow_udf(count, "long")(text_bytes())
