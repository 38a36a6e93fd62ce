"""Tests for the sum-of-squares packing heuristic and lossless sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cabgrid.llm import packing, queries
from cabgrid.llm.packing import OpenWindows, Piece, pack, pack_sequences
from cabgrid.llm.tokenizer import ID_TYPE, vocabulary_path
from tests.llm.support import (
    make_doc,
    documents,
    make_edge_case_docs,
    encode_without_special_tokens,
    with_conflicting_columns,
)
from tests.support import sample_dir


def counting(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, np.arange(length, dtype=ID_TYPE).tobytes())


def collect_packed_sequences(docs, **options) -> list:
    return pack_sequences(
        docs, vocabulary_path(queries.VOCABULARY), **options
    ).collect()


@given(st.lists(st.integers(1, 12), max_size=80))
def test_placement_minimizes_sum_of_squares(lengths):
    windows, level_counts = OpenWindows(12), Counter()

    def simulate_placement(level: int, length: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + length] if level + length < 12 else [])
        )

    for length in lengths:
        candidates = [level for level in (0, *level_counts) if level + length <= 12]
        best = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert windows.best_level(length) == best
        windows.place(counting(0, length))
        level_counts = simulate_placement(best, length)


@given(st.lists(st.integers(1, 80), max_size=40), st.integers(0, 32))
def test_packs_each_token_once_with_at_most_one_underfilled_window(lengths, max_gap):
    windows = list(pack(map(counting, range(len(lengths)), lengths), 32, max_gap))
    window_sizes = [sum(piece.length for piece in window) for window in windows]
    assert (
        all(0 < size <= 32 for size in window_sizes)
        and sum(32 - n > max_gap for n in window_sizes) <= 1
    )
    reconstructed = defaultdict(bytes)
    for piece in sorted(piece for window in windows for piece in window):
        assert (
            piece.start * ID_TYPE.itemsize == len(reconstructed[piece.doc_id])
            and piece.length
        )
        reconstructed[piece.doc_id] += piece.ids
    assert list(reconstructed.values()) == [
        counting(0, length).ids for length in lengths
    ]


def test_flushes_window_at_open_window_limit(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_WINDOWS", 10)
    stream = (
        counting(doc_id, random.Random(doc_id).randint(60, 70))
        for doc_id in range(1000)
    )
    next(pack(stream, 100, 0))
    assert next(stream).doc_id == 10


def test_packs_all_edge_case_rows(spark):
    rows = collect_packed_sequences(
        with_conflicting_columns(
            documents(spark, make_edge_case_docs()), "ids", "sequence_id"
        ),
        capacity=100,
    )
    assert len({row.sequence_id for row in rows}) == len(rows)
    actual = Counter(
        (piece.doc_id, piece.start + index, int(token))
        for row in rows
        for piece in row.pieces
        for index, token in enumerate(
            np.frombuffer(row.ids, ID_TYPE)[piece.offset :][: piece.length]
        )
    )
    assert actual == Counter(
        (row["doc_id"], index, token)
        for row in make_edge_case_docs()
        for index, token in enumerate([*encode_without_special_tokens(row["text"]), 2])
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    for num_words, size in ((3, 4), (4, 16)):
        [row] = collect_packed_sequences(
            documents(spark, [make_doc(1, "a " * num_words)]), capacity=16, pad_id=9
        )
        expected = [
            *encode_without_special_tokens("a") * num_words,
            2,
            *[9] * (size - num_words - 1),
        ]
        assert np.frombuffer(row.ids, ID_TYPE).tolist() == expected


def test_empty_input_returns_no_sequences(spark):
    assert collect_packed_sequences(documents(spark, [])) == []


def test_packed_pieces_cover_all_tokens_with_little_padding(spark):
    data_dir = sample_dir("sf0.001")
    docs = queries.read_documents(spark, data_dir).collect()
    tokens_by_doc = {
        row.doc_id: np.array([*encode_without_special_tokens(row.text), 2], ID_TYPE)
        for row in docs
    }
    sequence_lengths = Counter()
    packed_counts = Counter()
    for piece in queries.packed_pieces(spark, data_dir).orderBy("offset").collect():
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )
        sequence_lengths[piece.sequence_id] += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 4096
        and len(sequence_lengths) <= sequence_lengths.total() / 4096 + 2
    )
