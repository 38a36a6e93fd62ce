"""Tests for repeated passage removal against a brute-force sliding-window count."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabgrid.llm import queries
from cabgrid.llm.burrows_wheeler import common_prefixes, suffix_array
from cabgrid.llm.repeats import remove_repeats
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    make_numbered_docs,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir


def brute_force_remove_repeats(
    texts: list[str | None], min_length: int
) -> list[tuple[bytes, list]]:
    """Return the retained bytes and removed spans for each text."""
    contents = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [content[i : i + min_length] for i in range(len(content) - min_length + 1)]
        for content in contents
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for content, windows in zip(contents, windows_by_doc):
        repeat_mask = np.zeros(len(content), bool)
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeat_mask[start : start + min_length] = True
        runs = (
            list(run)
            for is_repeat, run in groupby(range(len(content)), repeat_mask.item)
            if is_repeat
        )
        retained = np.frombuffer(content, np.uint8)[~repeat_mask].tobytes()
        results.append((retained, [(run[0], run[-1] + 1) for run in runs]))
    return results


def assert_matches_brute_force(rows: list, min_length: int) -> None:
    actual = [(row.kept, list(map(tuple, row.removed))) for row in rows]
    assert actual == brute_force_remove_repeats([row.text for row in rows], min_length)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60), st.integers(1, 12)
)
def test_interval_expansion_computes_lcp_of_sorted_rotations(symbols, threshold):
    text = np.array(symbols, np.uint8)
    cyclic_text = bytes(symbols) * (threshold + 1)
    order = suffix_array(text, threshold)
    prefixes = [cyclic_text[offset : offset + threshold] for offset in order]
    assert prefixes == sorted(prefixes)
    expected_lcp = [0] + [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert common_prefixes(text[order - 1], threshold).tolist() == expected_lcp


def test_default_minimum_repeat_length_is_200_bytes(spark):
    long = generate_text("long", 60)[:200]
    short = generate_text("short", 60)[:199]
    texts = [
        f"<{long}>",
        f"({long})",
        f"<{short}>",
        f"({short})",
        long[:100],
        long[100:],
    ]
    rows = (
        remove_repeats(documents(spark, make_numbered_docs(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept.decode() for row in rows] == ["<>", "()", *texts[2:]]


def test_handles_edge_case_rows_and_intra_document_repeats(spark, many_tasks):
    passage = generate_text("passage", 60, "cc")
    texts = [
        "a" * 200,
        "b" * 201,
        "xyz" * 5000,
        f"{passage} and {passage}",
        f"я{passage}ю",
    ]
    docs = with_conflicting_columns(
        documents(spark, make_numbered_docs(texts) + make_edge_case_docs()),
        "kept",
        "REMOVED",
    )
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(texts) + len(make_edge_case_docs())
    assert_matches_brute_force(rows, 200)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_skewed_anchors_and_oversized_blocks_match_brute_force(
    spark, many_tasks, block_bytes
):
    rng = random.Random(1)
    base_text = generate_text("common", 30)
    texts = [
        "".join(rng.choices("ab", [1, 7], k=rng.randrange(200))) for _ in range(60)
    ]
    texts += [replace_words(base_text, rng.randrange(30)) for _ in range(150)]
    docs = documents(spark, make_numbered_docs(texts))
    assert_matches_brute_force(
        remove_repeats(docs, 34, block_bytes=block_bytes).collect(), 34
    )


def test_removes_large_periodic_text_as_single_span(spark):
    patterns = ("a", "word ", generate_text("paragraph", 150))
    texts = [f"<{pattern * (3_000_000 // len(pattern))}>" for pattern in patterns]
    rows = (
        remove_repeats(documents(spark, make_numbered_docs(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.removed) for row in rows] == [
        (b"<>", [(1, len(t) - 1)]) for t in texts
    ]


def test_optionally_removes_partial_utf8_character_with_passage(spark):
    docs = documents(spark, make_numbered_docs(["1abcdé", "2abcdè"]))
    assert {row.kept for row in remove_repeats(docs, 4, True).collect()} == {b"1", b"2"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_report_matches_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    docs = queries.read_documents(spark, data_dir).collect()
    expected = [
        (
            row.doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for row, (retained, spans) in zip(
            docs, brute_force_remove_repeats([row.text for row in docs], 200)
        )
        for size in [len(row.text.encode())]
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
