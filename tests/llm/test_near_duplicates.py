"""Tests for weighted MinHash signatures and near-duplicate classes against all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cabgrid.llm import darts, queries
from cabgrid.llm.components import component_roots, merge_components
from cabgrid.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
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


def weighted_shingles(text: str) -> Counter:
    words = text.encode().lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def brute_force_duplicate_classes(texts: dict[int, str]) -> list[tuple]:
    shingles = {doc_id: weighted_shingles(text) for doc_id, text in texts.items()}
    classes = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = (shingles[left] & shingles[right]).total()
        if overlap >= (0.8 - 1e-9) * (
            shingles[left].total() + shingles[right].total() - overlap
        ):
            merged = classes[left] | classes[right]
            classes.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(members), len(members)) for doc_id, members in classes.items()]


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (30, 0.1), (30, 9), (20_000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    element_ids = np.sort(rng.integers(0, 2**63, elements).astype(np.uint64))
    pair = [
        darts.WeightedSet(element_ids, scale * rng.random(elements)) for _ in range(2)
    ]
    left, right = darts.signatures(pair, 4000)
    assert (left == right).mean() == pytest.approx(
        darts.weighted_jaccard(*pair), abs=0.03
    )
    assert (darts.signatures(pair[1:], 4000)[0] == right).all()


def test_shuffled_path_and_star_form_two_connected_components(spark, many_tasks):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 130)), (7, 7)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in (*range(101, 130), 200)
    ]
    assert_same_rows(
        component_roots(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_merging_components_updates_roots_of_all_members(spark):
    roots = spark.createDataFrame(
        [(5, 2), (6, 2), (7, 3), (9, 8)], "node long, root long"
    )
    edges = spark.createDataFrame([(2, 4), (4, 3), (3, 4), (1, 3)], "a long, b long")
    expected = [(node, 1) for node in range(2, 8)] + [(9, 8)]
    assert_same_rows(merge_components(roots, edges), expected)


@pytest.mark.parametrize("tile_bytes", [4000, 1 << 19])
def test_matches_brute_force_near_similarity_threshold(spark, many_tasks, tile_bytes):
    rng = random.Random(2)
    base_text = generate_text("base", 120)
    passage = generate_text("passage", 90)
    edit_positions = range(5, 120, 12)
    texts = [
        replace_words(base_text, *rng.sample(edit_positions, rng.randint(2, 6)))
        for _ in range(70)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(6, 40))}" for seed in range(50)
    ]
    docs = documents(spark, make_numbered_docs(texts))
    actual = near_duplicate_classes(docs, SimilarityConfig(tile_bytes=tile_bytes))
    expected = brute_force_duplicate_classes(dict(enumerate(texts)))
    assert 10 < len({class_id for _, class_id, _ in expected}) < 100
    assert_same_rows(actual.select("doc_id", "class_id", "class_size"), expected)


def test_threshold_is_inclusive_and_matching_ignores_case_and_spacing(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(part) for part in (words[:14], words[:12], words[15:29], words[15:26])
    ]
    docs = documents(spark, make_numbered_docs([*texts, "Two  words", "two\nWORDS"]))
    rows = near_duplicate_classes(docs).orderBy("doc_id").collect()
    assert [row.class_id for row in rows] == [0, 0, 2, 3, 4, 4]


def test_assigns_classes_to_edge_case_docs(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_docs()), "class_id")
    rows = near_duplicate_classes(docs).collect()
    assert_conflicting_columns_preserved(rows)
    singletons = [
        (doc_id, doc_id, 1)
        for doc_id in (9003, 9004, 9005, 9006, None, 9008, 9008, 9009)
    ]
    duplicates = [(doc_id, 9001, 3) for doc_id in (9001, 9002, None)] + [
        (9007, 9007, 2)
    ] * 2
    assert_same_rows(
        [(row.doc_id, row.class_id, row.class_size) for row in rows],
        singletons + duplicates,
    )


def test_deduplication_keeps_one_row_per_class(spark):
    text = generate_text("copied", 200)
    docs = with_conflicting_columns(
        documents(
            spark,
            make_numbered_docs([replace_words(text, 9), text, text])
            + make_edge_case_docs(),
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = (0, 9001, 9003, 9004, 9005, 9006, None, 9007, 9008, 9008, 9009)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_job_matches_brute_force_classes(spark):
    data_dir = sample_dir("sf0.001")
    texts = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.duplicate_classes(spark, data_dir), brute_force_duplicate_classes(texts)
    )
