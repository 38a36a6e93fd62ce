"""Tests for Kneser-Ney models against a reference, and for language ID on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest

from cabgrid.llm import kneser_ney, queries
from cabgrid.llm.kneser_ney import ALPHABET_SIZE, GramReader, KneserNey
from cabgrid.llm.language import identify_languages, train_language_model
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_doc,
    documents,
    make_numbered_docs,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_dir

KNOWN_LANGUAGES = ("aa", "bb", "cc")


def encode_ngrams(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def extract_ngram_strings(texts: list[str], order: int) -> list[str]:
    batches = GramReader(order).read(texts)
    return [
        "".join(map(chr, ngram))
        for batch in batches
        for ngram in batch.distinct[batch.numbers]
    ]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(key[1:] for key in counts), ngram[1:]
    )
    context_counts = [count for key, count in counts.items() if key[:-1] == ngram[:-1]]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    mass = (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    )
    return mass / sum(context_counts) if context_counts else lower_order_prob


def make_labelled_docs(count: int, num_words: int, seed: str) -> list[dict]:
    return [
        make_doc(
            n,
            generate_text((seed, n), num_words, KNOWN_LANGUAGES[n % 3]),
            KNOWN_LANGUAGES[n % 3],
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(
            documents(spark, make_labelled_docs(150, 80, "a") + make_edge_case_docs())
        )
    )


def test_normalizes_text_to_lowercase_letters_and_single_spaces():
    assert extract_ngram_strings(["Éa, 12 b", "", "?", "c"], 3) == [
        *("  é", " éa", "éa ", "a b", " b "),
        *("  c", " c "),
    ]


def test_text_longer_than_slice_is_not_truncated(monkeypatch):
    monkeypatch.setattr(kneser_ney, "SLICE_CHARS", 4)
    assert (
        "".join(extract_ngram_strings(["abcdefghij"], 1)).replace(" ", "")
        == "abcdefghij"
    )


@pytest.mark.parametrize("order", [1, 2, 4])
@pytest.mark.parametrize("slice_chars", [1, 3, 7])
def test_ngrams_are_independent_of_slice_size(monkeypatch, order, slice_chars):
    texts = [
        generate_text("cut", 30),
        "",
        "12 + 34",
        "  İki ...... 1234567890 Wörter, ΟΔΟΣ!   ",
        "a",
    ]
    expected = extract_ngram_strings(texts, order)
    monkeypatch.setattr(kneser_ney, "SLICE_CHARS", slice_chars)
    assert extract_ngram_strings(texts, order) == expected


def test_probabilities_match_reference_and_sum_to_one():
    counts = Counter(extract_ngram_strings([generate_text("model", 60)], 3))
    model = KneserNey(encode_ngrams(counts), np.array(list(counts.values())))
    query_ngrams = [*list(counts)[:20], "kaq", "qqa", "qka", "жжж"]
    expected = [
        -math.log2(reference_probability(counts, ngram)) for ngram in query_ngrams
    ]
    assert model.bits(encode_ngrams(query_ngrams)) == pytest.approx(expected)
    all_continuations = encode_ngrams(f"ka{chr(code)}" for code in range(ALPHABET_SIZE))
    assert np.exp2(-model.bits(all_continuations)).sum() == pytest.approx(1)


def test_known_languages_are_recognized_and_unknown_ones_rejected(spark, model):
    unknown_lang_docs = [
        make_doc(0, generate_text("foreign", 80, "zz"), None),
        make_doc(1, "出租车司机 " * 20, None),
    ]
    docs = documents(
        spark,
        make_labelled_docs(60, 5, "b")
        + make_labelled_docs(30, 200, "c")
        + unknown_lang_docs,
    )
    for row in identify_languages(docs, model).collect():
        assert (
            row.lang_pred == row.lang if row.lang else row.lang_pred in KNOWN_LANGUAGES
        )
        assert row.rejected == (row.lang is None) == (row.score < 0.5)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text('start', 3000, 'aa')} {generate_text('rest', 30_000, 'bb')}"
    assert (
        identify_languages(documents(spark, [make_doc(1, text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_docs()), "score", "lang_pred"
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(make_edge_case_docs())
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and (row.lang_pred in KNOWN_LANGUAGES) == has_letter
        assert has_letter or (row.lang_pred, row.score, row.rejected) == (
            "und",
            0,
            True,
        )


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(
        spark, [make_doc(1, "same text", "yy"), make_doc(2, "same text", "xx")]
    )
    rows = identify_languages(docs, train_language_model(docs)).collect()
    assert [(row.lang_pred, round(row.score, 3)) for row in rows] == [("xx", 0.5)] * 2


def test_pruned_model_identifies_all_languages(spark):
    docs = documents(spark, make_labelled_docs(60, 80, "d"))
    predictions = identify_languages(docs, train_language_model(docs, max_grams=300))
    assert all(row.lang_pred == row.lang for row in predictions.collect())


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_docs = documents(spark, [])
    model = train_language_model(empty_docs)
    assert identify_languages(empty_docs, model).collect() == []
    rows = identify_languages(
        documents(spark, make_numbered_docs(["abc", "1"])), model
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
    ]


def test_job_is_accurate_on_held_out_split(spark):
    data_dir = sample_dir("sf0.01")
    true_labels = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert len(rows) > len(true_labels) / 4
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) > 0.99
    assert np.mean([row.rejected for row in rows]) < 0.01
