"""Tests for source mixing: per-source targets, budget and output order."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from cabgrid.llm import queries, queries_sql
from cabgrid.llm.frames import word_count
from cabgrid.llm.mixing import cyclic_weights, expand_mix, plan_mix
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_doc,
    documents,
    make_edge_case_docs,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def make_equal_length_docs(spark, **counts):
    sources = enumerate(Counter(counts).elements())
    return documents(
        spark, [make_doc(doc_id, "word " * 10, source=name) for doc_id, name in sources]
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["b", None, "B", "", "🚕", "\uffff", "b"]
    docs = documents(spark, [make_doc(1, "", source=name) for name in names])
    weights = cyclic_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == {
        "": 3,
        "B": 1,
        "b": 2,
        "\uffff": 3,
        "🚕": 1,
        None: 2,
    }


def test_redistributes_excess_budget_and_interleaves_sources_proportionally(
    spark, many_tasks
):
    docs = make_equal_length_docs(spark, tiny=5, small=25, large=60, unwanted=10)
    weights = make_weights_df(
        spark, tiny=1.0, small=1.0, large=1.0, unwanted=0.0, absent=9.0
    )
    mix = (
        expand_mix(plan_mix(docs, weights, word_count(), 1.4, 2))
        .orderBy("position")
        .collect()
    )
    targets = {"tiny": 100, "small": 500, "large": 800}
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert [row.position for row in mix] == list(range(140))
    for source, target in targets.items():
        running_counts = accumulate(row.source == source for row in mix)
        assert all(
            abs(count - i * target / 1400) < 2
            for i, count in enumerate(running_counts, start=1)
        )
    first_epoch = [row.doc_id for row in mix if row.source == "large"][:60]
    assert sorted(first_epoch) == list(range(30, 90)) != first_epoch


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_equal_length_docs(spark, a=30, b=30)
    weights = make_weights_df(spark, a=1.0, b=2.0)

    def get_positions(df, seed: int) -> dict:
        plan = plan_mix(df, weights, col("n_chars"), 0.5, seed=seed)
        return dict(plan.select("doc_id", "positions").collect())

    assert (
        get_positions(docs.repartition(7), 0)
        == get_positions(docs, 0)
        != get_positions(docs, 1)
    )


def test_budget_above_epoch_limit_selects_all_edge_case_docs_with_words(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_docs()), "size", "taken", "target"
    )
    rows = plan_mix(docs, cyclic_weights(docs, [1]), word_count(), 5, 2).collect()
    assert len(rows) == len(make_edge_case_docs())
    assert_conflicting_columns_preserved(rows)
    assert all(
        row.taken == 2 * row.size == 2 * len((row.text or "").split()) for row in rows
    )


@pytest.mark.parametrize("rows", [[], [make_doc(1, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(docs, cyclic_weights(docs, [1]), word_count())
    assert [(row.target, row.taken) for row in plan.collect()] == [(0, 0)] * len(rows)


def test_job_meets_each_target_within_one_document(spark):
    data_dir = sample_dir("sf0.01")
    rows = queries.source_mix(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(data_dir, queries_sql.SOURCE_TARGETS)
    )
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
