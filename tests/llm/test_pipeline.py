"""Tests for individual corpus pipeline stages and end-to-end runs."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from cabgrid.llm import stages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_doc,
    documents,
    replace_words,
    make_numbered_docs,
    make_edge_case_docs,
    encode_without_special_tokens,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMN_NAMES = (
    "score",
    "rejected",
    "class_id",
    "kept",
    "removed",
    "size",
    "position",
    "ids",
)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, name, stage):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_docs()), *RESULT_COLUMN_NAMES
    )
    result = stage(spark, docs, "")
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(rows)
    assert all(row[column] == column for row in rows for column in RESULT_COLUMN_NAMES)
    assert {generate_text("long", 60_000), generate_text("no id", 70)} <= {
        row.text for row in rows
    }


def test_passage_removal_updates_n_chars_and_drops_emptied_documents(spark):
    passage = generate_text("passage", 60)
    docs = documents(
        spark, make_numbered_docs([f"é{passage}é", f"x{passage}è", passage, "", None])
    )
    rows = stages.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        ("é", 1),
        ("x", 1),
        ("", 0),
        (None, None),
    ]


def test_pipeline_removes_injected_defects_and_packs_clean_documents_intact(
    spark, tmp_path
):
    clean_docs = [
        make_doc(n, generate_text(n, 150), source=f"source{n % 2}") for n in range(60)
    ]
    passage = generate_text("passage", 60)
    dirty_docs = [
        make_doc(100, generate_text("foreign", 150, "zz"), None, "source0"),
        make_doc(101, clean_docs[0]["text"]),
        make_doc(102, replace_words(clean_docs[1]["text"], 70)),
        make_doc(103, f"{generate_text(103, 100)}.{passage}", source="source0"),
        make_doc(104, f"{generate_text(104, 100)}!{passage}", source="source0"),
    ]
    documents(spark, clean_docs + dirty_docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"), "cabgrid")
    existing_paths = set(checkpoint_dir.glob("*"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(set(checkpoint_dir.glob("*")) - existing_paths) == 1

    expected_texts = {row["doc_id"]: row["text"] for row in clean_docs}
    expected_texts |= {
        103: f"{generate_text(103, 100)}.",
        104: f"{generate_text(104, 100)}!",
    }
    assert all(
        row.doc_tokens
        == len(encode_without_special_tokens(expected_texts[row.doc_id])) + 1
        for row in pieces
    )
    sample_counts = Counter(row.doc_id for row in pieces if row.start == 0)
    assert all(sample_counts[doc_id] >= 1 for doc_id in (*range(0, 60, 2), 103, 104))
    assert (
        sample_counts.total() == pytest.approx(1.5 * len(expected_texts), abs=2)
        and max(sample_counts.values()) == 2
    )


def test_empty_input_returns_no_sequences_and_restores_spark_conf(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.conf.unset(stages.BATCH_SETTING)
    original_conf = spark.conf.getAll
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.getAll == original_conf
