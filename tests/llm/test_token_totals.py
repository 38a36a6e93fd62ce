"""Tests for token counts against the tokenizer, and incremental totals against a full recount."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from cabgrid.llm import queries
from cabgrid.llm.frames import word_count
from cabgrid.llm.token_totals import (
    SCHEMA,
    TokenTotals,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from cabgrid.llm.tokenizer import ID_TYPE, Encoder, token_count, vocabulary_path
from tests.llm.support import (
    make_doc,
    documents,
    make_edge_case_docs,
    encode_without_special_tokens,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2028\u0301'sΣİé1.~",
    "'ll",
    "<|endoftext|>",
    "x" * 60,
    "The",
]


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_word_cache_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = Encoder(vocabulary_path(name))

    @settings(deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
                "".join
            )
        )
    )
    def assert_matches_tokenizer(texts):
        actual = encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == expected

    assert_matches_tokenizer()


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    def make_deltas(*rows, tokenizer="v1"):
        return insert_deltas(documents(spark, rows), tokenizer, word_count())

    unchanged = make_doc(1, "a b")
    to_delete = make_doc(2, "c", source="gone")
    to_update = make_doc(3, "d", lang=None)
    totals = TokenTotals(spark, str(tmp_path))
    totals.commit(
        make_deltas(unchanged, to_delete, to_update).union(
            make_deltas(unchanged, tokenizer="v2")
        ),
        0,
    )
    totals.commit(delete_deltas(make_deltas(to_delete)), 1)
    totals.commit(
        update_deltas(make_deltas(to_update), make_deltas(make_doc(3, "d e f"))), 2
    )
    assert_same_rows(
        totals.read(), [("web", "aa", "v1", 2, 8, 5), ("web", "aa", "v2", 1, 3, 2)]
    )


def test_commits_batch_exactly_once_despite_failures_and_replays(spark, tmp_path):
    deltas = insert_deltas(documents(spark, [make_doc(1, "a b")]), "v1", word_count())
    failing_deltas = deltas.withColumn(
        "n_docs", raise_error("failed for the test").cast("long")
    )
    TokenTotals(spark, str(tmp_path)).commit(deltas, 0)
    totals = TokenTotals(spark, str(tmp_path))
    totals.commit(failing_deltas, 0)
    with pytest.raises(PySparkException):
        totals.commit(failing_deltas, 1)
    with pytest.raises(ValueError, match="came before"):
        totals.commit(deltas, 2)
    totals.commit(deltas, 1)
    totals.commit(deltas, 1)
    assert_same_rows(totals.read(), [("web", "aa", "v1", 2, 6, 4)])


def test_streaming_deltas_update_totals(spark, tmp_path):
    insert_deltas(
        documents(spark, [make_doc(1, "a")] * 2), "v1", word_count()
    ).write.parquet(f"{tmp_path}/in")
    totals = TokenTotals(spark, f"{tmp_path}/totals")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in").writeStream
    writer = stream.foreachBatch(totals.commit).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{tmp_path}/progress").awaitTermination()
    assert_same_rows(totals.read(), [("web", "aa", "v1", 2, 2, 2)])


def test_rollup_counts_edge_case_rows_and_distinguishes_null_keys_from_subtotals(
    spark, tmp_path
):
    token_count_col = token_count(spark, vocabulary_path(queries.VOCABULARY))
    totals = TokenTotals(spark, str(tmp_path))
    totals.commit(insert_deltas(documents(spark, []), "v1", token_count_col), 0)
    assert totals.rollup().collect() == []
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_docs()), "tokenizer", "n_tokens"
    )
    totals.commit(insert_deltas(docs, "v1", token_count_col), 1)
    null_key_rows = {
        row.level: row for row in totals.rollup().collect() if row[:2] == (None, None)
    }
    counts = {level: row.n_docs for level, row in null_key_rows.items()}
    assert counts == {
        "source_lang": 2,
        "source": 2,
        "lang": 2,
        "total": len(make_edge_case_docs()),
    }
    assert null_key_rows["total"].n_tokens == sum(
        len(encode_without_special_tokens(row["text"])) for row in make_edge_case_docs()
    )


def test_token_rollup_adds_exact_counts_once_per_batch(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    expected = Counter()
    for row in queries.read_documents(spark, data_dir).collect():
        expected[row.source, row.lang] += 2 * len(
            encode_without_special_tokens(row.text)
        )
    for batch_id in (0, 0, 1):
        totals = queries.token_rollup(spark, data_dir, str(tmp_path), batch_id)
    rows = totals.filter("level = 'source_lang'").collect()
    assert {row[:2]: row.n_tokens for row in rows} == expected
