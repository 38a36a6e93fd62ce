"""Tests for shard balance, slot assignment and cross-shard links."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import col

from cabgrid.llm import queries
from cabgrid.llm.sharding import ShardingConfig, assign_shards, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_docs,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    counts = list(map(len, slots_by_shard))
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_label_propagation_colocates_communities(spark, many_tasks):
    rng = random.Random(3)
    communities = [range(start, start + 8) for start in range(0, 160, 8)]
    pairs = [
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.6
    ]
    links = spark.createDataFrame(
        [*pairs, (0, None), (1, 999)], "doc_id long, other_id long"
    )
    docs = documents(spark, make_numbered_docs(map(str, range(241))))

    def count_cross_shard_links(passes: int) -> int:
        rows = assign_shards(docs, ShardingConfig(4, passes), links=links).collect()
        assert_shards_balanced_and_contiguous(rows, 4)
        shard_by_doc = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_doc[left] != shard_by_doc[right] for left, right in pairs)

    baseline_cut, first_pass_cut, final_cut = map(count_cross_shard_links, (0, 1, 5))
    assert final_cut < first_pass_cut < baseline_cut and final_cut < baseline_cut / 5


def test_oversized_group_fills_one_shard_and_overflows(spark, many_tasks):
    docs = documents(
        spark, make_numbered_docs(["copy"] * 50 + list(map(str, range(100))))
    )
    rows = assign_shards(docs, ShardingConfig(5), group=col("text")).collect()
    assert_shards_balanced_and_contiguous(rows, 5)
    assert max(Counter(row.shard for row in rows if row.text == "copy").values()) == 30


def test_shard_loads_are_balanced_within_max_document_weight(spark, many_tasks):
    docs = documents(spark, make_numbered_docs("x" * (i % 90 + 1) for i in range(300)))
    assigned = assign_shards(
        docs, ShardingConfig(7), col("text"), weight=col("n_chars")
    )
    loads = [load for _, load in assigned.groupBy("shard").sum("n_chars").collect()]
    assert len(loads) == 7 and all(abs(load - sum(loads) / 7) <= 90 for load in loads)


def test_edge_case_rows_are_written_with_contiguous_slots(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_docs()), "shard", "Slot"
    )
    assigned = assign_shards(docs, ShardingConfig(3), group=col("text"))
    write_shards(assigned, f"{tmp_path}/shards")
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert len(rows) == len(make_edge_case_docs())
    assert_shards_balanced_and_contiguous(rows, 3)
    assert_conflicting_columns_preserved(rows)
    assert len({row.shard for row in rows if row.doc_id == 9007}) == 1


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), group=col("text")).collect() == []


def test_document_shards_colocates_duplicate_texts(spark):
    data_dir = sample_dir("sf0.01")
    texts = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    rows = queries.document_shards(spark, data_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    contents = zip(texts, map(str.encode, texts.values()))
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
