"""Near-duplicate detection using locality-sensitive hashing (LSH) of DartMinHash signatures.

Identical texts form one *node*. Nodes whose signatures match in a band share a *bucket*, and are
joined by an edge if their exact similarity meets the threshold. A *class* is a connected component.

Every connection within a bucket is found without enumerating all of its pairs. Each member is first
compared with one pivot, which connects nearly all duplicates. Only buckets that still contain
multiple classes are compared further, in tiles of bounded size, skipping pairs within the bucket's
largest class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabgrid.functions.values import as_column, make_struct
from cabgrid.llm.arrays import lengths_to_offsets, text_slices
from cabgrid.llm.components import component_roots, merge_components
from cabgrid.llm.darts import band_hashes, shingle_set, signatures, weighted_jaccard
from cabgrid.llm.frames import (
    digest,
    packed_field,
    skew_join_aggregate,
    materialize_with_row_id,
    unpack_row,
    stored_steps,
    text_bytes,
    pack_row,
)
from cabgrid.session import materialize

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate is 1 in 20,000 at the threshold and 1 in two
    million at 0.85. `tile_bytes` limits the text per task and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_bytes: int = 1 << 19

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return the LSH buckets of each text, or an empty list if it has no words."""
        hashes, counts = [np.empty(0, np.int64)], []
        for chunk in text_slices(texts, 1 << 17):
            shingle_sets = [shingle_set(text, self.shingle_words) for text in chunk]
            minhashes = signatures(shingle_sets, self.bands * self.band_size)
            has_words = np.isfinite(minhashes[:, 0])
            hashes.append(band_hashes(minhashes, self.bands)[has_words].ravel())
            counts.extend(has_words * self.bands)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype("i4"), np.concatenate(hashes)
        )

    def are_near(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        similarities = [
            weighted_jaccard(
                *(shingle_set(text.as_py(), self.shingle_words) for text in pair)
            )
            for pair in zip(left_texts, right_texts)
        ]
        return pa.array(np.array(similarities) >= self.threshold - ROUNDING_TOLERANCE)

    def shares(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each node's shingles with their weights normalized to sum to 1."""
        for batch in batches:
            for row_index, text in enumerate(batch["content"]):
                elements, weights = shingle_set(text.as_py(), self.shingle_words)
                rows = batch.select(["node", "root"]).take(
                    np.full(len(weights), row_index)
                )
                rows = rows.append_column("shingle", pa.array(elements.view(np.int64)))
                yield rows.append_column("share", pa.array(weights / weights.sum()))

    def connect(self, members: pa.Table) -> pa.Table:
        """Return the edges needed to merge classes that have near duplicates among `members`."""
        shingle_sets = [
            shingle_set(text, self.shingle_words)
            for text in members["content"].to_pylist()
        ]
        elements, weights = map(np.concatenate, zip(*shingle_sets))
        member_ids = np.repeat(
            np.arange(len(shingle_sets)), [len(s.weights) for s in shingle_sets]
        )
        total_weights = np.bincount(member_ids, weights)
        _, shingle_ids, doc_freqs = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        threshold = self.threshold - ROUNDING_TOLERANCE
        is_candidate = (
            np.bincount(member_ids, weights * is_shared) >= threshold * total_weights
        )
        mask = is_shared & is_candidate[member_ids]
        shingle_ids = shingle_ids[mask]
        weights = weights[mask]
        member_ids = member_ids[mask]

        original_roots = members["root"].to_numpy()
        roots = original_roots.copy()
        for member in (is_candidate & ~members["in_core"].to_numpy()).nonzero()[0]:
            if (roots[is_candidate] == roots[member]).all():
                break
            member_weights = np.bincount(shingle_ids, weights * (member_ids == member))
            overlaps = np.bincount(
                member_ids,
                np.minimum(weights, member_weights[shingle_ids]),
                len(shingle_sets),
            )
            is_similar = overlaps >= threshold * (
                total_weights + total_weights[member] - overlaps
            )
            roots[np.isin(roots, roots[is_similar])] = roots[member]
        return pa.table({"node": original_roots, "root": roots}).filter(
            roots != original_roots
        )


def _non_pivot_members(nodes: DataFrame) -> DataFrame:
    """Return each `bucket`'s members except its `pivot`, deduplicating buckets by membership."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), bit_xor(xxhash64("node")).alias("roster"))
        .filter(col("roster") != xxhash64("pivot"))
        .groupBy("pivot", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return members.join(buckets, "bucket").filter("node != pivot")


def _contents(texts: DataFrame, nodes: DataFrame, non_pivots: DataFrame) -> DataFrame:
    """Return the text of each node that shares a bucket with another node."""
    candidates = non_pivots.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidates, "node").select(
        "node", _identity("doc_id", "key")
    )
    keyed_texts = texts.select(_identity("doc_id", "key"), "content")
    return (
        keyed_texts.join(candidate_keys, "identity")
        .select("node", "content")
        .distinct()
    )


def _pivot_links(
    non_pivots: DataFrame, contents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    return (
        non_pivots.select("node", "pivot")
        .distinct()
        .join(contents.toDF("pivot", "pivot_content"), "pivot")
        .join(contents, "node")
        .filter(arrow_udf(config.are_near, "boolean")("content", "pivot_content"))
        .select("node", "pivot")
    )


def _multi_class_bucket_members(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return the members of buckets that contain multiple classes, with each bucket's tile counts.

    A bucket's largest class is its `core`. The others occupy the first `rest_tiles` of its `tiles`.
    """
    class_sizes = members.groupBy("bucket", "root").agg(F.sum("bytes").alias("bytes"))
    rest_tiles = ceil((F.sum("bytes") - F.max("bytes")) / tile_bytes)
    buckets = class_sizes.groupBy("bucket").agg(
        F.max(struct("bytes", "root"))["root"].alias("core"),
        rest_tiles.alias("rest_tiles"),
        (rest_tiles + ceil(F.max("bytes") / tile_bytes)).alias("tiles"),
    )
    members = members.select("bucket", "node", "root", "bytes")
    return materialize(
        skew_join_aggregate(members, buckets.filter("rest_tiles > 0"), "bucket")
    )


def _prune_candidates(
    candidates: DataFrame, contents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep candidates that share enough shingle weight with other classes to meet the threshold.

    Documents with only a passage in common can collide in the same buckets. This filters them out
    in time linear in their text size, rather than quadratic in the number of documents.
    """
    texts = candidates.select("node", "root").distinct().join(contents, "node")
    schema = "node long, root long, shingle long, share double"
    weights = materialize(texts.mapInArrow(config.shares, schema))
    shingles = weights.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("is_shared")
    )
    upper_bounds = (
        skew_join_aggregate(weights, shingles.filter("is_shared"), "shingle")
        .groupBy("node")
        .sum("share")
    )
    return candidates.join(
        upper_bounds.filter(upper_bounds[1] >= config.threshold - ROUNDING_TOLERANCE),
        "node",
        "semi",
    )


def _tile_links(
    candidates: DataFrame, contents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges by comparing each non-core tile with every other tile in its bucket."""
    in_core = col("root") == col("core")
    rest_tiles = col("rest_tiles")
    tiles = col("tiles")
    node_hash = xxhash64("node")
    tile = when(in_core, rest_tiles + pmod(node_hash, tiles - rest_tiles))
    partner_tiles = sequence(lit(0), when(in_core, rest_tiles).otherwise(tiles) - 1)
    return (
        candidates.join(contents, "node")
        .select(
            *("bucket", "root", "content"),
            in_core.alias("in_core"),
            tile.otherwise(pmod(node_hash, rest_tiles)).alias("tile"),
            explode(partner_tiles).alias("partner"),
        )
        .filter("tile != partner")
        .groupBy("bucket", least("tile", "partner"), greatest("tile", "partner"))
        .applyInArrow(lambda members: config.connect(members), "node long, root long")
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_roots(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    non_pivots = materialize(_non_pivot_members(nodes))
    contents = materialize(_contents(texts, nodes, non_pivots))
    roots = component_roots(_pivot_links(non_pivots, contents, config))
    sizes = _with_root(contents.select("node", length("content").alias("bytes")), roots)
    candidates = _multi_class_bucket_members(
        non_pivots.join(sizes, "node"), config.tile_bytes
    )
    large_buckets = candidates.filter("rest_tiles > 1")
    if not large_buckets.isEmpty():
        remaining = candidates.filter("rest_tiles = 1").unionByName(
            _prune_candidates(large_buckets, contents, config)
        )
        candidates = _multi_class_bucket_members(
            materialize(remaining), config.tile_bytes
        )
    return merge_components(roots, _tile_links(candidates, contents, config))


def _identity(doc_id: Column | str, key: Column | str) -> Column:
    """Build a null-safe join key from a document id and its text digest."""
    return make_struct(id=xxhash64(doc_id), key=as_column(key)).alias("identity")


def _compute_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each text `key` to the id and key of its class's canonical document and the class size."""
    content = text_bytes()
    texts = docs.select(
        "doc_id", digest(content).alias("key"), content.alias("content")
    )
    buckets = arrow_udf(config.buckets, "array<long>")("content").alias("buckets")
    with stored_steps(docs.sparkSession) as persist_result:
        grouped = texts.select("key", "doc_id", buckets).groupBy("key", "buckets")
        unique_texts = grouped.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        nodes = materialize_with_row_id(unique_texts, "node")
        node_roots = _with_root(
            nodes.drop("buckets"), _find_roots(texts, nodes, config)
        )
        canonical = F.min(struct(isnull("doc_id"), "doc_id", "key"))
        classes = node_roots.groupBy("root").agg(
            canonical["doc_id"].alias("class_id"),
            canonical["key"].alias("class_key"),
            F.sum("copies").alias("class_size"),
        )
        return persist_result(
            skew_join_aggregate(node_roots.select("key", "root"), classes, "root").drop(
                "root"
            )
        )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id` (the minimum `doc_id` in each row's near-duplicate class) and `class_size`.

    Texts are linked when the weighted Jaccard similarity of their full shingle sets is at or above
    the threshold. Null text is treated as empty, and texts without words match only identical texts.
    Duplicate rows share a class and each counts toward its size. `class_id` is null only if all ids
    in the class are null. Existing output columns are overwritten. Empty input returns an empty
    DataFrame.
    """
    keyed = docs.select(pack_row(docs), digest(text_bytes()).alias("key"))
    with_classes = keyed.join(_compute_classes(docs, config), "key")
    return unpack_row(with_classes, docs.columns, "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by `near_duplicate_classes`, keeping each class's lowest-id row unchanged."""
    canonical_keys = (
        _compute_classes(docs, config)
        .filter("key = class_key")
        .select(_identity("class_id", "key"))
    )
    keyed = docs.select(pack_row(docs), _identity("doc_id", digest(text_bytes())))
    tiebreakers = [
        packed_field(docs, name).cast("string")
        for name in docs.columns
        if name != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(*tiebreakers)
    )
    deduplicated = keyed.withColumn("place", row_number).filter("place = 1")
    return unpack_row(
        deduplicated.join(canonical_keys, "identity", "semi"), docs.columns
    )
