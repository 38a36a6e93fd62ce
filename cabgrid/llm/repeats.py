"""Exact substring deduplication: remove passages that occur more than once in a corpus.

A *window* is a substring of `min_length` bytes. A suffix array over the whole corpus would not fit
in memory, so windows are partitioned into small blocks, with equal windows always co-located:

1. A window's *anchor* is its minimizer: the smallest hash among its substrings of half its length.
   Equal windows have equal anchors, so a window with a unique anchor cannot be a duplicate.
2. All windows with the same anchor go to the block of one text chunk that contains it. Adjacent
   windows usually map to the same chunk and are shuffled together as one *fragment*.
3. Identical fragments are deduplicated and sent once, with their occurrence count.
4. A Burrows-Wheeler transform (BWT) of each block finds its duplicate windows.
5. An oversized block is split into sub-blocks. To find duplicates across them, the distinct
   windows of each sub-block are repartitioned using anchors over longer substrings.

Hashes are only used for partitioning; windows are compared by their bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from cabgrid.llm.arrays import lengths_to_offsets, concat_ranges, run_starts, mix64
from cabgrid.llm.burrows_wheeler import substring_ids
from cabgrid.llm.frames import (
    digest,
    packed_field,
    skew_join_aggregate,
    nondeterministic_arrow_udf,
    unpack_row,
    stored_steps,
    text_bytes,
    pack_row,
)
from cabgrid.session import materialize, shuffle_partitions

MIN_LENGTH = 200
BLOCK_BYTES = 1 << 20
# Small blocks are batched into one BWT, up to a size that suits the CPU cache.
TRANSFORM_BYTES = 1 << 17
# Texts are split into chunks of this many windows, which spreads long texts over many blocks.
WINDOWS_PER_PLACE = 4096
# Anchors above this frequency get a dedicated block, in which most fragments are identical.
HOT_ANCHOR_THRESHOLD = 64

BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
MULTIPLIERS = mix64(BYTE_HASHES) | np.uint64(1)

SPAN_SCHEMA = "key binary, start int, end int"
PIECE_SCHEMA = "owner binary, offset int, content binary, settled boolean"
SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
REMOVAL_RESULT_TYPE = pa.struct({"kept": pa.binary(), "removed": pa.list_(SPAN_TYPE)})


@dataclass(frozen=True)
class _BlockingScheme:
    """Partitions windows into blocks by an anchor chosen from `choices` substrings per window."""

    min_length: int
    choices: int
    block_bytes: int

    def _substring_hashes(self, text: np.ndarray) -> np.ndarray:
        hashes, width = BYTE_HASHES.take(text), 1
        while step := min(width, self.min_length - self.choices + 1 - width):
            hashes = hashes[:-step] * MULTIPLIERS[width.bit_length()] + hashes[step:]
            width += step
        return hashes

    def _segments_of(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for offset in range(0, len(text) - self.min_length + 1, WINDOWS_PER_PLACE):
            chunk = text[offset : offset + WINDOWS_PER_PLACE + self.min_length - 1]
            hashes = self._substring_hashes(chunk)
            anchors, width = hashes, 1
            while step := min(width, self.choices - width):
                anchors = np.minimum(anchors[:-step], anchors[step:])
                width += step
            is_start = run_starts(anchors)
            starts = is_start.nonzero()[0]
            # If a run continues after its anchor slides out of the window, the anchor occurs again.
            recurs = (anchors == hashes[: len(anchors)]) & ~np.append(
                is_start[1:], True
            )
            occurrences = 1 + np.logical_or.reduceat(recurs, starts)
            ends = np.append(starts[1:], len(anchors))
            yield anchors[starts], occurrences, offset + starts, offset + ends

    def segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each text into runs of windows sharing an anchor, recording whether it recurs."""
        for batch in batches:
            chunk_segments = [
                (np.full(len(columns[0]), row), *columns)
                for row, text in enumerate(batch["content"])
                for columns in self._segments_of(np.frombuffer(text.as_py(), np.uint8))
            ]
            if chunk_segments:
                rows, anchors, occurrences, starts, ends = map(
                    np.concatenate, zip(*chunk_segments)
                )
                spans = _span_batch(batch["key"].take(rows), starts, ends)
                spans = spans.append_column("anchor", pa.array(anchors.view(np.int64)))
                yield spans.append_column("occurrences", pa.array(occurrences))

    def _transforms(self, batches: Iterator[pa.RecordBatch]) -> Iterator["_Windows"]:
        fragments = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        buffer, buffer_bytes = [], 0
        for _, block in groupby(fragments, key=itemgetter(0)):
            for fragment in block:
                buffer.append(fragment)
                buffer_bytes += len(fragment[2])
            if buffer_bytes >= TRANSFORM_BYTES:
                yield _Windows(buffer, self.min_length)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield _Windows(buffer, self.min_length)

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (windows.repeated() for windows in self._transforms(batches))

    def representatives(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (windows.one_of_each() for windows in self._transforms(batches))


class _Windows:
    """The windows of a batch of fragments, indexed by one BWT so that equal windows share an id."""

    def __init__(self, fragments: list[tuple], length: int):
        _, keys, self._contents, copies = zip(*fragments)
        self._keys = pa.array(keys)
        self._copies = np.array(copies)
        self._length = length
        offsets = lengths_to_offsets(map(len, self._contents))
        counts = np.diff(offsets) - length + 1
        self._owners = np.repeat(np.arange(len(counts)), counts)
        self._starts = concat_ranges(0, counts)
        text = np.frombuffer(b"".join(self._contents), np.uint8)
        self._numbers = substring_ids(text, length)[
            offsets[self._owners] + self._starts
        ]

    def _spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fragment index, start byte and end byte of each run of selected windows."""
        owners = self._owners[indices]
        starts = self._starts[indices]
        is_start = run_starts(indices - np.arange(len(indices))) | run_starts(owners)
        return (
            owners[is_start],
            starts[is_start],
            starts[np.roll(is_start, -1)] + self._length,
        )

    def repeated(self) -> pa.RecordBatch:
        """Return the spans covered by duplicate windows."""
        occurrences = np.bincount(self._numbers, self._copies[self._owners])
        owners, starts, ends = self._spans(
            (occurrences[self._numbers] > 1).nonzero()[0]
        )
        return _span_batch(self._keys.take(owners), starts, ends)

    def one_of_each(self) -> pa.RecordBatch:
        """Return pieces with each distinct window once; `settled` flags duplicated fragments."""
        owners, starts, ends = self._spans(
            np.sort(np.unique(self._numbers, return_index=True)[1])
        )
        pieces = [
            self._contents[i][start:end] for i, start, end in zip(owners, starts, ends)
        ]
        columns = (
            self._keys.take(owners),
            starts.astype("i4"),
            pieces,
            self._copies[owners] > 1,
        )
        return pa.record_batch(
            dict(zip(("owner", "offset", "content", "settled"), columns))
        )


def _span_batch(keys: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": keys, "start": starts.astype("i4"), "end": ends.astype("i4")}
    )


def _merge_adjacent_segments(segments: Column) -> Column:
    """Merge a text's sorted segments that are adjacent and share both a chunk and a block."""

    def is_boundary(left: Column, right: Column) -> Column:
        is_contiguous = (left["end"] == right["start"]) & (
            left["block"] == right["block"]
        )
        return ~coalesce(
            is_contiguous & (right["start"] % WINDOWS_PER_PLACE > 0), lit(False)
        )

    return zip_with(
        F.filter(
            segments, lambda segment, i: is_boundary(get(segments, i - 1), segment)
        ),
        F.filter(
            segments, lambda segment, i: is_boundary(segment, get(segments, i + 1))
        ),
        lambda first, last: first.withField("end", last["end"]),
    )


def _shared_runs(texts: DataFrame, scheme: _BlockingScheme) -> DataFrame:
    """Return each text's `runs` of windows with a non-unique anchor, and the block of each run."""
    with stored_steps(texts.sparkSession) as store_result:
        schema = f"{SPAN_SCHEMA}, anchor long, occurrences long"
        segments = materialize(
            texts.select("key", "content").mapInArrow(scheme.segments, schema)
        )
        chunk_hash = xxhash64("key", floor(col("start") / WINDOWS_PER_PLACE))
        needs_own_block = (count("*") > HOT_ANCHOR_THRESHOLD) | lit(scheme.choices == 1)
        blocks = (
            segments.groupBy("anchor")
            .agg(
                F.sum("occurrences").alias("total"),
                when(needs_own_block, col("anchor"))
                .otherwise(F.min(chunk_hash))
                .alias("block"),
            )
            .filter("total > 1")
        )
        return store_result(
            skew_join_aggregate(segments, blocks, "anchor")
            .groupBy("key")
            .agg(
                sort_array(collect_set(struct("start", "end", "block"))).alias(
                    "segments"
                )
            )
            .select("key", _merge_adjacent_segments(col("segments")).alias("runs"))
        )


def _partition_by_block(fragments: DataFrame) -> DataFrame:
    projected = fragments.select("block", "key", "content", "copies")
    num_partitions = shuffle_partitions(fragments.sparkSession)
    return projected.repartition(num_partitions, "block").sortWithinPartitions("block")


def _to_owner_spans(pieces: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert piece-relative spans to spans in each `owner`, shifted by the piece's `offset`."""
    piece_spans = pieces.select("owner", "offset", "key").distinct().join(spans, "key")
    return piece_spans.selectExpr(
        "owner AS key", "offset + start AS start", "offset + end AS end"
    )


def _repeated_spans(texts: DataFrame, scheme: _BlockingScheme) -> DataFrame:
    """Return possibly overlapping byte spans (`key`, `start`, `end`) of all duplicate windows.

    `texts` has a `content` column and its digest as `key`; every row counts as an occurrence.
    """
    length = col("end") - col("start") + scheme.min_length - 1
    fragment_content = substring("content", col("start") + 1, length)
    fragment_occurrences = materialize(
        texts.join(_shared_runs(texts, scheme), "key")
        .select("key", "content", inline("runs"))
        .select(
            col("key").alias("owner"),
            col("start").alias("offset"),
            "block",
            fragment_content.alias("content"),
        )
        .withColumn("key", digest(col("content")))
    )
    fragments = materialize(
        fragment_occurrences.groupBy("block", "key", "content").agg(
            count("*").alias("copies")
        )
    )
    oversized = materialize(
        fragments.groupBy("block")
        .agg(F.sum(F.length("content")).alias("bytes"))
        .filter((col("bytes") > scheme.block_bytes) & lit(scheme.choices > 1))
    )
    num_sub_blocks = coalesce(ceil(col("bytes") / scheme.block_bytes), lit(1))
    salted = fragments.join(oversized, "block", "left").withColumn(
        "block", xxhash64("block", pmod(xxhash64("key"), num_sub_blocks))
    )
    spans = _partition_by_block(salted).mapInArrow(scheme.repeats, SPAN_SCHEMA)
    if not oversized.isEmpty():
        pieces = materialize(
            _partition_by_block(salted.filter(col("bytes").isNotNull()))
            .mapInArrow(scheme.representatives, PIECE_SCHEMA)
            .withColumn("key", digest(col("content")))
        )
        cross_block_spans = _repeated_spans(
            pieces, replace(scheme, choices=scheme.choices // 8 or 1)
        )
        spans = spans.union(
            _to_owner_spans(pieces.filter("NOT settled"), cross_block_spans)
        )
    return _to_owner_spans(fragment_occurrences, spans)


def _remove_spans(text: bytes, spans: list[dict], whole_characters: bool) -> dict:
    """Merge sorted spans that overlap or are adjacent, and remove them from the text."""
    removed, pieces, cursor = [], [], 0
    for span in spans:
        if not removed or span["start"] > cursor:
            pieces.append(text[cursor : span["start"]])
            removed.append(span)
        cursor = removed[-1]["end"] = max(cursor, span["end"])
    pieces.append(text[cursor:])
    if whole_characters and removed:
        pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
    return {"kept": b"".join(pieces), "removed": removed}


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte of `text` covered by a duplicate substring of `min_length` bytes.

    Adds `removed`, the merged byte ranges removed (start inclusive, end exclusive), and `kept`, the
    remaining bytes. With `whole_characters`, `kept` omits characters that were partially removed.
    All occurrences are removed, whether they overlap, are in the same text or are in different
    texts. A match never crosses a text boundary.

    Null texts are treated as empty, and texts shorter than `min_length` are unchanged. Duplicate
    rows count as repeats of each other. Texts of any length are searched in full. No other column
    is read, so ids may be null or duplicated. Existing `kept` and `removed` columns are
    overwritten. Empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = docs.select(pack_row(docs), text_bytes().alias("content"))
    texts = texts.withColumn("key", digest(col("content")))
    scheme = _BlockingScheme(min_length, min_length // 2 + 1, block_bytes)
    with stored_steps(docs.sparkSession) as store_result:
        spans_by_key = store_result(
            _repeated_spans(texts.select("key", "content"), scheme)
            .groupBy("key")
            .agg(sort_array(collect_set(struct("start", "end"))).alias("covered"))
        )

    def remove_batch_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            _remove_spans(content.as_py(), row_spans.as_py() or [], whole_characters)
            for content, row_spans in zip(contents, spans)
        )
        return pa.array(rows, REMOVAL_RESULT_TYPE, size=len(contents))

    # Read the text back from the packed row so that it is shuffled only once.
    result = nondeterministic_arrow_udf(remove_batch_spans, REMOVAL_RESULT_TYPE)(
        text_bytes(packed_field(docs, "text")), "covered"
    )
    deduplicated = texts.join(spans_by_key, "key", "left").select(
        "row", result.alias("result")
    )
    return unpack_row(
        deduplicated.select("row", "result.*"), docs.columns, "kept", "removed"
    )
