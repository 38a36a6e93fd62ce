"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing" (2006). The algorithm is online, so each task packs documents as it reads them and no
shuffle is needed.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from cabgrid.llm.frames import shared, text_bytes
from cabgrid.llm.tokenizer import ID_TYPE, Encoder

ID_BYTES = ID_TYPE.itemsize
MAX_OPEN_WINDOWS = 4096
SEQUENCES_PER_BATCH = 256

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(PIECE_FIELDS, pa.int64()))),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return self._replace(start=self.start + start, ids=ids)


Window = list[Piece]


class OpenWindows:
    """Tracks partially filled windows (bins) and their count at each fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.size = 0
        self._at_level: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level where adding a piece minimizes the sum of squared counts.

        Level 0 means a new window. Empty and full windows are not counted. Ties go to the fullest
        window.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        cost_delta = 2 * (self.counts[length:] - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int32).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece and return its window if it is now full, otherwise None."""
        level = self.best_level(piece.length)
        window = self._at_level[level].pop() if level else []
        if level:
            self.counts[level] -= 1
            self.size -= 1
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            return window
        self._at_level[level].append(window)
        self.counts[level] += 1
        self.size += 1
        return None

    def close(self, max_gap: int) -> Iterator[Window]:
        """Flush all windows, filling gaps above `max_gap` with tokens from the emptiest windows."""
        levels = sorted(self._at_level, reverse=True)
        windows = deque(
            (level, window) for level in levels for window in self._at_level[level]
        )
        self._at_level.clear()
        self.counts[:], self.size = 0, 0
        donor_window: Window = []
        while windows:
            level, window = windows.popleft()
            while (gap := self.capacity - level) > max_gap and (
                donor_window or windows
            ):
                donor_window = donor_window or windows.pop()[1]
                piece = donor_window.pop()
                if piece.length > gap:
                    donor_window.append(piece.part(gap, piece.length))
                window.append(piece.part(0, gap))
                level += window[-1].length
            yield window
        if donor_window:
            yield donor_window


def pack(documents: Iterable[Piece], capacity: int, max_gap: int) -> Iterator[Window]:
    """Pack a stream of documents, keeping at most `MAX_OPEN_WINDOWS` windows in memory."""
    windows = OpenWindows(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_window := windows.place(document.part(start, start + capacity)):
                yield full_window
        if windows.size >= MAX_OPEN_WINDOWS:
            yield from windows.close(max_gap)
    yield from windows.close(max_gap)


def _build_sequence(
    sequence_id: int, window: Window, capacity: int, pad_bytes: bytes
) -> dict:
    pieces, offset = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    pad_length = 0 if offset.bit_count() == 1 else capacity - offset
    ids = b"".join(piece.ids for piece in window) + pad_bytes * pad_length
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "ids": ids,
        "pieces": pieces,
    }


def pack_sequences(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = 4096,
    end_id: int = 2,
    pad_id: int = 0,
    max_padding: float = 1 / 256,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack into sequences of `capacity` tokens.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens`, `ids` (little-endian 32-bit,
    padded to capacity unless `n_tokens` is a power of two) and `pieces`. A document is split if it
    exceeds the capacity, or to fill a window whose unused fraction would exceed `max_padding`;
    set `max_padding` to 1 to disable the latter. Each task may emit one short sequence.

    Null or empty text is encoded as just `end_id`. Rows are not deduplicated, and `doc_id` is only
    passed through and may be null. Other columns are ignored. Empty input returns an empty
    DataFrame. Which documents share a sequence depends on the input row order.
    """
    encoder = shared(docs.sparkSession, Encoder(vocabulary_file))
    end_bytes, pad_bytes = (
        np.array([token_id], ID_TYPE).tobytes() for token_id in (end_id, pad_id)
    )

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            encoded = encoder.value.encode(batch["content"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + end_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        windows = pack(
            tokenize_documents(batches), capacity, int(capacity * max_padding)
        )
        rows = (
            _build_sequence(next(sequence_ids), window, capacity, pad_bytes)
            for window in windows
        )
        while batch_rows := list(islice(rows, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, SEQUENCE_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("content"))
    return texts.mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets, `ids` and their CRC-32."""
    byte_start = col("offset") * ID_BYTES + 1
    byte_length = col("length") * ID_BYTES
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.withColumn(
        "ids", substring("ids", byte_start.cast("int"), byte_length.cast("int"))
    ).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )
