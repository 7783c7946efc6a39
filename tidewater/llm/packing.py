"""Pack documents into training sequences of fixed length by the harmonic rule.

Each document is cut into full sequences, then into pieces of a half, a
quarter, ... of a sequence, and a short tail. A piece longer than
capacity / (j + 1) and at most capacity / j is of class j, and a bin of class
j takes j pieces, whatever their exact lengths. So a worker needs no search
and no knowledge of other workers. Very short tails share bins in turn. What
a worker has left in unfinished bins at its end it packs together, longest
pieces first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table
from tidewater.llm.tokens import encoder, read_tokenizer

CAPACITY = 1024
#: No document is cut into pieces below this part of a sequence; the rest stays whole.
SMALLEST_CUT = 16
#: Tails below this part of a sequence share bins without a class.
LAST_CLASS = 32

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def cut(n_tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces, in order."""
    lengths = [capacity] * (n_tokens // capacity)
    left, part = n_tokens % capacity, capacity // 2
    while part * SMALLEST_CUT >= capacity:
        if left >= part:
            lengths.append(part)
            left -= part
        part //= 2
    return lengths + [left] * (left > 0)


class HarmonicPacker:
    """Fills the bins of one worker; ``add`` and ``finish`` yield full sequences as lists of pieces."""

    def __init__(self, capacity: int = CAPACITY) -> None:
        self.capacity = capacity
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._short = 0  # tokens in the open bin of the last class

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        size = len(piece.ids)
        kind = self.capacity // size
        if kind >= LAST_CLASS:
            if self._short + size > self.capacity:
                yield self._open.pop(LAST_CLASS)
                self._short = 0
            self._open[LAST_CLASS].append(piece)
            self._short += size
        else:
            self._open[kind].append(piece)
            if len(self._open[kind]) == kind:
                yield self._open.pop(kind)

    def finish(self) -> Iterator[list[Piece]]:
        bins: list[tuple[int, list[Piece]]] = []
        for piece in sorted((p for pieces in self._open.values() for p in pieces), key=lambda p: -len(p.ids)):
            size = len(piece.ids)
            for i, (used, pieces) in enumerate(bins):
                if used + size <= self.capacity:
                    bins[i] = (used + size, [*pieces, piece])
                    break
            else:
                bins.append((size, [piece]))
        self._open.clear()
        yield from (pieces for _, pieces in bins)


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``capacity`` ids.

    A document is the ids of its whole text (null: empty) and an end id. Each
    id is in exactly one piece; a piece's ids are little-endian uint32. Rows
    without a doc_id and repeated rows are packed like any other. Sequences
    are numbered within each task, so numbers have gaps between tasks.
    """

    def rows(sequence_id: int, pieces: list[Piece]) -> Iterator[dict]:
        offset = 0
        for p in pieces:
            yield {"doc_id": p.doc_id, "start": p.start, "length": len(p.ids), "ids": p.ids.astype("<u4").tobytes(),
                   "doc_tokens": p.doc_tokens, "sequence_id": sequence_id, "offset": offset}
            offset += len(p.ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer, out = encoder(tokenizer_json), HarmonicPacker(capacity), []
        number = TaskContext.get().partitionId() << 33

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    for doc_id, ids in zip(part["doc_id"].to_pylist(), own.encode(part["text"].to_pylist()), strict=True):
                        start = 0
                        for length in cut(len(ids), capacity):
                            yield from packer.add(Piece(doc_id, start, ids[start : start + length].copy(), len(ids)))
                            start += length
            yield from packer.finish()

        for pieces in sequences():
            out += rows(number, pieces)
            number += 1
            if len(out) >= 5000:
                yield pa.RecordBatch.from_pylist(out, _ARROW_PIECES)
                out = []
        yield pa.RecordBatch.from_pylist(out, _ARROW_PIECES)

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack ``documents`` into sequences of 1024 ids; each piece with a checksum in place of its ids."""
    pieces = pack(read_table(spark, folder, "documents"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
