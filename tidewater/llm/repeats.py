"""Remove passages that repeat, word for word, across documents.

Every document's words are cut into fixed blocks; a rolling window of the
same size runs over every document. Any run of fifty words that two documents
share holds a whole block of each, so a window that equals some other
document's block anchors every repeat. Around the anchors the exact fifty-word
windows are compared by hash across the whole corpus, and consecutive repeated
windows add up to the longest repeats.

The blocks are looked up in a filter of bounded size that every task holds.
Beyond that size it lets more windows through to the exact comparison and
still misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table
from tidewater.llm.words import hash_words, slices

WINDOW_WORDS = 50
#: Largest filter, in bits; twice this (64 MB) is sent to every task.
FILTER_BITS = 1 << 28
_SEGMENT_BITS = 1 << 16


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """Three places in the filter for each hash."""
    mask = np.uint64(bits - 1)
    return hashes & mask, hashes >> np.uint64(32) & mask, hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32) & mask


def _in_block_order(offsets: np.ndarray, block: int) -> np.ndarray:
    """Which of the rolling windows are blocks."""
    return (np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))) % block == 0


def _block_filter(docs: DataFrame, block: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit arrays: places of all blocks, and places that at least two blocks have."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for a, b in slices(batch["text"]):
                hashes, offsets = hash_words(batch["text"].slice(a, b - a)).windows(block)
                found += _places(hashes[_in_block_order(offsets, block)], bits)
        places = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        more = np.zeros(len(places), bool)  # twice is enough of each
        more[2:] = places[2:] == places[:-2]
        places = places[~more]
        segments = (places // np.uint64(_SEGMENT_BITS)).astype(np.int32)
        starts = np.flatnonzero(np.diff(segments, prepend=-1))
        within = np.split((places % np.uint64(_SEGMENT_BITS)).astype("<u2"), starts[1:])
        yield pa.RecordBatch.from_arrays(
            [pa.array(segments[starts]), pa.array([x.tobytes() for x in within[: len(starts)]], pa.binary())], ["segment", "places"]
        )

    def merge(table: pa.Table) -> pa.Table:
        counts = np.bincount(np.frombuffer(b"".join(table["places"].to_pylist()), "<u2"), minlength=_SEGMENT_BITS)
        once, twice = (np.packbits(counts >= n, bitorder="little").tobytes() for n in (1, 2))
        return pa.table({"segment": table["segment"][:1], "once": [once], "twice": [twice]})

    marked = docs.select("text").mapInArrow(mark, "segment int, places binary")
    merged = marked.groupBy("segment").applyInArrow(merge, "segment int, once binary, twice binary")
    once, twice = np.zeros((2, bits // 8), np.uint8)
    for row in merged.toLocalIterator():
        at = row.segment * _SEGMENT_BITS // 8
        once[at : at + len(row.once)] = np.frombuffer(row.once, np.uint8)
        twice[at : at + len(row.twice)] = np.frombuffer(row.twice, np.uint8)
    return once, twice


def _test(bitmap: np.ndarray, places: tuple[np.ndarray, ...]) -> np.ndarray:
    """Whether all places of a hash are marked."""
    marks = [bitmap[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & 1 for p in places]
    return np.logical_and.reduce(marks)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words (joined by one space) of every row.

    A word goes if one of the windows over it also starts in a document with a
    smaller doc_id. Windows are judged on the input, so the first document
    keeps its text whole. A null text has no words. Rows without a doc_id are
    neither earlier nor later than others and keep all words; rows with the
    same doc_id do not count as repeats of each other.
    """
    block = window // 2
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(filter_bits, max(_SEGMENT_BITS, 1 << int(size // 2).bit_length()))
    blocks = spark.sparkContext.broadcast(_block_filter(docs, block, bits))

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = blocks.value
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                words = hash_words(part["text"])
                rolling, rolling_offsets = words.windows(block)
                own = _in_block_order(rolling_offsets, block)
                places = _places(rolling, bits)
                hit = np.where(own, _test(twice, places), _test(once, places))
                hits = np.concatenate(([0], np.cumsum(hit)))
                hashes, offsets = words.windows(window)
                per_text = np.diff(offsets)
                position = np.arange(offsets[-1]) - np.repeat(offsets[:-1], per_text)
                start = position + np.repeat(rolling_offsets[:-1], per_text)
                keep = np.flatnonzero(hits[start + window - block + 1] > hits[start])
                row = pa.array(np.repeat(np.arange(b - a), per_text)[keep])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)), part["doc_id"].take(row), part["text_key"].take(row), pa.array(position[keep].astype(np.int32))],
                    ["window", "doc_id", "text_key", "position"],
                )

    windows = docs.where("doc_id is not null").mapInArrow(anchored, "window long, doc_id long, text_key long, position int")
    shared = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = windows.join(shared.select("window", "first"), "window").where("first < doc_id")
    repeated = repeated.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            for text, positions in zip(batch["text"], batch["positions"], strict=True):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if positions.is_valid:
                    starts = positions.values.to_numpy()
                    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[: totals[-1]] == 0)]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(totals), pa.array(removed), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(repeated, ["doc_id", "text_key"], "left").select("doc_id", "text", "positions").mapInArrow(
        strip, "doc_id long, n_words long, n_removed long, text string"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in fifty-word passages of earlier ones, and a checksum of the words kept."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
