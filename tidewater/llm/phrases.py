"""Find fixed phrases of two to five words in a de Bruijn graph of word runs.

1. First passes count single words and pairs, then triples of frequent pairs, and
   so on up to the longest runs, in tables of hashed counters. These never count
   too little, so what stays below the least count is cut before anything is built.
2. The runs of five words that are left are the edges of the graph, weighted by
   how often they occur; a run that ends with its piece is shorter. They are
   aggregated once. The count of a shorter phrase is what flows through its
   node: the weights of all edges that begin with it, ended runs included.
3. A phrase whose whole weight goes on to one longer phrase lies on an unbranched
   path, and only the longest phrase of such a path is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, store
from tidewater.llm.words import Words, hash_words, mix, slices

LONGEST = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
#: Most counters of the first pass. A task gets one bit of each (64 MB); beyond some 200 GB of text more edges than needed pass.
COUNTERS = 1 << 29
_SEGMENT = 1 << 16
#: Bytes of text that are read at once.
TEXT_BYTES = 4_000_000
#: Different runs that a task adds up before they leave it.
HELD_RUNS = 500_000
#: Bytes of text for each segment of run ids. Tasks hand on their runs by segment, and the runs of a segment are added up together.
SEGMENT_TEXT_BYTES = 8_000_000

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[[0x20, 0x09]] = True
_PAIR = np.uint64(0xD6E8FEB86659FD93)

_COUNTED = "words array<long>, word string, lang string, times long"
_COUNTED_BY_SEGMENT = "segment int, id array<long>, words array<array<long>>, word array<string>, lang array<string>, times array<long>"


def _read(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, a key for each word within its language, and whether the next word is in the same piece."""
    words = hash_words(batch["text"], lower=True, between=_BETWEEN)
    language = np.repeat(batch["lang_key"].to_numpy().view(np.uint64), words.counts())
    keys = mix(words.hashes ^ language)
    goes_on = np.zeros(len(keys), bool)
    if len(keys):
        breaks = np.append(0, np.cumsum(_ENDS_PIECE[words.data]))
        goes_on[:-1] = breaks[words.end[:-1]] == breaks[words.start[1:]]
        last = words.offsets[1:][words.counts() > 0] - 1
        goes_on[last] = False
    return words, keys, goes_on


class _Frequent:
    """Tells which runs of words may reach the least count; ``marks`` has a bit for each counter, for two words, three and so on."""

    def __init__(self, counters: int) -> None:
        self.counters = counters
        self.marks: list[Broadcast] = []

    def place(self, hashes: np.ndarray) -> np.ndarray:
        return mix(hashes) & np.uint64(self.counters - 1)

    def passes(self, size: int, hashes: np.ndarray) -> np.ndarray:
        places = self.place(hashes)
        return self.marks[size - 2].value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1

    def runs(self, keys: np.ndarray, goes_on: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest run known as frequent at each word, and where a run one longer than all known sizes may begin."""
        length, begins = np.ones(len(keys), np.int64), goes_on.copy()
        for size in range(2, len(self.marks) + 2):
            begins[begins] = self.passes(size, _joined(keys, size)[begins])
            length[begins] = size
            begins = begins & np.append(begins[1:], False)  # both runs inside a longer one are frequent
        return length, begins


def _joined(keys: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; the last ones are not whole."""
    found = keys * _PAIR
    for i in range(1, size):
        found[:-i] = mix(found[:-i] + keys[i:]) if len(keys) > i else found[:-i]
    return found


def _frequent_places(docs: DataFrame, frequent: _Frequent, least: int) -> Broadcast:
    """One bit for each counter: whether it reached the least count, for runs one longer than ``frequent`` knows."""
    size = len(frequent.marks) + 2

    def hashes(part: pa.RecordBatch) -> np.ndarray:
        _, keys, goes_on = _read(part)
        if not len(keys):
            return keys
        found = _joined(keys, size)[frequent.runs(keys, goes_on)[1]]
        return np.concatenate((keys, found)) if size == 2 else found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], TEXT_BYTES):
                places, times = np.unique(frequent.place(hashes(batch.slice(a, b - a))), return_counts=True)
                if not len(places):
                    continue
                segments = (places // np.uint64(_SEGMENT)).astype(np.int32)
                starts = np.flatnonzero(np.diff(segments, prepend=-1))
                ends = np.append(starts[1:], len(places))
                places = (places % np.uint64(_SEGMENT)).astype("<u2")
                times = np.minimum(times, least).astype("<u4" if least > 255 else "<u1")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segments[starts]), *(pa.array([x[i:j].tobytes() for i, j in zip(starts, ends, strict=True)], pa.binary()) for x in (places, times))],
                    ["segment", "places", "times"],
                )

    def merge(table: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(table["places"].to_pylist()), "<u2")
        times = np.frombuffer(b"".join(table["times"].to_pylist()), "<u4" if least > 255 else "<u1")
        marks = np.packbits(np.bincount(places, times, _SEGMENT) >= least, bitorder="little")
        return pa.table({"segment": table["segment"][:1], "marks": [marks.tobytes()]})

    merged = docs.mapInArrow(count, "segment int, places binary, times binary").groupBy("segment").applyInArrow(merge, "segment int, marks binary")
    filled = np.zeros(frequent.counters // 8, np.uint8)
    for row in merged.toLocalIterator():
        at = row.segment * _SEGMENT // 8
        filled[at : at + len(row.marks)] = np.frombuffer(row.marks, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(filled)


def _edges(docs: DataFrame, least: int, longest: int, max_counters: int) -> DataFrame:
    """Rows of ``words`` (keys) and ``times``, each once: frequent runs; single words, with their text; and per language all words (no keys)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = _Frequent(min(max_counters, max(_SEGMENT, 1 << int(size // 64).bit_length())))
    for _ in range(2, longest + 1):
        frequent.marks.append(_frequent_places(docs, frequent, least))
    segments = 1 << int(size // SEGMENT_TEXT_BYTES).bit_length()

    def read(part: pa.RecordBatch) -> Iterator[pa.Table]:
        words, keys, goes_on = _read(part)
        if not len(keys):
            return
        length, _ = frequent.runs(keys, goes_on)
        owner = np.repeat(np.arange(len(part)), words.counts())

        start = np.flatnonzero(length > 1)
        run_keys = keys[start]
        for i in range(1, longest):
            run_keys = np.where(length[start] > i, mix(run_keys) + keys[np.minimum(start + i, len(keys) - 1)], run_keys)
        ids, first, times = np.unique(run_keys, return_index=True, return_counts=True)
        yield _rows(ids, keys, start[first], length[start[first]], times)
        known = np.flatnonzero(frequent.passes(2, keys))
        ids, first, times = np.unique(keys[known], return_index=True, return_counts=True)
        first = known[first]
        spelt = [words.data[i:j].tobytes().decode() for i, j in zip(words.start[first], words.end[first], strict=True)]
        yield _rows(ids, keys, first, np.ones(len(first), np.int64), times, spelt, part["lang"].take(pa.array(owner[first])))
        languages, first, language = np.unique(part["lang_key"].to_numpy(), return_index=True, return_inverse=True)
        times = np.bincount(language, words.counts()).astype(np.int64)
        empty = np.zeros(len(first), np.int64)
        yield _rows(languages.view(np.uint64), keys, empty, empty, times, None, part["lang"].take(pa.array(first)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _NO_ROWS
        for batch in batches:
            for a, b in slices(batch["text"], TEXT_BYTES):
                held = _add_up([held, *read(batch.slice(a, b - a))])
                if len(held) > HELD_RUNS:
                    yield _by_segment(held, segments)
                    held = _NO_ROWS
        yield _by_segment(held, segments)

    def merge(table: pa.Table) -> pa.Table:
        return _add_up([pa.table({name: table[name].combine_chunks().flatten() for name in _NO_ROWS.column_names})]).drop_columns("id")

    return docs.mapInArrow(run, _COUNTED_BY_SEGMENT).groupBy("segment").applyInArrow(merge, _COUNTED)


_NO_ROWS = pa.table({
    "id": pa.array([], pa.int64()), "words": pa.array([], pa.list_(pa.int64())), "word": pa.array([], pa.string()),
    "lang": pa.array([], pa.string()), "times": pa.array([], pa.int64()),
})


def _rows(ids: np.ndarray, keys: np.ndarray, start: np.ndarray, length: np.ndarray, times: np.ndarray, word: list | None = None, lang: pa.Array | None = None) -> pa.Table:
    """A row for each run of ``length`` words from ``start``; equal ids mean equal runs."""
    offsets = np.append(0, np.cumsum(length))
    values = keys[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])].view(np.int64)
    missing = pa.nulls(len(start), pa.string())
    return pa.table({
        "id": ids.view(np.int64), "words": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
        "word": pa.array(word, pa.string()) if word is not None else missing, "lang": lang if lang is not None else missing,
        "times": pa.array(times, pa.int64()),
    })


def _add_up(tables: list[pa.Table]) -> pa.Table:
    """One row for each id, with the sum of its times."""
    rows = pa.concat_tables(tables).combine_chunks()
    _, first, same = np.unique(rows["id"].to_numpy(), return_index=True, return_inverse=True)
    times = np.zeros(len(first), np.int64)
    np.add.at(times, same, rows["times"].to_numpy())
    return rows.take(pa.array(first)).set_column(rows.schema.get_field_index("times"), "times", pa.array(times))


def _by_segment(rows: pa.Table, segments: int) -> pa.RecordBatch:
    """One row for each segment of ids, with the columns of its ``rows`` as lists."""
    segment = rows["id"].to_numpy() & (segments - 1)
    order = np.argsort(segment, kind="stable")
    found, starts = np.unique(segment[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    rows = rows.take(pa.array(order))
    lists = [pa.ListArray.from_arrays(offsets, column.combine_chunks()) for column in rows.columns]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *lists], ["segment", *rows.column_names])


def frequent_phrases(
    docs: DataFrame, least: int = LEAST_COUNT, top: int = PHRASES_PER_LANGUAGE, longest: int = LONGEST, max_counters: int = COUNTERS
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than apart.

    ``docs`` has text (A-Z lower-cased; null: empty) and lang (null: ``und``).
    Phrases have two to ``longest`` words and occur ``least`` times or more
    within pieces, which end at ``.,;:!?`` and line ends. Columns: lang, rank,
    phrase, a (its count), l and r (the counts of the two parts at the cut with
    the lowest score), n (all words of the language) and score, which is
    ``1000 a n / (l r)`` rounded down. Ties go to the higher count, then to the
    phrase that sorts first. Repeated rows count each time.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn("lang_key", F.xxhash64("lang"))
    edges = store(_edges(docs, least, longest, max_counters), "word-runs")
    totals = edges.where("size(words) = 0").select("lang", F.col("times").alias("n"))
    words = store(edges.where("size(words) = 1").where(F.col("times") >= least), "frequent-words")

    runs = edges.where("size(words) > 1").select("words", "times")
    prefixes = F.transform(F.sequence(F.lit(2), F.size("words")), lambda k: F.slice("words", 1, k))
    flow = runs.select(F.explode(prefixes).alias("words"), "times").groupBy("words").agg(F.sum("times").alias("times"))
    phrases = store(flow.where(F.col("times") >= least), "frequent-runs")

    shorter = F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))
    onward = phrases.where("size(words) > 2").select(F.explode(shorter).alias("words"), "times").distinct()
    branching = phrases.join(onward, ["words", "times"], "left_anti")  # a longer phrase never occurs more often

    cuts = branching.select("words", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("words", 1, F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.lit(longest)))
    counts = store(phrases.unionByName(words.select("words", "times")), "part-counts")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("words").alias(side), F.col("times").alias(name)), side)
    spelling = words.select(F.col("words")[0].alias("key"), "lang", "word")
    cuts = cuts.join(spelling.select("key", "lang"), cuts["words"][0] == F.col("key")).join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    cuts = cuts.withColumn("above", F.lit(1000) * exact["a"] * exact["n"]).withColumn("below", exact["l"] * exact["r"])
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "words", "a", "n").agg(lowest.alias("cut"))

    placed = scored.select("lang", "words", "a", "n", "cut", F.posexplode("words").alias("place", "key")).join(spelling.drop("lang"), "key")
    text = F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]))
    spelt = placed.groupBy("lang", "words", "a", "n", "cut").agg(text.alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = spelt.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most fixed phrases of each language in ``documents``."""
    return frequent_phrases(read_table(spark, folder, "documents"))
