"""Find benchmark questions and answers inside documents.

All windows of ten consecutive words of all benchmark items go into one
Aho-Corasick automaton, which reads each document once. It reads words, not
characters: every word of the benchmark is one letter, and all other words
share another. So a hit is a range of word numbers, from which the passage's
place in the original text follows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text in one automaton; a larger benchmark is read in several, one after another.
AUTOMATON_BYTES = 2_000_000

#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
_TO_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

_OVERLAP = (
    "struct<n_words: long, n_hit: long, items: array<long>, "
    "ranges: array<struct<first: int, last: int>>, spans: array<struct<start: int, end: int>>>"
)
_ARROW_OVERLAP = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
     ("ranges", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
     ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class _Letters(dict):
    """One letter for each word of the benchmark, ``other`` for the rest."""

    other = "\x01"

    def __missing__(self, word: bytes) -> str:
        return self.other

    def add(self, word: bytes) -> str:
        number = len(self) + 2
        return self.setdefault(word, chr(number if number < 0xD800 else number + 0x800))


class PassageFinder:
    """Ranges of a text's words that also stand in a benchmark item."""

    def __init__(self, items: Iterable[tuple[int | None, str | None]], window: int = WINDOW_WORDS) -> None:
        self._letters = _Letters()
        owners: dict[str, set[int | None]] = defaultdict(set)
        for item_id, text in items:
            coded = "".join(self._letters.add(w) for w in words_of(text))
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                owners[coded[i : i + window]].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for coded, item_ids in owners.items():
            self._automaton.add_word(coded, (len(coded), item_ids))
        self._automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[int | None]]:
        """Number of words, hit ranges (merged, end exclusive) and the items they come from."""
        words = words_of(text)
        if not words or not len(self._automaton):
            return len(words), [], set()
        ranges, items = [], set()
        for last, (length, item_ids) in self._automaton.iter("".join(map(self._letters.__getitem__, words))):
            ranges.append((last + 1 - length, last + 1))
            items |= item_ids
        return len(words), merged(ranges), items


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with a column ``overlap``: what each whole text shares with the benchmark.

    ``overlap`` holds the number of words, the hit words, the items found
    (ascending), the hit ranges as word numbers and as character spans of the
    original text. A null text has no words. Items without an item_id mark
    words but are not listed; items that share an id count once. A column
    ``overlap`` that ``docs`` already has is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // automaton_bytes) or 1
    docs = docs.drop("overlap").withColumn("overlap", F.lit(None).cast(_OVERLAP))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        docs = docs.mapInArrow(_marker([tuple(r) for r in rows], window), docs.schema)
    return docs


def _marker(items: list[tuple[int | None, str]], window: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items, window)
        for batch in batches:
            found = [
                _overlap(text, finder, earlier)
                for text, earlier in zip(batch["text"].to_pylist(), batch["overlap"].to_pylist(), strict=True)
            ]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["overlap"] = pa.array(found, _ARROW_OVERLAP)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return mark


def _overlap(text: str | None, finder: PassageFinder, earlier: dict | None) -> dict:
    n_words, ranges, items = finder.find(text)
    if earlier and earlier["ranges"]:
        ranges = merged([*ranges, *((r["first"], r["last"]) for r in earlier["ranges"])])
        items = items | set(earlier["items"])
    spans = []
    if ranges:
        places = [m.span() for m in _WORD.finditer(text)]
        spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in ranges]
    return {
        "n_words": n_words, "n_hit": sum(b - a for a, b in ranges), "items": sorted(items - {None}),
        "ranges": [{"first": a, "last": b} for a, b in ranges], "spans": spans,
    }


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in ten-word windows of ``benchmark``, and which items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = mark_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id", "overlap.*")
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
