"""Join documents by the Jaccard similarity of their shingle sets, exactly, with a matrix of tokens and groups.

1. Similar documents are put into groups. Documents with equal sets are one.
   Those that agree on a MinHash minimum meet in parts of bounded size, and
   true links among them make connected groups. Most documents stay alone.
2. The matrix holds which tokens occur in which group. Two similar sets share a
   token among their first ones, in any fixed order of all tokens; with common
   tokens last, few groups share one. Only those tokens enter the matrix.
3. A document that shares such a token with another group is a query there.
   The union of the group's sets bounds its overlap with any of them, and only
   if that is enough is the group opened and the sets compared.

The smaller of two groups asks the larger one, and a group is connected already,
so one link between two groups is all that is looked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.near_duplicates import shingle_sets
from tidewater.llm.tables import read_table, store, with_ids
from tidewater.llm.words import hash_words, mix, slices

SIMILAR_FROM = 80
SHINGLE_WORDS = 5
#: Shingles of one side of a comparison that meet in one task.
PART_SHINGLES = 600_000
#: This many common shingles, found among so many at a time, come last in the order of all shingles.
COMMON_SHINGLES = 1 << 20
COUNTED_AT_ONCE = 4_000_000

_random = np.random.default_rng(13)
_FACTORS = _random.integers(1, 1 << 63, 4, dtype=np.uint64) | np.uint64(1)
_TERMS = _random.integers(1, 1 << 63, 4, dtype=np.uint64)


def _profiles(docs: DataFrame) -> DataFrame:
    """Size of each row's set, two sums that only equal sets share, and its minima under four hash functions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                sets = shingle_sets(batch["text"].slice(a, b - a), SHINGLE_WORDS)
                rows = [
                    (len(s), int(s.sum().view(np.int64)), int(mix(s ^ _TERMS[0]).sum().view(np.int64)),
                     [int((s * f + t).min().view(np.int64)) for f, t in zip(_FACTORS, _TERMS, strict=True)]) if len(s) else (0, None, None, None)
                    for s in sets
                ]
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                    ["doc_id", "n_shingles", "key_a", "key_b", "minima"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, key_a long, key_b long, minima array<long>")


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of one task have, the most frequent ones of all tasks, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["shingle", "times"])

        for batch in batches:
            for a, b in slices(batch["text"]):
                hashes, _ = hash_words(batch["text"].slice(a, b - a), lower=True).shingles(SHINGLE_WORDS)
                held.append(hashes)
                size += len(hashes)
                if size > COUNTED_AT_ONCE:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    counts = docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).toArrow()
    shingles = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["times"].to_numpy()[order]


def _first_tokens(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, token, room): the tokens of each set of which any similar set has at least one among its own.

    ``room`` falls with the token's place in the order of all tokens. If it is
    the first one that two similar sets share, the room of each is at least
    ``percent`` times the other's size, since all they share comes after it.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = common.value
        for batch in batches:
            for a, b in slices(batch["text"]):
                sets = shingle_sets(batch["text"].slice(a, b - a), SHINGLE_WORDS)
                sizes = np.array([len(s) for s in sets])
                tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                at = np.minimum(np.searchsorted(known, tokens), max(0, len(known) - 1))
                often = np.where(known[at] == tokens, np.minimum(times[at], (1 << 31) - 1), 0) if len(known) else 0
                tokens = tokens[np.argsort(owner << 31 | often, kind="stable")]
                needed = np.where(sizes > 0, sizes + percent * sizes // -100 + 1, 0)
                starts = np.cumsum(sizes) - sizes
                offsets = np.append(0, np.cumsum(needed))
                place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], needed)
                row = np.repeat(np.arange(len(sets)), needed)
                room = (100 + percent) * (sizes[row] - place) - percent * sizes[row]
                first = tokens[starts[row] + place].view(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a).take(pa.array(row)), pa.array(first), pa.array(room)], ["doc_id", "token", "room"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, "doc_id long, token long, room long")


class _Sets:
    """Sets of shingles with an index from each shingle to the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets], np.int64)
        tokens = np.concatenate([*sets, np.zeros(0, np.uint64)])
        order = np.argsort(tokens, kind="stable")
        self._owner = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, self._first = np.unique(tokens[order], return_index=True)
        self._first = np.append(self._first, len(tokens))

    def similar(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """Which of the sets are similar enough to ``tokens``; none is looked at if their union has too few of these."""
        at = np.searchsorted(self.union, tokens)
        at = at[self.union[np.minimum(at, len(self.union) - 1)] == tokens]
        if 100 * len(at) < percent * len(tokens):
            return np.zeros(0, np.int64)
        counts = self._first[at + 1] - self._first[at]
        places = np.repeat(self._first[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        overlap = np.bincount(self._owner[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * overlap >= percent * (len(tokens) + self.sizes - overlap))


def _read_sets(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    texts = table["text"].combine_chunks()
    return table["doc_id"].to_numpy(), [s for a, b in slices(texts) for s in shingle_sets(texts.slice(a, b - a), SHINGLE_WORDS)]


def _link_part(percent: int):
    """Links among one part's documents: everyone whom nothing links yet is compared with all."""

    def run(table: pa.Table) -> pa.Table:
        ids, sets = _read_sets(table)
        index, linked, found = _Sets(sets), np.zeros(len(ids), bool), [np.zeros((2, 0), np.int64)]
        for i in range(len(ids)):
            if not linked[i]:
                near = index.similar(sets[i], percent)
                near = near[near != i]
                linked[near] = True
                found.append(np.stack([np.full(len(near), i), near]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def _open_group(percent: int):
    """For each asking document, one link to a member of the group that is similar enough, if any is."""

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy(zero_copy_only=False)
        (members, sets), (ids, asking) = (_read_sets(table.filter(pa.array(rows))) for rows in (~asks, asks))
        links = []
        if len(sets):
            index = _Sets(sets)
            for doc_id, tokens in zip(ids, asking, strict=True):
                near = index.similar(tokens, percent)
                links += [(doc_id, members[near[0]])] if len(near) else []
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _parts(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Into how many parts the rows of each key go, by their shingles."""
    return rows.groupBy(key).agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias(name))


def _part_of(parts: str) -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")


def _every_part(parts: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def _local_links(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """True links among documents that share a minimum; a group's first document is in all of its parts."""
    minima = classes.select("doc_id", "n", F.explode("minima").alias("minimum"))
    shared = minima.groupBy("minimum").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last")
    members = store(minima.join(shared, "minimum").select("lead", "doc_id", "n").distinct(), "same-minimum")
    parts = _parts(members, "lead", "parts")
    followers = members.where("doc_id <> lead").join(parts, "lead").select("lead", "doc_id", _part_of("parts").alias("part"))
    leads = parts.select("lead", F.col("lead").alias("doc_id"), _every_part("parts").alias("part"))
    texts = with_ids(docs.select("doc_id", "text"), members.select("doc_id"))
    placed = texts.join(followers.unionByName(leads), "doc_id")
    return placed.groupBy("lead", "part").applyInArrow(_link_part(percent), "a long, b long")


def _qualifying(docs: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n, target): documents that share one of the first tokens with a larger group, ``target``."""
    same = Window.partitionBy("token")
    tokens = _first_tokens(docs, percent).select("*", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high"))
    tokens = store(tokens.where("low < high").drop("low", "high").join(grouped, "doc_id"), "shared-tokens")

    sizes = grouped.groupBy("group").agg(F.count("*").alias("size"), F.min("n").alias("least"))
    matrix = tokens.groupBy("token", "group").agg(F.max("room").alias("most_room")).join(sizes, "group")
    matrix = store(matrix.select("token", F.struct("size", "group").alias("rank"), "least", "most_room"), "matrix")
    largest = matrix.groupBy("token").agg(F.max("rank").alias("largest"), F.min("rank").alias("smallest")).where("smallest < largest")
    asking = tokens.join(largest.select("token", "largest"), "token").join(sizes.select("group", "size"), "group")
    asking = asking.withColumn("own", F.struct("size", "group")).where("own < largest").select("token", "doc_id", "n", "room", "own")
    fits = (F.col("most_room") >= percent * F.col("n")) & (F.col("room") >= percent * F.col("least"))
    pairs = asking.join(matrix, (asking["token"] == matrix["token"]) & (F.col("own") < F.col("rank")) & fits)
    return pairs.select("doc_id", "n", F.col("rank.group").alias("target")).distinct()


def _links_between(docs: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """One link or more between any two groups that hold similar documents."""
    asking = store(_qualifying(docs, grouped, percent), "asking")
    members = grouped.withColumnRenamed("group", "target").join(asking.select("target").distinct(), "target")
    parts = _parts(members, "target", "member_parts").join(_parts(asking, "target", "asking_parts"), "target")
    members = members.join(parts, "target").withColumn("part", _part_of("member_parts")).withColumn("turn", _every_part("asking_parts"))
    askers = asking.join(parts, "target").withColumn("turn", _part_of("asking_parts")).withColumn("part", _every_part("member_parts"))
    columns = ["doc_id", "target", "part", "turn"]
    placed = members.select(*columns, F.lit(False).alias("asks")).unionByName(askers.select(*columns, F.lit(True).alias("asks")))
    placed = store(placed, "placed")
    texts = with_ids(docs.select("doc_id", "text"), placed.select("doc_id")).join(placed, "doc_id")
    return texts.groupBy("target", "part", "turn").applyInArrow(_open_group(percent), "a long, b long")


def similar_documents(docs: DataFrame, percent: int = SIMILAR_FROM) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id long, text).

    Documents link if their sets of five-word shingles (A-Z lower-cased; a
    shorter text is one shingle) share at least ``percent`` percent of their
    union, and no link is missed. A component is named by the smallest doc_id
    that links reach. Texts without words link with nothing; so do rows
    without a doc_id, which have no component. Rows with the same doc_id are
    one document.
    """
    profiles = store(_profiles(docs), "profiles")
    sets = profiles.where("doc_id is not null and n_shingles > 0")
    classes = sets.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("class"), F.min_by(F.struct("minima", "n_shingles"), "doc_id").alias("of"))
    classes = store(classes, "set-classes")
    alone = classes.select(F.col("class").alias("doc_id"), F.col("of.n_shingles").alias("n"), "of.minima")
    links = store(_local_links(docs, alone, percent), "local-links")
    groups = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    grouped = alone.select("doc_id", "n").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    links = links.unionByName(_links_between(docs, store(grouped, "groups"), percent))
    components = connected_components(links).withColumnRenamed("node", "class")

    result = profiles.join(classes.select("key_a", "key_b", "class"), ["key_a", "key_b"], "left").join(components, "class", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"))


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of each document under an exact similarity join at 80 percent."""
    return similar_documents(read_table(spark, folder, "documents"))
