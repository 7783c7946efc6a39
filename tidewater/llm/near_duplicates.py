"""Group near-duplicate documents with b-bit MinHash.

1. Documents with equal shingle sets form a class, and only the first of each
   class goes on.
2. Each set's minima under 125 hash functions give 25 bands of five.
   Documents that agree on a band are compared by signature: the low two bits
   of every minimum, packed. Unequal minima agree on two bits a quarter of the
   time, and the estimate is corrected for that.
3. Whatever the signatures link, directly or in a chain, comes together once
   with full shingle sets, and exact similarities decide.

Large buckets and groups are cut into blocks, and every two blocks meet in a
task of bounded size. Only as many links leave a task as connect its
documents, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import read_table, store, with_ids
from tidewater.llm.words import hash_words, mix, slices

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5
#: Signatures may differ from the true similarity by this much, which fewer than one pair in a million exceeds.
ESTIMATE_SLACK = 0.25
#: Documents of a bucket, and shingles of a group, in one block.
BUCKET_BLOCK = 1000
GROUP_BLOCK = 600_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_TERMS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_SIGNATURE_BYTES = 32
_ODD_BITS = np.uint64(0x5555555555555555)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles (A-Z lower-cased; fewer words than ``size``: one shingle)."""
    hashes, offsets = hash_words(texts, lower=True).shingles(size)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima for each non-empty set."""
    sets = [s for s in sets if len(s)]
    if not sets:
        return np.zeros((0, BANDS * ROWS), np.uint64)
    hashes, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(hashes * f + t, starts) for f, t in zip(_FACTORS, _TERMS, strict=True)], axis=1)


def pack_signatures(lows: np.ndarray) -> np.ndarray:
    """The low two bits of each (mixed) minimum, 32 bytes a row."""
    bits = (mix(lows)[:, :, None] >> np.arange(2, dtype=np.uint64) & np.uint64(1)).astype(np.uint8).reshape(len(lows), 2 * BANDS * ROWS)
    return np.packbits(np.pad(bits, ((0, 0), (0, 8 * _SIGNATURE_BYTES - bits.shape[1]))), axis=1, bitorder="little")


def estimate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures (as four 64-bit words a row), corrected for chance agreement."""
    unequal = x ^ y
    unequal = (unequal | unequal >> np.uint64(1)) & _ODD_BITS
    share = 1 - np.bitwise_count(unequal).sum(axis=1) / (BANDS * ROWS)
    return (share - 0.25) / 0.75


def _signatures(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                sets = shingle_sets(batch["text"].slice(a, b - a))
                full = np.array([len(s) > 0 for s in sets])
                lows = minima(sets)
                weights = np.arange(1, 2 * ROWS, 2, dtype=np.uint64)
                bands = mix((mix(lows).reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                signatures = pack_signatures(lows)
                row = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
                keys = [pa.array([int(f(s)) if len(s) else None for s in sets], pa.int64()) for f in (_sum, _mixed_sum)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()), *keys,
                        pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())).take(row),
                        pa.array([s.tobytes() for s in signatures], pa.binary()).take(row),
                    ],
                    ["doc_id", "n_shingles", "key_a", "key_b", "bands", "signature"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, signature binary"
    )


def _sum(hashes: np.ndarray) -> np.int64:
    return hashes.sum(dtype=np.uint64).view(np.int64)


def _mixed_sum(hashes: np.ndarray) -> np.int64:
    return _sum(mix(hashes ^ np.uint64(0x5BD1E9955BD1E995)))


def _in_blocks(rows: DataFrame, key: str, blocks: DataFrame) -> DataFrame:
    """``rows`` once for each pair of blocks that it belongs to, as ``cell``; ``blocks`` has (key, blocks)."""
    rows = rows.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))
    rows = rows.withColumn("other", other)
    return rows.withColumn("cell", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).drop("block", "other", "blocks")


def _lowest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For rows 0 to n - 1 joined by the links a-b: the lowest row each one is connected with."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _link_by_signature(least: float):
    """Links within runs of equal (band, cell), as few as connect their rows."""

    def links(table: pa.Table) -> pa.RecordBatch:
        band, cell, ids = (table[c].to_numpy() for c in ("band", "cell", "doc_id"))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(-1, _SIGNATURE_BYTES // 8)
        found, rows = [], np.arange(len(ids))
        for shift in range(1, len(ids)):
            rows = rows[rows < len(ids) - shift]
            rows = rows[(band[rows] == band[rows + shift]) & (cell[rows] == cell[rows + shift])]
            if not len(rows):
                break
            near = rows[estimate(signatures[rows], signatures[rows + shift]) >= least]
            found.append(np.stack([near, near + shift]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        low = _lowest_linked(a, b, len(ids))
        linked = np.flatnonzero(low != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[low[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            band, cell = table["band"].to_numpy(), table["cell"].to_numpy()
            last = np.flatnonzero((band != band[-1]) | (cell != cell[-1]))
            whole = last[-1] + 1 if len(last) else 0  # the last run may go on
            if whole:
                yield links(table.slice(0, whole))
            rest = table.slice(whole)
        if rest:
            yield links(rest)

    return run


def _link_exactly(percent: int):
    """Links of a cell's documents whose full sets are similar enough, as few as connect them."""

    def run(table: pa.Table) -> pa.Table:
        ids, texts = table["doc_id"].to_numpy(), table["text"].combine_chunks()
        sets = [s for a, b in slices(texts) for s in shingle_sets(texts.slice(a, b - a))]
        sizes = np.array([len(s) for s in sets])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
        first = np.concatenate(([0], np.cumsum(np.bincount(shingle))))
        found = []
        for i in range(1, len(sets)):
            own = shingle[offsets[i] : offsets[i + 1]]
            counts = first[own + 1] - first[own]
            at = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = np.bincount(owner[at], minlength=i)[:i]
            near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[:i] - common))
            found.append(np.stack([np.full(len(near), i), near]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        low = _lowest_linked(a, b, len(ids))
        linked = np.flatnonzero(low != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[low[linked]]})

    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id long, text).

    Documents are linked if their sets of five-word shingles share at least
    ``percent`` percent of their union; a component holds all that links
    connect and is named by its smallest doc_id, the one that is kept. Texts
    without words are linked with nothing. Rows without a doc_id are too, have
    no component and are kept. Rows with the same doc_id are one document.
    """
    signed = store(_signatures(docs), "signatures")
    sets = signed.where("doc_id is not null and n_shingles > 0")
    classes = store(
        sets.groupBy("key_a", "key_b").agg(
            F.min("doc_id").alias("class"), F.min_by(F.struct("bands", "signature", "n_shingles"), "doc_id").alias("of")
        ),
        "classes",
    )

    banded = classes.select(F.col("class").alias("doc_id"), F.explode("of.bands").alias("band"), "of.signature")
    sizes = banded.groupBy("band").count().where("count > 1")
    blocks = sizes.select("band", F.ceil(F.col("count") / BUCKET_BLOCK).alias("blocks"))
    cells = _in_blocks(banded, "band", blocks).repartition("band", "cell").sortWithinPartitions("band", "cell", "doc_id")
    least = percent / 100 - ESTIMATE_SLACK
    groups = connected_components(cells.mapInArrow(_link_by_signature(least), "a long, b long"))
    groups = groups.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "group")

    members = classes.select(F.col("class").alias("doc_id"), "of.n_shingles").join(groups, "doc_id")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / GROUP_BLOCK).alias("blocks"))
    texts = with_ids(docs.select("doc_id", "text"), groups.select("doc_id")).join(groups, "doc_id")
    cells = _in_blocks(texts, "group", blocks)
    links = cells.groupBy("group", "cell").applyInArrow(_link_exactly(percent), "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "class")

    result = signed.join(classes.select("key_a", "key_b", "class"), ["key_a", "key_b"], "left").join(components, "class", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class", "doc_id"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, and whether the document is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))
