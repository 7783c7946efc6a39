"""Token files: all ids of a corpus in one long array, with document boundaries in Elias-Fano lists.

A file set is a Parquet table of blocks of about a million ids. A block holds
the ids of consecutive documents (16-bit where the vocabulary allows, else
32-bit), the ends of its documents and their doc_ids, both as Elias-Fano
lists. Blocks are ordered by shard and number, and documents by doc_id across
all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.elias_fano import EliasFano
from tidewater.llm.tables import read_table
from tidewater.llm.tokens import encoder, read_tokenizer
from tidewater.workspace import run_folder

BLOCK_TOKENS = 1_000_000

_LIST = "struct<size: int, low_width: int, low: binary, high: binary, select: binary>"
_BLOCKS = (
    "shard int, block int, tokens_before long, n_tokens long, id_bytes int, ids binary, "
    f"ends {_LIST}, first_doc_id long, doc_ids {_LIST}"
)
_ARROW_LIST = pa.struct(
    [("size", pa.int32()), ("low_width", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("select", pa.binary())]
)
_ARROW_BLOCKS = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
     ("id_bytes", pa.int32()), ("ids", pa.binary()), ("ends", _ARROW_LIST), ("first_doc_id", pa.int64()), ("doc_ids", _ARROW_LIST)]
)
_ARROW_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


class _BlockWriter:
    """Gathers documents in order and turns them into blocks."""

    def __init__(self, shard: int, id_bytes: int, block_tokens: int) -> None:
        self.shard, self.id_bytes, self.block_tokens = shard, id_bytes, block_tokens
        self.block = self.tokens_before = 0
        self._clear()

    def _clear(self) -> None:
        self.doc_ids: list[int | None] = []
        self.ids: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        if self.doc_ids and (self.n_tokens + len(ids) > self.block_tokens or (doc_id is None) != (self.doc_ids[-1] is None)):
            yield self.flush()
        self.doc_ids.append(doc_id)
        self.ids.append(ids)
        self.n_tokens += len(ids)

    def flush(self) -> pa.RecordBatch:
        ends = EliasFano.of(np.cumsum([len(x) for x in self.ids]))
        first = self.doc_ids[0]
        doc_ids = None
        if first is not None:
            doc_ids = vars(EliasFano.of(np.array(self.doc_ids, np.int64).view(np.uint64) - np.array([first], np.int64).view(np.uint64)))
        row = {
            "shard": self.shard, "block": self.block, "tokens_before": self.tokens_before, "n_tokens": self.n_tokens,
            "id_bytes": self.id_bytes, "ids": np.concatenate(self.ids).astype(f"<u{self.id_bytes}").tobytes(),
            "ends": vars(ends), "first_doc_id": first, "doc_ids": doc_ids,
        }
        self.block += 1
        self.tokens_before += self.n_tokens
        self._clear()
        return pa.RecordBatch.from_pylist([row], _ARROW_BLOCKS)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text (null: empty) and write the blocks under ``path``.

    Documents go by ascending doc_id, those without one first; rows with the
    same doc_id by their text. A longer document than ``block_tokens`` is a
    block of its own. An empty table gives an empty file set.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_json)
        writer = _BlockWriter(TaskContext.get().partitionId(), 2 if own.vocabulary <= 1 << 16 else 4, block_tokens)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), own.encode(part["text"].to_pylist()), strict=True):
                    yield from writer.add(doc_id, ids)
        if writer.doc_ids:
            yield writer.flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start (ids of all documents before it) and ids (little-endian uint32)."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))  # one row for each writing task
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before.alias("shard_start"))
    blocks = blocks.join(shards, "shard").withColumn("start", F.col("shard_start") + F.col("tokens_before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                ends = EliasFano(**block["ends"]).all().astype(np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                doc_ids = pa.nulls(len(ends), pa.int64())
                if block["doc_ids"]:
                    first = np.array([block["first_doc_id"]], np.int64).view(np.uint64)
                    doc_ids = pa.array((EliasFano(**block["doc_ids"]).all() + first).view(np.int64))
                ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}").astype("<u4")
                texts = pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(block["start"] + starts), texts], schema=_ARROW_DOCUMENTS)

    columns = ["start", "id_bytes", "ids", "ends", "first_doc_id", "doc_ids"]
    return blocks.select(columns).mapInArrow(documents, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as token files, read them back and return each document's place, length and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, read_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
