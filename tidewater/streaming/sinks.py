"""Sinks: console, keyed tables, topics and user row writers."""

from __future__ import annotations

import json
import logging
import re
import sys
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter

from tidewater.streaming.tables import BatchTable, KeyedTable

# Functions of this module run inside Python workers on the executors; ship
# them by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

BatchFn = Callable[[DataFrame, int], None]


def console(stream: DataFrame, mode: str = "append", truncate: bool = True, rows: int = 20) -> DataStreamWriter:
    """Print each batch to the console, up to ``rows`` rows."""
    return (
        stream.writeStream.format("console")
        .outputMode(mode)
        .option("truncate", str(truncate).lower())
        .option("numRows", rows)
    )


def show_static(df: DataFrame, truncate: bool = False, rows: int = 20) -> None:
    """Print a static table and the shape it has."""
    df.show(rows, truncate=truncate)


def to_table(table: BatchTable) -> BatchFn:
    """``foreachBatch`` function writing each batch into a batch table."""

    def run(df: DataFrame, batch_id: int) -> None:
        table.write_batch(df, batch_id)

    return run


def upsert_into(table: KeyedTable) -> BatchFn:
    """``foreachBatch`` function upserting each batch's changed keys."""

    def run(df: DataFrame, batch_id: int) -> None:
        table.upsert(df, batch_id)

    return run


def print_written(table: BatchTable, truncate: bool = True, rows: int = 20) -> BatchFn:
    """Print up to ``rows`` rows of the batch just written to ``table``.

    Reading the written batch back, instead of the batch DataFrame, keeps the
    batch's plan from running a second time.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        written = table.read(after=batch_id - 1, upto=batch_id)
        print(f"Batch: {batch_id}")
        written.show(rows, truncate=truncate)

    return run


def publish_to(topic, key: str | None, value: str) -> BatchFn:
    """``foreachBatch`` function publishing each batch to a topic."""

    def run(df: DataFrame, batch_id: int) -> None:
        topic.publish(df, key=key, value=value)

    return run


def append_new_to(topic) -> BatchFn:
    """``foreachBatch`` function appending the records that a file topic does not hold yet."""

    def run(df: DataFrame, batch_id: int) -> None:
        topic.append_new(df)

    return run


class JsonLinesRowWriter:
    """A row writer run on the executors: one JSON-lines file per partition and batch.

    Spark calls ``open`` once per partition and batch (it always accepts),
    ``process`` for every row and ``close`` with any error. Every attempt
    writes a file of its own, so a retried task adds rows rather than
    replacing any: delivery is at least once. The folder is opened through
    Arrow's file systems, so it may be local, HDFS or an object store. Text
    must be valid UTF-8; pass other bytes as base64.
    """

    def __init__(self, folder: str):
        self.folder = re.sub("^s3[an]://", "s3://", folder.rstrip("/"))  # Hadoop's names for S3
        self._out = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(self.folder)
        folder = f"{root}/epoch={epoch_id}"
        filesystem.create_dir(folder, recursive=True)
        name = f"part-{partition_id:05d}-{uuid.uuid4().hex[:12]}.jsonl"
        self._out = filesystem.open_output_stream(f"{folder}/{name}")
        return True

    def process(self, row: Row) -> None:
        line = json.dumps(row.asDict(), ensure_ascii=False, allow_nan=True) + "\n"
        self._out.write(line.encode("utf-8", "surrogateescape"))

    def close(self, error: BaseException | None) -> None:
        if self._out is not None:
            self._out.close()
            self._out = None
        if error is not None:
            log.warning("row writer closed with error: %s", error)


class ClientRowWriter:
    """Write rows through the caller's own client, for stores that Spark has no connector for.

    ``connect(partition_id, batch_id)`` runs on the executors, once per
    partition and batch, and returns a client with ``write(row)`` and
    ``close(error)``. Every client that was opened is closed, with the error
    if a write failed and with ``None`` otherwise. A batch that failed is
    delivered again, so writes should replace what an earlier try left.
    """

    def __init__(self, connect: Callable[[int, int], object]):
        self.connect = connect
        self._client = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._client = self.connect(partition_id, epoch_id)
        return True

    def process(self, row: Row) -> None:
        self._client.write(row)

    def close(self, error: BaseException | None) -> None:
        if self._client is not None:
            client, self._client = self._client, None
            client.close(error)
