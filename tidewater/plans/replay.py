"""Replaying a topic dump into a file topic, one part at a time.

A dump holds a topic's records in the envelope, possibly with a segment
repeated. Replaying it in parts (split by record time, or by position in the
dump) into a fresh ``FileTopic`` lets a streaming job see each part as its own
micro-batch, stop between parts and resume from its checkpoint: the
situations a job meets in production. The records are copied unchanged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table
from tidewater.sources.topics import ENVELOPE_COLUMNS, FileTopic, dump_topic


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


class Replay:
    """Feed ``<folder>/<table>.parquet`` into a new file topic under ``run_dir``.

    With ``copy=False`` the dump itself is the topic: one run reads it in
    place, with no copy, and nothing can be fed.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str, run_dir: str, name: str | None = None,
                 copy: bool = True):
        self.spark = spark
        self.copy = copy
        self.dump = read_table(spark, folder, table)
        if copy:
            self.topic = FileTopic(spark, f"{run_dir}/topics/{table}", name=name or table)
        else:
            self.topic = dump_topic(spark, folder, table)

    def by_time(self, *bounds: datetime) -> list[DataFrame]:
        """Parts ``[-inf, b1), [b1, b2), ..., [bn, +inf)`` by record time."""
        parts, lower = [], None
        for bound in [*bounds, None]:
            cond = F.lit(True)
            if lower is not None:
                cond = cond & (F.col("timestamp") >= F.lit(lower))
            if bound is not None:
                cond = cond & (F.col("timestamp") < F.lit(bound))
            parts.append(self.dump.where(cond))
            lower = bound
        return parts

    def by_position(self) -> list[DataFrame]:
        """The first half of each of the dump's files, in file order, then the rest."""
        file, row = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
        sizes = self.dump.select(file).groupBy("_file").agg((F.count("*") / 2).cast("long").alias("_half"))
        indexed = self.dump.select(*ENVELOPE_COLUMNS, file, row).join(sizes, "_file")
        return [indexed.where(half).select(*ENVELOPE_COLUMNS) for half in ("_row < _half", "_row >= _half")]

    def feed(self, part: DataFrame) -> None:
        """Append one part to the topic."""
        if not self.copy:
            raise ValueError("a replay that reads the dump in place cannot be fed")
        self.topic.append_records(part)

    def stream(self, **options) -> DataFrame:
        return self.topic.read_stream(**options)
