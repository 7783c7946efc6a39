"""Topic sources and the record envelope.

A topic record arrives in a fixed envelope: ``key, value`` bytes plus the
topic, partition, offset and timestamp that identify it. Two back ends
produce that envelope:

* ``KafkaTopic`` subscribes to a Kafka topic (needs the Kafka connector on
  the classpath) and publishes to it;
* ``FileTopic`` keeps the envelope in a folder of Parquet files. It serves
  offline replays of topic dumps, and tests, with the same downstream code.

A topic holds one record per ``(topic, partition, offset)``. A dump of a topic
may repeat a segment; ``distinct_records`` restores the one-record-per-offset
view without touching anything else.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.workspace import create_new, list_names, make_dirs, touch

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
RECORD_ID = ["topic", "partition", "offset"]

# Bits of a FileTopic's offsets that tell the tasks of one publish apart; the
# rows of a task count up above them, from where the last publish ended.
_TASK_BITS = 20
# Bits of Spark's row ids below the task number.
_ROW_BITS = 33
# Offsets kept free for a publish that has not ended (yet).
_RESERVED = 1 << 50
_BEGUN = "begun-"


def distinct_records(
    records: DataFrame,
    event_time: str | None = None,
    horizon: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    On a batch DataFrame, ``columns`` names the envelope columns the caller
    needs: the result keeps the record id and those columns only, and since
    copies agree in every column it groups on all of them, which Spark runs
    as a hash aggregation (a de-duplication on the id alone would carry the
    payload through a sort-based ``first()``).

    Rows agreeing on that triple are copies of one record, so any of them
    may stand for it. On a stream the operator keeps one state entry per
    record, which is exact but grows with the stream. Two ways bound it:

    * pass the already watermarked ``event_time`` column (copies share it), and
      Spark expires entries once the watermark passes them; rows behind the
      watermark are dropped, as every watermarked operator drops them;
    * pass ``horizon`` (for example ``"6 hours"``) when copies of a record are
      known to arrive within that much record time of each other: entries
      then live for the horizon only, and records more than the horizon
      behind the newest one are dropped as late.

    Where neither will do, ``FileTopic.append_new`` keeps one of each record on
    disk instead of in state.
    """
    if columns is not None and not records.isStreaming:
        return records.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID]).distinct()
    if horizon is not None:
        return records.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(RECORD_ID)
    keys = RECORD_ID + ([event_time] if event_time else [])
    return records.dropDuplicates(keys)


@dataclass
class FileTopic:
    """A topic kept as Parquet files in the record envelope.

    ``path`` is a folder every executor can reach. A topic that is
    ``read_only`` is only read, so its path may also be a pattern.
    """

    spark: SparkSession
    path: str
    name: str = "topic"
    partitions: int = 1
    read_only: bool = False
    _ready: bool = field(default=False, repr=False)

    def _ensure(self) -> None:
        if not self._ready and not self.read_only:
            make_dirs(self.spark, self.path)
            make_dirs(self.spark, f"{self.path}/_publishes")
            self._ready = True

    def _reader(self, reader, fail_on_data_loss: bool):
        return reader.schema(ENVELOPE_SCHEMA).option("ignoreMissingFiles", str(not fail_on_data_loss).lower())

    def read_stream(self, fail_on_data_loss: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
        """Subscribe from the earliest record.

        Files that vanish before they are read fail the query unless
        ``fail_on_data_loss`` is false.
        """
        self._ensure()
        reader = self._reader(self.spark.readStream, fail_on_data_loss)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path)

    def read(self, fail_on_data_loss: bool = True) -> DataFrame:
        """Every record currently in the topic, as a batch DataFrame."""
        self._ensure()
        return self._reader(self.spark.read, fail_on_data_loss).parquet(self.path)

    def append_records(self, records: DataFrame) -> None:
        """Mirror envelope rows as they are, keeping their partitions and offsets."""
        self._ensure()
        records.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(self.path)

    def append_new(self, records: DataFrame) -> None:
        """Mirror the envelope rows of records that the topic does not hold yet, each once.

        So a batch that is delivered again, wholly or in part, adds only what is
        missing. Copies agree in their record time: only stored records from the
        time that ``records`` span are read. New and stored ids are sorted
        together, on disk if memory is short. One writer at a time.
        """
        self._ensure()
        time = F.col("timestamp")
        first, last = records.agg(F.min(time), F.max(time)).first()
        held = self._reader(records.sparkSession.read, True).parquet(self.path)
        held = held.where(time.isNull() | time.between(F.lit(first), F.lit(last))).select(
            *[(F.col(c) if c in RECORD_ID else F.lit(None)).alias(c) for c in ENVELOPE_COLUMNS], F.lit(0).alias("_new")
        )
        # The offset leads the sort, since it tells most records apart.
        copies = Window.partitionBy("offset", "partition", "topic").orderBy("_new")
        both = records.select(*ENVELOPE_COLUMNS, F.lit(1).alias("_new")).unionByName(held)
        self.append_records(both.withColumn("_before", F.lag("_new").over(copies)).where("_before IS NULL AND _new = 1"))

    def publish(
        self,
        df: DataFrame,
        key: str | Column | None = "key",
        value: str | Column = "value",
        timestamp: str | Column | None = None,
    ) -> None:
        """Publish rows as new records in one distributed write.

        ``key`` and ``value`` may be text or bytes; a null key publishes an
        unkeyed record. Keyed records go to the partition their key hashes to,
        so the records of a key keep their order; unkeyed ones are spread by
        the writing task. Offsets grow with each publish and are never used
        twice, also if a publish dies on the way or several run at once. Without a
        ``timestamp`` column the record time is the publish time.
        """
        self._ensure()
        first = self._reserve()
        key_col = F.lit(None).cast("binary") if key is None else _as_col(key).cast("binary")
        value_col = _as_col(value).cast("binary")
        row_id = F.monotonically_increasing_id()
        task, row = F.shiftright(row_id, _ROW_BITS), row_id.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
        offset = F.lit(first) + F.shiftleft(row, _TASK_BITS) + task
        part = F.when(
            key_col.isNotNull(), F.pmod(F.xxhash64(key_col), F.lit(self.partitions))
        ).otherwise(F.pmod(F.spark_partition_id(), F.lit(self.partitions)))
        ts = F.current_timestamp() if timestamp is None else _as_col(timestamp)
        out = df.select(
            key_col.alias("key"),
            value_col.alias("value"),
            F.lit(self.name).alias("topic"),
            part.cast("int").alias("partition"),
            offset.cast("bigint").alias("offset"),
            ts.cast("timestamp").alias("timestamp"),
            F.lit(0 if timestamp is not None else 1).alias("timestampType"),
        )
        seen = Observation()
        out.observe(seen, F.max("offset").alias("last")).write.mode("append").parquet(self.path)
        last = seen.get["last"]
        touch(self.spark, f"{self.path}/_publishes/{(first if last is None else last) + 1:020d}")

    def _reserve(self) -> int:
        """The first offset of a new publish, claimed by a file that only one publish can create.

        It follows the last publish's end, or its reserved range if it has not ended.
        """
        while True:
            names = list_names(self.spark, f"{self.path}/_publishes")
            begun = max((int(n.removeprefix(_BEGUN)) for n in names if n.startswith(_BEGUN)), default=-1)
            ended = max((int(n) for n in names if not n.startswith(_BEGUN)), default=0)
            first = ended if ended > begun else begun + _RESERVED
            if create_new(self.spark, f"{self.path}/_publishes/{_BEGUN}{first:020d}"):
                return first


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass
class KafkaTopic:
    """A Kafka topic, read and written through Spark's Kafka connector.

    The connector jar must be on the classpath; the options follow the
    connector's documented names.
    """

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def source_options(self, fail_on_data_loss: bool = True, starting: str = "earliest") -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name, **self.options}

    def read_stream(self, fail_on_data_loss: bool = True, starting: str = "earliest") -> DataFrame:
        return (
            self.spark.readStream.format("kafka")
            .options(**self.source_options(fail_on_data_loss, starting))
            .load()
        )

    def read(self, fail_on_data_loss: bool = True) -> DataFrame:
        opts = self.source_options(fail_on_data_loss)
        opts["endingOffsets"] = "latest"
        return self.spark.read.format("kafka").options(**opts).load()

    def publish(self, df: DataFrame, key: str | Column | None = "key", value: str | Column = "value",
                timestamp: str | Column | None = None) -> None:
        cols = [_as_col(value).cast("binary").alias("value")]
        if key is not None:
            cols.append(_as_col(key).cast("binary").alias("key"))
        if timestamp is not None:
            cols.append(_as_col(timestamp).cast("timestamp").alias("timestamp"))
        df.select(*cols).write.format("kafka").options(**self.sink_options()).save()


def dump_topic(spark: SparkSession, folder: str, table: str) -> FileTopic:
    """A topic dump stored as ``<folder>/<table>.parquet``, a file or a folder of files, read as a topic.

    The path is given as a pattern because a stream accepts no single file.
    """
    return FileTopic(spark, f"{folder}/{table}.parque[t]", name=table, read_only=True)
