"""The running word count job and its operational scenarios.

Each message of the word topic is one word, taken exactly as sent. The job
keeps the lifetime count of every word in a keyed result table: each
micro-batch upserts only the words it changed, with absolute counts, so a
replayed batch is harmless and no word ever has two rows.

Plan per micro-batch: file or Kafka scan -> de-duplication on the record id
(shuffle on topic, partition, offset) -> decode -> partial count -> shuffle on
the word -> merge with state -> per-batch write of the changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import decode_orders, decode_text
from tidewater.operators.aggregates import running_count
from tidewater.plans.replay import Replay, utc
from tidewater.plans.sql_text import distinct_records_sql
from tidewater.sources.tables import read_table
from tidewater.sources.topics import FileTopic, distinct_records
from tidewater.streaming.runner import run_available, tee
from tidewater.streaming.sinks import ClientRowWriter, JsonLinesRowWriter, print_written, upsert_into
from tidewater.streaming.tables import BASE_VERSION, BatchTable, KeyedTable
from tidewater.workspace import path_exists, run_folder, touch

COUNT_SCHEMA = "word string, count bigint"
# Batch boundaries used by the three-batch scenarios: 08:00 and 16:00 UTC.
EIGHT = utc(2026, 3, 2, 8)
SIXTEEN = utc(2026, 3, 2, 16)
NOON = utc(2026, 3, 2, 12)

# DuckDB statement (tables as views): saved counts plus the topic's; a saved null counts as 0 once the word occurs.
CONTINUED_COUNTS_SQL = f"""WITH later AS (SELECT decode(value) AS word, count(*) AS count
              FROM {distinct_records_sql('word_feed')} GROUP BY ALL)
SELECT coalesce(s.word, l.word) AS word, CASE WHEN l.count IS NULL THEN s.count ELSE coalesce(s.count, 0) + l.count END AS count
FROM count_store s FULL JOIN later l ON s.word IS NOT DISTINCT FROM l.word"""


def word_counts(records: DataFrame, dedupe: bool = True, horizon: str | None = None) -> DataFrame:
    """Lifetime count per exact word of a word-topic stream.

    Nothing is trimmed, split, case-folded or normalised; null is a word of
    its own. ``dedupe`` keeps one row per record id, for sources that can
    repeat records (topic dumps); a Kafka topic does not need it. ``horizon``
    bounds the state this takes (see ``distinct_records``).
    """
    recs = distinct_records(records, horizon=horizon) if dedupe else records
    return running_count(recs.select(decode_text("value").alias("word")), "word")


def count_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, COUNT_SCHEMA, keys=("word",))


def word_count_writer(records: DataFrame, table: KeyedTable, checkpoint: str, echo: bool = False,
                      dedupe: bool = True, horizon: str | None = None):
    """The streaming writer of the job: update mode, upsert per batch, checkpointed.

    Pass ``dedupe=False`` for a source that never repeats a record id (Kafka),
    which saves the per-record de-duplication state.
    """
    sinks = [upsert_into(table)] + ([print_written(table, truncate=False)] if echo else [])
    return (
        word_counts(records, dedupe, horizon)
        .writeStream.outputMode("update")
        .foreachBatch(tee(*sinks) if len(sinks) > 1 else sinks[0])
        .option("checkpointLocation", checkpoint)
    )


def run_word_count(
    spark: SparkSession,
    source,
    table_path: str,
    checkpoint: str,
    namespace: str = "wordcount",
    table_name: str = "wordcount",
    fail_on_data_loss: bool = True,
    dedupe: bool = True,
    horizon: str | None = None,
) -> KeyedTable:
    """Ensure the result table, then count everything available on ``source``.

    ``source`` is a ``FileTopic`` or a ``KafkaTopic``; servers, topic, table
    and checkpoint all come in as parameters.
    """
    table = count_table(spark, table_path)
    table.ensure(namespace, table_name)
    stream = source.read_stream(fail_on_data_loss=fail_on_data_loss)
    run_available(word_count_writer(stream, table, checkpoint, dedupe=dedupe, horizon=horizon))
    return table


def _scenario(spark: SparkSession, sf_dir: str, label: str, table: str = "word_feed", copy: bool = True):
    run = run_folder(spark, label)
    return run, Replay(spark, sf_dir, table, run, copy=copy)


def word_running_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lifetime count per exact word of the whole word topic, as held by the keyed table."""
    run, replay = _scenario(spark, sf_dir, "word_running_count", copy=False)
    table = run_word_count(spark, replay.topic, f"{run}/wordcount/counts", f"{run}/checkpoint",
                           namespace=f"wc_{run[-12:]}")
    return table.current()


def word_count_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the first half of the topic, stop, restart on the same checkpoint
    for the rest; the table equals an uninterrupted run."""
    run, replay = _scenario(spark, sf_dir, "word_count_restart")
    table = count_table(spark, f"{run}/counts")
    for part in replay.by_position():
        replay.feed(part)
        run_available(word_count_writer(replay.stream(), table, f"{run}/checkpoint"))
    return table.current()


class _FailOnce:
    """Fail right after writing a given batch, the first time only (a sink outage)."""

    def __init__(self, spark: SparkSession, marker: str, batch_id: int):
        self.spark, self.marker, self.batch_id = spark, marker, batch_id

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        if batch_id == self.batch_id and not path_exists(self.spark, self.marker):
            touch(self.spark, self.marker)
            raise RuntimeError(f"sink failed after writing batch {batch_id}")


def word_count_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three upserted batches; the sink fails after the third and the batch is
    delivered again under the same id. The replay changes nothing."""
    run, replay = _scenario(spark, sf_dir, "word_count_replay")
    table = count_table(spark, f"{run}/counts")
    fail = _FailOnce(spark, f"{run}/failed-once", 2)
    ckpt = f"{run}/checkpoint"

    def writer():
        return (
            word_counts(replay.stream())
            .writeStream.outputMode("update")
            .foreachBatch(tee(upsert_into(table), fail))
            .option("checkpointLocation", ckpt)
        )

    for part in replay.by_time(EIGHT, SIXTEEN):
        replay.feed(part)
        try:
            run_available(writer())
        except Exception as err:
            if "sink failed after writing batch" not in str(err):
                raise
            run_available(writer())
    return table.current()


def word_count_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch, the words it changed with their new lifetime counts."""
    from tidewater.streaming.sinks import to_table

    run, replay = _scenario(spark, sf_dir, "word_count_changelog")
    log = BatchTable(spark, f"{run}/changelog", COUNT_SCHEMA)
    for part in replay.by_time(NOON):
        replay.feed(part)
        run_available(
            word_counts(replay.stream())
            .writeStream.outputMode("update")
            .foreachBatch(to_table(log))
            .option("checkpointLocation", f"{run}/checkpoint")
        )
    return log.read().select(F.col("batch_id").cast("bigint"), "word", "count")


def _seeded_table(spark: SparkSession, sf_dir: str, run: str) -> KeyedTable:
    """The keyed count table with the saved counts loaded as its existing rows."""
    table = count_table(spark, f"{run}/wordcount/counts")
    table.load_base(read_table(spark, sf_dir, "count_store"))
    return table


def count_table_ensure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ensure namespace and table twice over an existing table; its rows and schema stay."""
    run = run_folder(spark, "count_table_ensure")
    table = _seeded_table(spark, sf_dir, run)
    namespace = f"wc_{run[-12:]}"
    table.ensure(namespace, "wordcount")
    table.ensure(namespace, "wordcount")
    return table.current(schema="word string, count int")


def _upsert_three_batches(spark: SparkSession, sf_dir: str, label: str) -> KeyedTable:
    run = run_folder(spark, label)
    table = _seeded_table(spark, sf_dir, run)
    replay = Replay(spark, sf_dir, "word_feed", run)
    for part in replay.by_time(EIGHT, SIXTEEN):
        replay.feed(part)
        run_available(word_count_writer(replay.stream(), table, f"{run}/checkpoint"))
    return table


def count_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge three batches of running counts into the existing keyed table."""
    return _upsert_three_batches(spark, sf_dir, "count_table_upsert").current()


def continue_counts(records: DataFrame, table: KeyedTable, checkpoint: str):
    """Writer of the word count on a new checkpoint, over a table whose base version holds the counts so far.

    The stream counts from zero. Each batch adds the base version's counts to
    the words it changed, so a repeated batch or a restart writes the same
    totals again.
    """
    saved = table.current(upto=BASE_VERSION).select(F.col("word").alias("_word"), F.col("count").alias("_saved"))

    def upsert(df: DataFrame, batch_id: int) -> None:
        total = F.col("count") + F.coalesce("_saved", F.lit(0))
        both = df.join(saved, df["word"].eqNullSafe(saved["_word"]), "left")
        table.upsert(both.select("word", total.alias("count")), batch_id)

    return (
        word_counts(records)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )


def word_count_continue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Carry on from the saved counts after the checkpoint is lost: two batches
    of later records on a new checkpoint, a stop, and the third batch."""
    run = run_folder(spark, "word_count_continue")
    table = _seeded_table(spark, sf_dir, run)
    replay = Replay(spark, sf_dir, "word_feed", run)
    for part in replay.by_time(EIGHT, SIXTEEN):
        replay.feed(part)
        run_available(continue_counts(replay.stream(), table, f"{run}/checkpoint"))
    return table.current()


def count_table_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current row of every key after several upserted versions."""
    return _upsert_three_batches(spark, sf_dir, "count_table_read").current()


def keyed_table_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three batches into the saved counts, compacting after the second
    and the third; every row then stored is a word's only one."""
    run = run_folder(spark, "keyed_table_compact")
    table = _seeded_table(spark, sf_dir, run)
    replay = Replay(spark, sf_dir, "word_feed", run)
    for number, part in enumerate(replay.by_time(EIGHT, SIXTEEN)):
        replay.feed(part)
        run_available(word_count_writer(replay.stream(), table, f"{run}/checkpoint"))
        if number:
            table.compact()
    return table.stored().select("word", "count")


def word_count_by_name(spark: SparkSession, sf_dir: str, namespace: str | None = None) -> DataFrame:
    """What a reader who knows only the table's name sees after each of three batches."""
    run, replay = _scenario(spark, sf_dir, "word_count_by_name")
    namespace = namespace or f"wc_{run[-12:]}"
    table = count_table(spark, f"{run}/wordcount/counts")
    table.ensure(namespace, "wordcount")
    seen = BatchTable(spark, f"{run}/seen", COUNT_SCHEMA)
    for number, part in enumerate(replay.by_time(EIGHT, SIXTEEN)):
        replay.feed(part)
        run_available(word_count_writer(replay.stream(), table, f"{run}/checkpoint"))
        seen.write_batch(spark.table(f"`{namespace}`.`wordcount`"), number)
    return seen.read().select("batch_id", "word", "count")


def foreach_row_writer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running counts delivered through a row writer on the executors, one
    file per partition and batch; per word, the count it received last. Words
    are written as base64, which keeps bytes that are not valid UTF-8."""
    run, replay = _scenario(spark, sf_dir, "foreach_row_writer")
    out = f"{run}/rows"
    for part in replay.by_time(EIGHT, SIXTEEN):
        replay.feed(part)
        run_available(
            word_counts(replay.stream())
            .withColumn("word", F.base64(F.col("word").cast("binary")))
            .writeStream.outputMode("update")
            .foreach(JsonLinesRowWriter(out))
            .option("checkpointLocation", f"{run}/checkpoint")
        )
    return _latest_written(spark, out)


def _file_client(folder: str, failing_batch: int):
    """A client factory for a store kept as files, where the newest write of a word counts.

    One write of ``failing_batch`` fails, the first time only (an outage).
    """

    class FileClient:
        def __init__(self, partition_id: int, batch_id: int):
            self.batch_id = batch_id
            self.rows = JsonLinesRowWriter(f"{folder}/rows")
            self.rows.open(partition_id, batch_id)

        def write(self, row) -> None:
            if self.batch_id == failing_batch:
                from pyarrow import fs

                store, root = fs.FileSystem.from_uri(folder)
                if store.get_file_info(f"{root}/failed-once").type == fs.FileType.NotFound:
                    store.open_output_stream(f"{root}/failed-once").close()
                    raise RuntimeError("the store refused a write")
            self.rows.process(row)

        def close(self, error) -> None:
            self.rows.close(error)

    return FileClient


def word_count_client_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running counts written through a caller's client on the executors. A
    write of the second batch fails; the job restarts on its checkpoint and
    the store ends as if nothing had happened."""
    run, replay = _scenario(spark, sf_dir, "word_count_client_write")
    client = _file_client(f"{run}/store", failing_batch=1)

    def writer():
        return (
            word_counts(replay.stream())
            .withColumn("word", F.base64(F.col("word").cast("binary")))
            .writeStream.outputMode("update")
            .foreach(ClientRowWriter(client))
            .option("checkpointLocation", f"{run}/checkpoint")
        )

    for part in replay.by_time(EIGHT, SIXTEEN):
        replay.feed(part)
        try:
            run_available(writer())
        except Exception as err:
            if "the store refused a write" not in str(err):
                raise
            run_available(writer())
    return _latest_written(spark, f"{run}/store/rows")


def _latest_written(spark: SparkSession, folder: str) -> DataFrame:
    """The count written last for each word, from files of base64 words per batch."""
    rows = spark.read.schema("word string, count bigint, epoch bigint").json(folder)
    latest = rows.groupBy("word").agg(F.max_by("count", F.struct("epoch", "count")).alias("count"))
    return latest.select(F.unbase64("word").cast("string").alias("word"), "count")


def word_publish_and_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every word record to a new topic, then count that topic."""
    run = run_folder(spark, "word_publish_and_count")
    dump = distinct_records(read_table(spark, sf_dir, "word_feed"), columns=["value", "timestamp"])
    topic = FileTopic(spark, f"{run}/topics/words", name="words", partitions=4)
    topic.publish(dump, key=None, value="value", timestamp="timestamp")
    table = run_word_count(spark, topic, f"{run}/wordcount/counts", f"{run}/checkpoint",
                           namespace=f"wc_{run[-12:]}")
    return table.current()


def topic_stream_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record of the topic from the earliest offset, envelope untouched."""
    from tidewater.sources.topics import ENVELOPE_SCHEMA, dump_topic
    from tidewater.streaming.sinks import to_table

    run = run_folder(spark, "topic_stream_read")
    records = BatchTable(spark, f"{run}/records", ENVELOPE_SCHEMA)
    run_available(
        distinct_records(dump_topic(spark, sf_dir, "word_feed").read_stream(fail_on_data_loss=True))
        .writeStream.foreachBatch(to_table(records))
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return records.rows()


def company_order_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lifetime count of order records per exact company name, in a keyed table."""
    run, replay = _scenario(spark, sf_dir, "company_order_count", table="order_feed", copy=False)
    table = KeyedTable(spark, f"{run}/counts", "stockName string, count bigint", keys=("stockName",))
    orders = decode_orders(distinct_records(replay.stream()), time_name=None)
    run_available(
        running_count(orders, "stockName")
        .writeStream.outputMode("update")
        .foreachBatch(upsert_into(table))
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return table.current()
