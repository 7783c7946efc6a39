"""The device status job: lifetime statistics per device with an ON/OFF status.

Readings arrive keyed by device id, the value a number of kilowatt-hours as
text (a null reading counts as 0.0, text that is not a number stops the job).
Every batch emits, for each device it has readings for, the lifetime count,
total and mean with status ON; a device silent for 10 seconds of processing
time is emitted once as OFF with unchanged totals; its next reading turns it
ON again.

A topic that may repeat records takes two queries. The first copies each record
once into a topic of its own (``distinct_writer``), so what was seen is kept on
disk and not in state. The second keeps the status.

Plan per micro-batch of the second: scan -> decode and parse (JVM) -> per-task
partial (count, total) per device (Arrow) -> shuffle on the device -> keyed fold
with timers (Arrow) -> update-mode sink.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import decode_readings, decode_text, encode_json
from tidewater.operators.aggregates import running_stats, status_struct
from tidewater.operators.silence import silent_spans
from tidewater.operators.status import duration_ms, status_fold
from tidewater.plans.replay import Replay, utc
from tidewater.plans.sql_text import READING_KWH, READINGS_CTE
from tidewater.sources.tables import read_table
from tidewater.sources.topics import FileTopic, distinct_records
from tidewater.streaming.runner import run_available, run_once, run_past_timeout, tee
from tidewater.streaming.sinks import append_new_to, print_written, publish_to, to_table, upsert_into
from tidewater.streaming.tables import BatchTable, KeyedTable
from tidewater.workspace import run_folder

STATUS_SCHEMA = "deviceId string, numOfReadings bigint, total double, avg double, status string"
STATS_SCHEMA = "deviceId string, numOfReadings bigint, total double, avg double"
USAGE_SCHEMA = "deviceId string, hour timestamp, readings bigint, total double"
TIMEOUT = "10 seconds"
# Boundaries of the scripted runs: noon, and 18:00 UTC for the timeout runs.
NOON = utc(2026, 3, 2, 12)
EVENING = utc(2026, 3, 2, 18)

# DuckDB statement (tables as views): lifetime statistics per device.
DEVICE_STATS_SQL = f"""WITH {READINGS_CTE}
SELECT deviceId, count(*) AS numOfReadings, sum(kwh) AS total, sum(kwh) / count(*) AS avg
FROM readings_decoded GROUP BY deviceId"""

# DuckDB statement: the last status per device after a pause between the records
# before 18:00 and the rest; ON if the device reported after the pause.
STATUS_AFTER_SILENCE_SQL = f"""WITH {READINGS_CTE}
SELECT deviceId, count(*) AS numOfReadings, sum(kwh) AS total, sum(kwh) / count(*) AS avg,
       CASE WHEN max(readingTime) >= TIMESTAMPTZ '2026-03-02 18:00:00+00' THEN 'ON' ELSE 'OFF' END AS status
FROM readings_decoded GROUP BY deviceId"""

# DuckDB statement: every status row emitted across that pause.
STATUS_CHANGELOG_SQL = f"""WITH {READINGS_CTE},
early AS (SELECT deviceId, count(*) AS n, sum(kwh) AS t FROM readings_decoded
          WHERE readingTime < TIMESTAMPTZ '2026-03-02 18:00:00+00' GROUP BY deviceId),
lifetime AS (SELECT deviceId, count(*) AS n, sum(kwh) AS t,
                    max(readingTime) >= TIMESTAMPTZ '2026-03-02 18:00:00+00' AS late
             FROM readings_decoded GROUP BY deviceId)
SELECT deviceId, n AS numOfReadings, t AS total, t / n AS avg, 'ON' AS status FROM early
UNION ALL
SELECT deviceId, n, t, t / n, 'ON' FROM lifetime WHERE late
UNION ALL
SELECT e.deviceId, e.n, e.t, e.t / e.n, 'OFF' FROM early e
JOIN lifetime l ON l.deviceId IS NOT DISTINCT FROM e.deviceId WHERE NOT l.late"""

# DuckDB statement: the per-batch fold over two batches split at noon.
STATE_FOLD_SQL = f"""WITH {READINGS_CTE},
first AS (SELECT deviceId, count(*) AS n, sum(kwh) AS t FROM readings_decoded
          WHERE readingTime < TIMESTAMPTZ '2026-03-02 12:00:00+00' GROUP BY deviceId),
lifetime AS (SELECT deviceId, count(*) AS n, sum(kwh) AS t,
                    max(readingTime) >= TIMESTAMPTZ '2026-03-02 12:00:00+00' AS later
             FROM readings_decoded GROUP BY deviceId)
SELECT CAST(0 AS BIGINT) AS batch_id, deviceId, n AS numOfReadings, t AS total, t / n AS avg, 'ON' AS status FROM first
UNION ALL
SELECT CAST(1 AS BIGINT), deviceId, n, t, t / n, 'ON' FROM lifetime WHERE later"""

# DuckDB statement: each device's readings and energy per hour, a reading sent twice counted once.
HOURLY_USAGE_SQL = f"""SELECT decode(key) AS deviceId, date_trunc('hour', "timestamp") AS hour,
       count(*) AS readings, sum({READING_KWH}) AS total
FROM (SELECT DISTINCT key, value, "timestamp" FROM meter_feed) GROUP BY 1, 2"""

# DuckDB statement: readings further apart than 10 minutes, per device.
SILENT_SPANS_SQL = f"""WITH {READINGS_CTE},
ordered AS (SELECT deviceId, readingTime,
                   lead(readingTime) OVER (PARTITION BY deviceId ORDER BY readingTime) AS nxt
            FROM readings_decoded)
SELECT deviceId, readingTime AS silentFrom, nxt AS silentTo,
       date_diff('microsecond', readingTime, nxt) / 1000000.0 AS seconds
FROM ordered WHERE date_diff('microsecond', readingTime, nxt) > 600000000"""


def readings(records: DataFrame, dedupe: bool = True, horizon: str | None = None) -> DataFrame:
    """``deviceId, kwh`` rows of a meter topic, one per record.

    ``horizon`` bounds the de-duplication state (see ``distinct_records``).
    """
    return decode_readings(distinct_records(records, horizon=horizon) if dedupe else records)


def device_status(
    records: DataFrame, timeout: str | None = TIMEOUT, dedupe: bool = True, horizon: str | None = None
) -> DataFrame:
    """The status changelog ``deviceId, numOfReadings, total, avg, status``."""
    return status_fold(readings(records, dedupe, horizon), "deviceId", "kwh", timeout)


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STATUS_SCHEMA, keys=("deviceId",))


def status_writer(records: DataFrame, sink, checkpoint: str, timeout: str | None = TIMEOUT, dedupe: bool = True,
                  horizon: str | None = None):
    """Update-mode writer of the status changelog into a ``foreachBatch`` sink.

    ``dedupe=False`` suits a source that never repeats a record id (Kafka).
    """
    return (
        device_status(records, timeout, dedupe, horizon)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )


def distinct_writer(records: DataFrame, topic: FileTopic, checkpoint: str):
    """Writer of the query that copies every record once into ``topic``, in however many batches its copies arrive."""
    return (
        records.writeStream.outputMode("append")
        .foreachBatch(append_new_to(topic))
        .option("checkpointLocation", checkpoint)
    )


def _distinct_stream(replay: Replay, run: str, **options) -> DataFrame:
    """The replayed topic as a stream without copies, up to date with what was fed."""
    topic = FileTopic(replay.spark, f"{run}/topics/distinct", name="meter_feed")
    run_once(distinct_writer(replay.stream(**options), topic, f"{run}/distinct"))
    return topic.read_stream()


def _timeout_s(timeout: str) -> float:
    return duration_ms(timeout) / 1000.0


def _nested(table: KeyedTable) -> DataFrame:
    return status_struct(table.current())


def device_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lifetime count, total and mean reading per device, over the whole stream.

    A native streaming aggregation: no Python, partial aggregation before the
    shuffle.
    """
    run = run_folder(spark, "device_stats")
    table = KeyedTable(spark, f"{run}/stats", STATS_SCHEMA, keys=("deviceId",))
    replay = Replay(spark, sf_dir, "meter_feed", run, copy=False)
    run_available(
        running_stats(readings(replay.stream()))
        .writeStream.outputMode("update")
        .foreachBatch(upsert_into(table))
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return table.current()


def lifetime_status_struct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device's lifetime statistics as a key plus one nested ON status."""
    meter = distinct_records(read_table(spark, sf_dir, "meter_feed"), columns=["key", "value"])
    return status_struct(running_stats(readings(meter, dedupe=False)))


def device_state_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two batches folded into per-device state; one ON row per device touched
    per batch, with totals up to that batch. No device times out."""
    run = run_folder(spark, "device_state_fold")
    log = BatchTable(spark, f"{run}/changelog", STATUS_SCHEMA)
    replay = Replay(spark, sf_dir, "meter_feed", run)
    for part in replay.by_time(NOON):
        replay.feed(part)
        run_once(status_writer(replay.stream(), to_table(log), f"{run}/checkpoint", timeout=None))
    return log.read().select(F.col("batch_id").cast("bigint"), *[c.split()[0] for c in STATUS_SCHEMA.split(", ")])


def device_power_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The job as deployed: status changelog printed untruncated and kept per
    device; the stream then runs on past the timeout, so every device ends OFF."""
    run = run_folder(spark, "device_power_status")
    table = status_table(spark, f"{run}/status")
    replay = Replay(spark, sf_dir, "meter_feed", run, copy=False)
    run_past_timeout(
        status_writer(_distinct_stream(replay, run, fail_on_data_loss=False),
                      tee(upsert_into(table), print_written(table, truncate=False)), f"{run}/checkpoint", dedupe=False),
        _timeout_s(TIMEOUT),
    )
    return _nested(table)


def device_status_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop after the first half of the topic and restart on the checkpoint;
    totals and statuses continue as if the job never stopped."""
    run = run_folder(spark, "device_status_restart")
    table = status_table(spark, f"{run}/status")
    replay = Replay(spark, sf_dir, "meter_feed", run)
    first, rest = replay.by_position()
    replay.feed(first)
    run_once(status_writer(_distinct_stream(replay, run), upsert_into(table), f"{run}/checkpoint", dedupe=False))
    replay.feed(rest)
    run_past_timeout(
        status_writer(_distinct_stream(replay, run), upsert_into(table), f"{run}/checkpoint", dedupe=False),
        _timeout_s(TIMEOUT),
    )
    return _nested(table)


def _two_runs_across_silence(spark: SparkSession, sf_dir: str, label: str, sink_for) -> None:
    """Readings before 18:00 in one batch; more than the timeout later, the
    rest in one batch; stop before another timeout passes."""
    run = run_folder(spark, label)
    sink = sink_for(run)
    replay = Replay(spark, sf_dir, "meter_feed", run)
    early, late = replay.by_time(EVENING)
    replay.feed(early)
    run_once(status_writer(_distinct_stream(replay, run), sink, f"{run}/checkpoint", dedupe=False))
    first_done = time.time()
    replay.feed(late)
    records = _distinct_stream(replay, run)
    wait = _timeout_s(TIMEOUT) + 1.0 - (time.time() - first_done)
    if wait > 0:
        time.sleep(wait)
    run_once(status_writer(records, sink, f"{run}/checkpoint", dedupe=False))


def device_inactivity_timeout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices silent across the pause end OFF with their totals; the others ON."""
    holder = {}

    def sink_for(run):
        holder["t"] = status_table(spark, f"{run}/status")
        return upsert_into(holder["t"])

    _two_runs_across_silence(spark, sf_dir, "device_inactivity_timeout", sink_for)
    return holder["t"].current()


def device_status_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The status changelog kept in a table keyed by device."""
    holder = {}

    def sink_for(run):
        holder["t"] = status_table(spark, f"{run}/status")
        return upsert_into(holder["t"])

    _two_runs_across_silence(spark, sf_dir, "device_status_upsert", sink_for)
    return holder["t"].current()


def device_status_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every status row emitted across the pause: ON rows, then one OFF per silent device."""
    holder = {}

    def sink_for(run):
        holder["t"] = BatchTable(spark, f"{run}/changelog", STATUS_SCHEMA)
        return to_table(holder["t"])

    _two_runs_across_silence(spark, sf_dir, "device_status_changelog", sink_for)
    return holder["t"].rows()


def device_status_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every status change as a keyed JSON record; the latest message
    per device gives its status."""
    run = run_folder(spark, "device_status_publish")
    topic = FileTopic(spark, f"{run}/topics/status", name="status", partitions=4)
    replay = Replay(spark, sf_dir, "meter_feed", run, copy=False)

    def publish(df: DataFrame, batch_id: int) -> None:
        messages = df.select(
            F.col("deviceId").alias("key"),
            encode_json("numOfReadings", "total", "avg", "status").alias("value"),
        )
        publish_to(topic, key="key", value="value")(messages, batch_id)

    run_past_timeout(
        status_writer(_distinct_stream(replay, run), publish, f"{run}/checkpoint", dedupe=False), _timeout_s(TIMEOUT)
    )
    return latest_status(topic.read())


def latest_status(messages: DataFrame) -> DataFrame:
    """Latest message per key of a status topic, decoded; offsets, unlike clocks, never step back."""
    fields = "numOfReadings bigint, total double, avg double, status string"
    latest = messages.groupBy(F.col("key").cast("string").alias("deviceId")).agg(
        F.max_by(F.col("value").cast("string"), "offset").alias("value")
    )
    return latest.select("deviceId", F.from_json("value", fields).alias("s")).select("deviceId", "s.*")


def device_silent_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device, every stretch of more than 10 minutes of event time
    between two consecutive readings: when it fell silent and when it came
    back, with the length in seconds. Spots meters that drop out."""
    meter = distinct_records(read_table(spark, sf_dir, "meter_feed"), columns=["key", "timestamp"])
    events = meter.select(decode_text("key").alias("deviceId"), F.col("timestamp").alias("readingTime"))
    return silent_spans(events, "deviceId", "readingTime", gap="10 minutes")


def hourly_usage(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """``deviceId, hour, readings, total`` of a meter topic, per UTC clock hour.

    Records that agree in key, value and time are one reading that was sent
    or stored more than once. ``horizon`` bounds the state this takes, as in
    ``distinct_records``; without it no record is ever too late.
    """
    reading = ["key", "value", "timestamp"]
    once = records.select(*reading)
    if horizon is None:
        once = once.dropDuplicates(reading)
    else:
        once = once.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(reading)
    hour = F.timestamp_seconds(F.floor(F.unix_micros("readingTime") / 3_600_000_000) * 3600)
    return (
        decode_readings(once, time_name="readingTime")
        .groupBy("deviceId", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("kwh").alias("total"))
    )


def device_hourly_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device's energy use per clock hour, kept in a table by device and hour."""
    run = run_folder(spark, "device_hourly_usage")
    table = KeyedTable(spark, f"{run}/usage", USAGE_SCHEMA, keys=("deviceId", "hour"))
    replay = Replay(spark, sf_dir, "meter_feed", run, copy=False)
    run_available(
        hourly_usage(replay.stream())
        .writeStream.outputMode("update")
        .foreachBatch(upsert_into(table))
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return table.current()
