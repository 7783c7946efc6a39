"""Scripted micro-batches through the streaming jobs (inputs made up for the test)."""

import time

from tidewater.operators.aggregates import status_struct
from tidewater.plans import device_status, word_count
from tidewater.sources.topics import ENVELOPE_SCHEMA, FileTopic
from tidewater.streaming.runner import run_available, run_once
from tidewater.streaming.sinks import to_table, upsert_into
from tidewater.streaming.tables import BatchTable, KeyedTable
from tidewater.workspace import run_folder

from .conftest import as_multiset
from .streams import ScriptedTopic, at


def test_running_count_upserts_changed_words(spark):
    words = ScriptedTopic(spark, "test-words")
    table = KeyedTable(spark, f"{words.run}/counts", word_count.COUNT_SCHEMA, keys=("word",))
    log = BatchTable(spark, f"{words.run}/log", word_count.COUNT_SCHEMA)
    ckpt = f"{words.run}/checkpoint"

    def step():
        run_available(
            word_count.word_counts(words.stream())
            .writeStream.outputMode("update")
            .foreachBatch(lambda df, i: (upsert_into(table)(df, i), to_table(log)(df, i)))
            .option("checkpointLocation", ckpt)
        )

    words.add([(None, "red", 1), (None, "blue", 2), (None, "red", 3)])
    step()
    words.add([(None, v, 4) for v in ["red", "Red", "red blue", "it's", ""]] + [(None, None, 5)])
    step()
    assert as_multiset(table.current().collect()) == as_multiset(
        [("red", 3), ("blue", 1), ("Red", 1), ("red blue", 1), ("it's", 1), ("", 1), (None, 1)]
    )
    second = log.read(after=0, upto=1).select("word", "count").collect()
    assert "blue" not in {r.word for r in second}
    assert len(second) == 6


def test_a_topic_takes_each_record_once(spark):
    topic = FileTopic(spark, f"{run_folder(spark, 'test-once')}/topic")

    def add(*ids):
        rows = [(None, b"v", "t", part, offset, at(offset), 0) for part, offset in ids]
        topic.append_new(spark.createDataFrame(rows, ENVELOPE_SCHEMA))

    add((0, 1), (0, 5), (0, 5), (1, 5))
    add((0, 5), (0, 3), (0, 3), (1, 1), (0, 9))
    add((0, 1), (0, 9))
    got = sorted((r.partition, r.offset, bytes(r.value)) for r in topic.read().collect())
    assert got == [(0, 1, b"v"), (0, 3, b"v"), (0, 5, b"v"), (0, 9, b"v"), (1, 1, b"v"), (1, 5, b"v")]


def test_status_turns_off_after_silence_and_back_on(spark):
    meter = ScriptedTopic(spark, "test-meter")
    log = BatchTable(spark, f"{meter.run}/log", device_status.STATUS_SCHEMA)
    ckpt = f"{meter.run}/checkpoint"

    def step():
        run_once(device_status.status_writer(meter.stream(), to_table(log), ckpt, timeout="2 seconds"))

    meter.add([("d1", "1.0", 1), ("d1", "2.0", 2), ("d2", None, 3)])
    step()
    time.sleep(2.5)
    meter.add([("d3", "5", 4)])
    step()
    time.sleep(2.5)
    meter.add([("d1", "3.0", 5)])
    step()
    rows = log.read().select("batch_id", "deviceId", "numOfReadings", "total", "avg", "status").collect()
    assert as_multiset(rows) == as_multiset(
        [
            (0, "d1", 2, 3.0, 1.5, "ON"),
            (0, "d2", 1, 0.0, 0.0, "ON"),
            (1, "d3", 1, 5.0, 5.0, "ON"),
            (1, "d1", 2, 3.0, 1.5, "OFF"),
            (1, "d2", 1, 0.0, 0.0, "OFF"),
            (2, "d1", 3, 6.0, 2.0, "ON"),
            (2, "d3", 1, 5.0, 5.0, "OFF"),
        ]
    )


def test_status_keeps_nan_and_infinity(spark):
    meter = ScriptedTopic(spark, "test-meter-nan")
    table = KeyedTable(spark, f"{meter.run}/status", device_status.STATUS_SCHEMA, keys=("deviceId",))
    meter.add([("a", "NaN", 1), ("a", "1", 2), ("b", "Infinity", 3), ("b", "2", 4), ("c", "1e2", 5)])
    run_once(device_status.status_writer(meter.stream(), upsert_into(table), f"{meter.run}/ck", timeout=None))
    got = {r.deviceId: r for r in table.current().collect()}
    assert got["a"].numOfReadings == 2 and got["a"].total != got["a"].total
    assert got["b"].total == float("inf") and got["c"].avg == 100.0
    nested = status_struct(table.current()).schema["current_status"].dataType.simpleString()
    assert nested == "struct<numOfReadings:bigint,total:double,avg:double,status:string>"


def test_keyed_table_compaction_keeps_current_rows(spark):
    words = ScriptedTopic(spark, "test-compact")
    table = KeyedTable(spark, f"{words.run}/counts", word_count.COUNT_SCHEMA, keys=("word",))
    ckpt = f"{words.run}/checkpoint"

    def step():
        run_available(word_count.word_count_writer(words.stream(), table, ckpt))

    words.add([(None, "a", 1), (None, "b", 2)])
    step()
    words.add([(None, "a", 3), (None, None, 4)])
    step()
    before = as_multiset(table.current().collect())
    assert table.compact() == 1
    assert as_multiset(table.current().collect()) == before
    words.add([(None, "b", 5), (None, "c", 6)])
    step()
    assert as_multiset(table.current().collect()) == as_multiset([("a", 2), ("b", 2), (None, 1), ("c", 1)])
    read = table.current().inputFiles()
    assert any("_snapshots/upto=1/" in f for f in read)
    assert not any("/batch_id=0/" in f or "/batch_id=1/" in f for f in read)


def test_fanout_stops_all_and_raises_first_failure(spark):
    import pytest

    from tidewater.streaming.runner import await_all, start_all

    topic = ScriptedTopic(spark, "test-fanout")
    topic.add([(None, "x", 1)])

    def broken(df, batch_id):
        raise ValueError("sink down")

    slow = topic.stream().writeStream.format("noop").option("checkpointLocation", f"{topic.run}/a")
    bad = topic.stream().writeStream.foreachBatch(broken).option("checkpointLocation", f"{topic.run}/b")
    queries = start_all([slow.trigger(processingTime="1 second"), bad.trigger(availableNow=True)])
    with pytest.raises(Exception, match="sink down"):
        await_all(queries, timeout_s=120)
    assert not any(q.isActive for q in queries)


def test_device_status_restart_ends_off_with_lifetime_totals(spark, data_root):
    from tidewater.plans.device_status import device_status_restart, device_stats

    path = f"{data_root}/odd"
    got = device_status_restart(spark, path).select("deviceId", "current_status.*").collect()
    stats = device_stats(spark, path).collect()
    assert as_multiset(got) == as_multiset([(*r, "OFF") for r in stats])


def test_replayed_batch_is_a_new_attempt_and_replaces_the_first(spark):
    words = ScriptedTopic(spark, "test-attempts")
    log = BatchTable(spark, f"{words.run}/log", word_count.COUNT_SCHEMA)
    first = spark.createDataFrame([("a", 1), ("b", 1)], word_count.COUNT_SCHEMA)
    again = spark.createDataFrame([("a", 1)], word_count.COUNT_SCHEMA)
    log.write_batch(first, 0)
    time.sleep(0.01)
    log.write_batch(again, 0)
    assert as_multiset(log.rows().collect()) == as_multiset([("a", 1)])


def test_distinct_records_with_a_horizon_keeps_one_copy(spark):
    from tidewater.sources.topics import distinct_records

    topic = ScriptedTopic(spark, "test-horizon")
    topic.add([(None, "a", 1), (None, "b", 2)])
    # Made-up replayed segment: the same two records again, same offsets and times.
    topic.offset = 0
    topic.add([(None, "a", 1), (None, "b", 2), (None, "c", 3)])
    out = BatchTable(spark, f"{topic.run}/out", "value binary")
    run_available(
        distinct_records(topic.stream(), horizon="1 hour")
        .select("value")
        .writeStream.foreachBatch(to_table(out))
        .option("checkpointLocation", f"{topic.run}/ck")
    )
    assert sorted(bytes(r.value) for r in out.rows().collect()) == [b"a", b"b", b"c"]
