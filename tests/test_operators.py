"""Operators on small rows built here (times and keys made up for the test)."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import status
from tidewater.operators.silence import silent_spans

from .streams import at


def test_silent_spans_inside_and_across_slices(spark):
    rows = [("a", at(t)) for t in (0, 100, 700.5, 1300.5, 3000, 3000)] + [(None, at(0)), (None, at(601))]
    events = spark.createDataFrame(rows, "deviceId string, readingTime timestamp")
    got = {
        (r.deviceId, r.silentFrom, r.silentTo, r.seconds)
        for r in silent_spans(events, "deviceId", "readingTime", gap="10 minutes").collect()
    }
    assert got == {
        ("a", at(100).replace(tzinfo=None), at(700.5).replace(tzinfo=None), 600.5),
        ("a", at(1300.5).replace(tzinfo=None), at(3000).replace(tzinfo=None), 1699.5),
        (None, at(0).replace(tzinfo=None), at(601).replace(tzinfo=None), 601.0),
    }


def test_csv_round_trip_keeps_values_exactly(spark):
    from tidewater.sources.tables import read_csv, write_csv
    from tidewater.workspace import run_folder

    # Made-up company names with spaces, quotes, commas, a backslash and a repeated header.
    names = ["a", None, " b ", 'q"x', "c,d", "back\\slash", "companyName", "naïve", "trail  "]
    path = f"{run_folder(spark, 'test-csv')}/companies.csv"
    write_csv(spark.createDataFrame([(n,) for n in names], "companyName string"), path)
    back = read_csv(spark, path)
    assert back.schema.simpleString() == "struct<companyName:string>"
    assert sorted(r[0] for r in back.collect()) == sorted(n for n in names if n is not None)


def test_kafka_topic_builds_connector_options(spark):
    from tidewater.sources.topics import KafkaTopic

    # Made-up broker address; no connection is made.
    topic = KafkaTopic(spark, servers="broker-1:9092,broker-2:9092", name="words", options={"kafka.security.protocol": "SSL"})
    source = topic.source_options(fail_on_data_loss=False)
    assert source == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "subscribe": "words",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "kafka.security.protocol": "SSL",
    }
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "topic": "words",
        "kafka.security.protocol": "SSL",
    }


def test_file_topic_publish_assigns_unique_offsets(spark):
    from tidewater.sources.topics import FileTopic, distinct_records
    from tidewater.workspace import run_folder

    topic = FileTopic(spark, f"{run_folder(spark, 'test-publish')}/t", name="t", partitions=3)
    rows = spark.createDataFrame([(f"k{i % 5}" if i % 4 else None, f"v{i}") for i in range(200)], "key string, value string")
    topic.publish(rows.repartition(4))
    topic.publish(rows)
    published = topic.read()
    assert published.count() == 400
    assert distinct_records(published).count() == 400
    keyed = published.where("key IS NOT NULL").groupBy("key").agg(F.countDistinct("partition")).collect()
    assert all(r[1] == 1 for r in keyed)


def test_partial_sums_take_linear_time_however_many_keys(monkeypatch):
    merged, sums = [], status._sums
    monkeypatch.setattr(status, "_sums", lambda parts, key: merged.append(sum(map(len, parts))) or sums(parts, key))
    chunks = [pd.DataFrame({"k": [b"%d" % (i % 3000) for i in range(n, n + 10)], "v": 0.5}) for n in range(0, 6000, 10)]
    got = [row for out in status._pre_aggregate("k", "v", compact_rows=100)(iter(chunks)) for row in out.itertuples(index=False)]
    assert sorted((r.k, r.n, r.total, r.nan) for r in got) == sorted((b"%d" % k, 2, 1.0, False) for k in range(3000))
    assert sum(merged) < 4 * 6000


def test_partial_sums_keep_null_keys_nan_and_infinity():
    rows = pd.DataFrame({"k": [b"a", None, b"a", None, b"b", b"c"], "v": [1.0, 2.0, math.nan, 3.0, None, math.inf]})
    chunks = [rows[1:2], rows, rows[:0], rows]
    got = {r.k: (r.n, r.total, r.nan) for out in status._pre_aggregate("k", "v", 2)(iter(chunks)) for r in out.itertuples()}
    assert got == {b"a": (4, 0.0, True), None: (5, 12.0, False), b"b": (2, 0.0, True), b"c": (2, math.inf, False)}
