"""Hourly reports and continued counts, against counts made in Python."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.functions.records import decode_readings
from tidewater.plans import hourly, word_count
from tidewater.sources.tables import read_table
from tidewater.sources.topics import distinct_records

FOLDERS = ["sf0.001", "odd"]


def word_bytes(df, *others):
    """Rows with the column ``word`` as bytes, since a topic may hold words that are no valid text."""
    return [(bytes(r[0]) if r[0] is not None else None, *r[1:]) for r in df.select(F.col("word").cast("binary"), *others).collect()]


def topic_words(spark, path):
    records = distinct_records(read_table(spark, path, "word_feed"))
    return word_bytes(records.select(F.col("value").alias("word"), "timestamp"), "timestamp")


@pytest.mark.parametrize("folder", FOLDERS)
def test_trending_words(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    counts = defaultdict(Counter)
    for word, time in topic_words(spark, path):
        counts[time.replace(minute=0, second=0, microsecond=0)][word] += 1
    expected = Counter()
    for hour in sorted(counts)[1:]:
        before = counts.get(hour - timedelta(hours=1), Counter())
        risen = sorted((before[w] - n, w) for w, n in counts[hour].items() if w and n > before[w])
        expected.update((w, hour, i + 1, counts[hour][w], before[w]) for i, (_, w) in enumerate(risen[:10]))
    got = hourly.word_trending(spark, path)
    assert Counter(word_bytes(got, "hour", "rank", "count", "before")) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_continue_from_the_saved_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = dict(word_bytes(read_table(spark, path, "count_store"), "count"))
    for word, n in Counter(word for word, _ in topic_words(spark, path)).items():
        expected[word] = (expected.get(word) or 0) + n
    got = word_bytes(word_count.word_count_continue(spark, path), "count")
    assert len(got) == len(expected) and dict(got) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_are_within_half_a_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    readings = defaultdict(list)
    meter = decode_readings(distinct_records(read_table(spark, path, "meter_feed")), time_name="time")
    for device, kwh, time in meter.select("deviceId", "kwh", "time").collect():
        if kwh == kwh:
            for hour in (None, time.replace(minute=0, second=0, microsecond=0)):
                readings[device, hour].append(kwh)
    got = {(r.deviceId, r.hour): r for r in hourly.device_reading_percentiles(spark, path).collect()}
    assert {k: r.readings for k, r in got.items()} == {k: len(v) for k, v in readings.items()}
    for key, row in got.items():
        own = readings[key]
        for value, least, most in ((row.median, 0.495, 0.505), (row.p99, 0.985, 0.995)):
            assert value in own
            assert sum(v < value for v in own) <= most * len(own) and sum(v <= value for v in own) >= least * len(own)
