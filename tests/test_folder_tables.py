"""Topic dumps stored as folders of part files, offsets of many publishes, and strict payloads."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tidewater.functions import parse_json_object
from tidewater.plans import word_count
from tidewater.sources.topics import FileTopic, distinct_records
from tidewater.streaming.runner import _idle_past
from tidewater.workspace import run_folder, touch


@pytest.fixture(scope="module")
def folders(spark, data_root):
    whole = f"{data_root}/sf0.001"
    parts = run_folder(spark, "parts")
    spark.read.parquet(f"{whole}/word_feed.parquet").repartition(3).write.parquet(f"{parts}/word_feed.parquet")
    return whole, parts


@pytest.mark.parametrize("job", [word_count.word_running_count, word_count.topic_stream_read, word_count.word_count_restart])
def test_folder_of_files_gives_the_same_rows(spark, folders, job):
    whole, parts = (as_multiset(job(spark, folder).collect()) for folder in folders)
    assert whole and whole == parts


def test_offsets_go_on_after_very_many_publishes(spark):
    topic = FileTopic(spark, run_folder(spark, "topic"))
    rows = spark.range(100).select(F.col("id").cast("string").alias("value")).repartition(3)
    topic.publish(rows, key=None)
    first = topic.read().agg(F.max("offset")).first()[0]
    touch(spark, f"{topic.path}/_publishes/{1 << 60:020d}")  # as if much had been published since
    topic.publish(rows, key=None)
    offsets = [r.offset for r in topic.read().collect()]
    assert len(set(offsets)) == 200
    assert sum(o > first for o in offsets) == 100
    assert min(o for o in offsets if o > first) >= 1 << 60


def test_a_publish_that_dies_or_overlaps_never_shares_offsets(spark, monkeypatch):
    topic = FileTopic(spark, run_folder(spark, "topic"))
    rows = spark.range(50).select(F.col("id").cast("string").alias("value")).repartition(3)

    def die(*_):
        raise OSError("stopped before the marker was written")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr("tidewater.sources.topics.touch", die)
        topic.publish(rows, key=None)
    begun = [topic._reserve(), topic._reserve()]  # two more publishes that have not ended
    topic.publish(rows, key=None)
    topic.publish(rows.limit(0), key=None)
    topic.publish(rows, key=None)
    assert distinct_records(topic.read()).count() == topic.read().count() == 150
    assert not set(begun) & {r.offset for r in topic.read().collect()}


# Made-up payloads, each malformed in its own way.
@pytest.mark.parametrize("text", ['{"stockName":"a"}]', '{"stockName":"a"}] x', "{'stockName':'a'}", '{"stockName":"a","x":NaN}', '{"stockName":"a"} {}'])
def test_payloads_that_are_not_one_object(spark, text):
    row = spark.createDataFrame([(text,)], "value string").select(parse_json_object("value").alias("order")).first()
    assert row.order is None


def test_silence_counts_from_the_end_of_the_last_data_batch():
    data = {"timestamp": "2026-03-02T00:00:00.000Z", "numInputRows": 5, "durationMs": {"triggerExecution": 2000}}
    idle = {"timestamp": "2026-03-02T00:00:11.000Z", "numInputRows": 0, "durationMs": {}}
    assert not _idle_past([data, idle], 10)
    assert _idle_past([data, idle | {"timestamp": "2026-03-02T00:00:12.500Z"}], 10)
