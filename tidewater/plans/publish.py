"""Publishing records to topics.

Each job encodes rows as topic records and publishes them in one distributed
write (no per-row producer loop), then reads the topic back. Offline the
topic is a ``FileTopic``; ``KafkaTopic`` offers the same ``publish``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import ORDER_FIELDS, decode_orders, decode_readings, encode_json, encode_number
from tidewater.sources.tables import read_table
from tidewater.sources.topics import FileTopic, distinct_records
from tidewater.workspace import run_folder


def read_back(topic: FileTopic) -> DataFrame:
    """Messages of a topic as text: ``key, value, topic``."""
    return topic.read().select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "topic"
    )


def _topic(spark: SparkSession, label: str, name: str, partitions: int) -> FileTopic:
    return FileTopic(spark, f"{run_folder(spark, label)}/topics/{name}", name=name, partitions=partitions)


def listing_topic_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings published unkeyed to ``companies``, payload bytes unchanged."""
    topic = _topic(spark, "listing_topic_publish", "companies", 2)
    records = distinct_records(read_table(spark, sf_dir, "listing_feed"), columns=["value"])
    topic.publish(records, key=None, value="value")
    return read_back(topic)


def reading_topic_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings published to ``readings``, keyed by device, kWh as text."""
    topic = _topic(spark, "reading_topic_publish", "readings", 6)
    readings = decode_readings(distinct_records(read_table(spark, sf_dir, "meter_feed"), columns=["key", "value"]))
    topic.publish(readings.select("deviceId", encode_number("kwh").alias("v")), key="deviceId", value="v")
    return read_back(topic)


def order_topic_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders published unkeyed to ``stocks`` as compact JSON objects."""
    topic = _topic(spark, "order_topic_publish", "stocks", 3)
    orders = decode_orders(distinct_records(read_table(spark, sf_dir, "order_feed"), columns=["value"]), time_name=None)
    topic.publish(orders.select(encode_json(*ORDER_FIELDS).alias("v")), key=None, value="v")
    return read_back(topic)
