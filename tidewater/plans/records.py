"""Record-level jobs: decode, parse, encode and filter topic records.

Each reads a topic dump as a table, keeps one row per record id and applies
column functions. Plans are one scan with the needed columns only, one
shuffle for the de-duplication, and a projection inside whole-stage code
generation; there is no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import (
    ORDER_FIELDS,
    decode_orders,
    decode_readings,
    decode_text,
    encode_json,
    encode_key_value,
    event_time,
    within_interval,
)
from tidewater.plans.replay import utc
from tidewater.plans.sql_text import LISTINGS_CTE, ORDERS_CTE, READINGS_CTE, distinct_records_sql
from tidewater.sources.tables import read_table
from tidewater.sources.topics import distinct_records

# The window of the interval filter: 20 minutes from noon UTC.
FILTER_START = utc(2026, 3, 2, 12)
FILTER_WITHIN = "20 minutes"

# DuckDB statement (tables as views) of the record jobs.
READING_DECODE_SQL = f"SELECT decode(key) AS key, decode(value) AS value FROM {distinct_records_sql('meter_feed')}"
READING_PARSE_SQL = f"WITH {READINGS_CTE} SELECT deviceId, kwh FROM readings_decoded"
LISTING_EVENT_TIME_SQL = f"WITH {LISTINGS_CTE} SELECT companyName, companyTradingTime FROM listings_decoded"
ORDER_JSON_DECODE_SQL = f"WITH {ORDERS_CTE} SELECT stockName, numberOfShares, orderType FROM orders_decoded"
ORDER_FLATTEN_SQL = (
    f"WITH {ORDERS_CTE} SELECT stockName, numberOfShares, orderType, stockInputTime FROM orders_decoded"
)
ORDER_INTERVAL_FILTER_SQL = (
    f"WITH {ORDERS_CTE} SELECT stockName, numberOfShares, orderType, stockInputTime FROM orders_decoded "
    "WHERE stockInputTime BETWEEN TIMESTAMPTZ '2026-03-02 12:00:00+00' "
    "AND TIMESTAMPTZ '2026-03-02 12:00:00+00' + INTERVAL 20 MINUTE"
)


def _records(spark: SparkSession, sf_dir: str, table: str, *columns: str) -> DataFrame:
    """One row per record of the dump, with the record id and ``columns``."""
    return distinct_records(read_table(spark, sf_dir, table), columns=list(columns))


def word_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each word record's payload as one text column, exactly as sent."""
    return _records(spark, sf_dir, "word_feed", "value").select(decode_text("value").alias("word"))


def reading_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each meter record's key and value as text, nothing parsed."""
    recs = _records(spark, sf_dir, "meter_feed", "key", "value")
    return recs.select(decode_text("key").alias("key"), decode_text("value").alias("value"))


def listing_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listing records as the company name plus the record time as event time."""
    recs = _records(spark, sf_dir, "listing_feed", "value", "timestamp")
    return event_time(recs, "companyTradingTime", decode_text("value").alias("companyName"))


def order_json_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each order payload parsed against the order schema; malformed ones as nulls."""
    return decode_orders(_records(spark, sf_dir, "order_feed", "value"), time_name=None)


def order_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parsed order fields as top-level columns, plus the record time."""
    return decode_orders(_records(spark, sf_dir, "order_feed", "value", "timestamp"), "stockInputTime")


def reading_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each reading as ``deviceId, kwh``; null reads 0.0, non-numbers fail the job."""
    return decode_readings(_records(spark, sf_dir, "meter_feed", "key", "value"))


def order_json_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each decoded order as one compact JSON object of its non-null fields."""
    orders = decode_orders(_records(spark, sf_dir, "order_feed", "value"), time_name=None)
    return orders.select(encode_json(*ORDER_FIELDS).alias("value"))


def reading_key_value_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each reading as a keyed text record that reads back as the same double."""
    return encode_key_value(decode_readings(_records(spark, sf_dir, "meter_feed", "key", "value")), "deviceId", "kwh")


def order_interval_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose record time lies in the closed window after the start."""
    orders = decode_orders(_records(spark, sf_dir, "order_feed", "value", "timestamp"), "stockInputTime")
    return orders.where(within_interval("stockInputTime", F.lit(FILTER_START), FILTER_WITHIN))
