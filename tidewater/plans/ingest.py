"""Topic-to-table ingestion jobs.

Each streams a topic into a typed table, one row per record, keyed by the
record's partition and offset. The sink writes every micro-batch under its
batch id as a new attempt and readers take the latest completed attempt, so a
batch delivered twice after a failure counts once;
records repeated in the topic are kept once by the de-duplication on the
record id. Progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import (
    decode_orders,
    decode_text,
    json_object_candidates,
    parse_reading,
    single_object,
)
from tidewater.plans.replay import Replay, utc
from tidewater.plans.sql_text import (
    LISTINGS_CTE,
    ORDER_SHARES,
    ORDER_STOCK_NAME,
    ORDER_TYPE,
    ORDERS_CTE,
    READINGS_CTE,
    distinct_records_sql,
)
from tidewater.sources.topics import distinct_records
from tidewater.streaming.runner import run_available
from tidewater.streaming.sinks import to_table
from tidewater.streaming.tables import BatchTable
from tidewater.workspace import run_folder

ORDER_TABLE = (
    "partition int, offset bigint, stockName string, numberOfShares int, orderType string, "
    "stockInputTime timestamp"
)
READING_TABLE = "partition int, offset bigint, deviceId string, kwh double, readingTime timestamp"
LISTING_TABLE = "partition int, offset bigint, companyName string, companyTradingTime timestamp"
QUARANTINE_TABLE = "partition int, offset bigint, value binary, reason string"
ORDER_ROWS = "stockName string, numberOfShares int, orderType string, stockInputTime timestamp"
EIGHT = utc(2026, 3, 2, 8)
SIXTEEN = utc(2026, 3, 2, 16)

# DuckDB statement (tables as views) of the typed tables.
ORDER_TABLE_SQL = (
    f"WITH {ORDERS_CTE} SELECT \"partition\", \"offset\", stockName, numberOfShares, orderType, stockInputTime "
    "FROM orders_decoded"
)
READING_TABLE_SQL = (
    f"WITH {READINGS_CTE} SELECT \"partition\", \"offset\", deviceId, kwh, readingTime FROM readings_decoded"
)
LISTING_TABLE_SQL = (
    "SELECT \"partition\", \"offset\", decode(value) AS companyName, \"timestamp\" AS companyTradingTime "
    f"FROM {distinct_records_sql('listing_feed')}"
)

# DuckDB statement: the records set aside, with the first check each fails.
ORDER_QUARANTINE_SQL = f"""WITH checked AS (
SELECT "partition", "offset", value,
       CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS complete,
       {ORDER_STOCK_NAME} AS stockName, {ORDER_SHARES} AS numberOfShares, {ORDER_TYPE} AS orderType
FROM {distinct_records_sql('order_feed')}),
judged AS (SELECT "partition", "offset", value,
       CASE WHEN NOT complete THEN 'payload' WHEN stockName IS NULL THEN 'stockName'
            WHEN coalesce(numberOfShares, 0) < 1 THEN 'numberOfShares'
            WHEN coalesce(orderType, '') NOT IN ('buy', 'sell') THEN 'orderType' END AS reason FROM checked)
SELECT * FROM judged WHERE reason IS NOT NULL"""


def order_rows(records: DataFrame) -> DataFrame:
    return decode_orders(records, "stockInputTime", "partition", "offset")


def reading_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "partition",
        "offset",
        decode_text("key").alias("deviceId"),
        parse_reading(decode_text("value")).alias("kwh"),
        F.col("timestamp").alias("readingTime"),
    )


def listing_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "partition", "offset", decode_text("value").alias("companyName"), F.col("timestamp").alias("companyTradingTime")
    )


def ingest(spark: SparkSession, sf_dir: str, table: str, label: str, rows, schema: str) -> DataFrame:
    """Stream a topic dump into a typed table and return the table's rows."""
    run = run_folder(spark, label)
    replay = Replay(spark, sf_dir, table, run, copy=False)
    out = BatchTable(spark, f"{run}/table", schema)
    run_available(
        rows(distinct_records(replay.stream()))
        .writeStream.outputMode("append")
        .foreachBatch(to_table(out))
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return out.rows()


def order_topic_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order topic as a typed orders table, malformed payloads as null fields."""
    return ingest(spark, sf_dir, "order_feed", "order_topic_to_table", order_rows, ORDER_TABLE)


def reading_topic_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The meter topic as a typed readings table; non-numeric readings fail the job."""
    return ingest(spark, sf_dir, "meter_feed", "reading_topic_to_table", reading_rows, READING_TABLE)


def listing_topic_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The listing topic as a typed table of company name and listing time."""
    return ingest(spark, sf_dir, "listing_feed", "listing_topic_to_table", listing_rows, LISTING_TABLE)


def order_append_passthrough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded orders passed through in three batches, append mode: each row
    emitted once and never revised."""
    run = run_folder(spark, "order_append_passthrough")
    replay = Replay(spark, sf_dir, "order_feed", run)
    out = BatchTable(spark, f"{run}/orders", ORDER_ROWS)
    for part in replay.by_time(EIGHT, SIXTEEN):
        replay.feed(part)
        run_available(
            order_rows(distinct_records(replay.stream()))
            .drop("partition", "offset")
            .writeStream.outputMode("append")
            .foreachBatch(to_table(out))
            .option("checkpointLocation", f"{run}/checkpoint")
        )
    return out.rows()


def checked_orders(records: DataFrame) -> DataFrame:
    """Order rows with their payload ``value`` and ``reason``: the first check the record fails, null for none.

    The payload must be one complete JSON object, ``stockName`` a string,
    ``numberOfShares`` a whole number from 1 up that fits 32 bits, and
    ``orderType`` ``buy`` or ``sell``.
    """
    parsed = records.select(
        "partition", "offset", "value", F.col("timestamp").alias("stockInputTime"),
        json_object_candidates(decode_text("value")).alias("_orders"),
    )
    order = F.col("_order")
    reason = (
        F.when(order.isNull(), "payload")
        .when(order.stockName.isNull(), "stockName")
        .when(F.coalesce(order.numberOfShares, F.lit(0)) < 1, "numberOfShares")
        .when(~F.coalesce(order.orderType, F.lit("")).isin("buy", "sell"), "orderType")
    )
    return parsed.withColumn("_order", single_object("_orders")).select(
        "partition", "offset", "value", "_order.*", "stockInputTime", reason.alias("reason")
    )


def split_orders(valid: BatchTable, quarantine: BatchTable):
    """``foreachBatch`` function sending each checked order to one of two tables."""

    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()  # both writes read the batch
        try:
            valid.write_batch(df.where("reason IS NULL").drop("value", "reason"), batch_id)
            aside = df.where("reason IS NOT NULL").select("partition", "offset", "value", "reason")
            quarantine.write_batch(aside, batch_id)
        finally:
            df.unpersist()

    return run


def ingest_checked_orders(spark: SparkSession, sf_dir: str) -> tuple[BatchTable, BatchTable]:
    """Stream the order topic into a table of valid orders and a quarantine of all other records."""
    run = run_folder(spark, "order_quarantine")
    valid = BatchTable(spark, f"{run}/orders", ORDER_TABLE)
    quarantine = BatchTable(spark, f"{run}/quarantine", QUARANTINE_TABLE)
    replay = Replay(spark, sf_dir, "order_feed", run, copy=False)
    run_available(
        checked_orders(distinct_records(replay.stream()))
        .writeStream.outputMode("append")
        .foreachBatch(split_orders(valid, quarantine))
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return valid, quarantine


def order_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The records that are no valid orders, each with its payload and the reason."""
    return ingest_checked_orders(spark, sf_dir)[1].rows()
