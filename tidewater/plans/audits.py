"""Checks of tables and topics: what disagrees, what a join drops, how late records arrive."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.records import decode_orders, decode_text
from tidewater.plans.sql_text import ORDERS_CTE, distinct_records_sql
from tidewater.sources.tables import read_table
from tidewater.sources.topics import distinct_records

TOPIC_TABLES = ["word_feed", "meter_feed", "order_feed", "listing_feed"]
# Offsets per window when lateness is measured: no window holds more records than this.
OFFSETS_PER_WINDOW = 1_000_000

# DuckDB statement (tables as views): names that are not on the company sheet, and names close to them.
UNLISTED_SQL = f"""WITH {ORDERS_CTE},
names AS (SELECT stockName, count(*) AS orders FROM orders_decoded
          WHERE stockName IS NULL OR stockName NOT IN (SELECT companyName FROM company_sheet WHERE companyName IS NOT NULL)
          GROUP BY stockName),
sheet AS (SELECT DISTINCT companyName FROM company_sheet WHERE companyName IS NOT NULL)
SELECT stockName, companyName, orders FROM names LEFT JOIN sheet
ON trim(lower(nfc_normalize(stockName)), ' \t\r\n') = trim(lower(nfc_normalize(companyName)), ' \t\r\n')"""

_TOPICS_SQL = " UNION ALL ".join(
    f'SELECT topic, "partition", "offset", "timestamp" FROM {distinct_records_sql(table)}' for table in TOPIC_TABLES
)
# DuckDB statement: records per topic and whole second of lateness.
DELAY_PROFILE_SQL = f"""WITH late AS (SELECT topic, date_diff('microsecond', "timestamp", max("timestamp") OVER (
    PARTITION BY topic, "partition" ORDER BY "offset")) AS us FROM ({_TOPICS_SQL})),
counted AS (SELECT topic, CAST(ceil(us / 1000000.0) AS BIGINT) AS delay_seconds, count(*) AS records
            FROM late GROUP BY 1, 2)
SELECT topic, delay_seconds, records, sum(records) OVER (PARTITION BY topic ORDER BY delay_seconds)
       / sum(records) OVER (PARTITION BY topic) AS share_kept FROM counted"""


def reconcile(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """Words on which a stored table (one row per word) and fresh counts disagree, and how."""
    both = stored.select(
        "word", F.col("count").cast("bigint").alias("stored"), F.lit(True).alias("kept"), F.lit(0).alias("counted")
    ).unionByName(counted.select("word", F.lit(None).cast("bigint").alias("stored"), F.lit(False).alias("kept"),
                                 F.col("count").alias("counted")))
    words = both.groupBy("word").agg(
        F.max("stored").alias("stored"), F.max("kept").alias("kept"), F.sum("counted").alias("counted")
    )
    problem = (
        F.when(~F.col("kept"), "missing")
        .when(F.col("counted") == 0, "extra")
        .when(~F.col("stored").eqNullSafe(F.col("counted")), "different")
    )
    return words.select("word", problem.alias("problem"), "stored", "counted").where("problem IS NOT NULL")


def count_table_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The saved word counts checked against a fresh count of the whole word topic."""
    words = distinct_records(read_table(spark, sf_dir, "word_feed"), columns=["value"])
    counted = words.groupBy(decode_text("value").alias("word")).count()
    return reconcile(read_table(spark, sf_dir, "count_store"), counted)


def spelling(name: str | Column) -> Column:
    """A name in composed Unicode form and lower case, without white space around it."""

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda n: unicodedata.normalize("NFC", n).lower().strip(" \t\r\n"), na_action="ignore")

    return plain(name)


def order_company_unlisted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Company names that the static join drops, with their orders and the
    listed names that differ only in spelling form. Forms are computed once
    per distinct name, not per order."""
    orders = distinct_records(read_table(spark, sf_dir, "order_feed"), columns=["value"])
    names = decode_orders(orders, None).groupBy("stockName").agg(F.count(F.lit(1)).alias("orders"))
    sheet = read_table(spark, sf_dir, "company_sheet").select("companyName").where("companyName IS NOT NULL").distinct()
    unlisted = names.join(sheet, names.stockName == sheet.companyName, "left_anti")
    close = sheet.withColumn("_form", spelling("companyName"))
    return (
        unlisted.withColumn("_form", spelling("stockName"))
        .join(close, "_form", "left")
        .select("stockName", "companyName", "orders")
    )


def lateness(records: DataFrame) -> DataFrame:
    """``topic, late_us``: how far each record's time lies behind the newest at its own or a lower offset.

    A topic partition may hold any number of records, so the running maximum
    is taken in windows of a fixed range of offsets, and one row per range
    carries the maximum on to the ranges after it.
    """
    keys = ["topic", "partition", "_range"]
    ranged = records.select(
        "topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / OFFSETS_PER_WINDOW).alias("_range")
    )
    earlier = Window.partitionBy("topic", "partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*keys).agg(F.max("timestamp").alias("_newest")).select(
        *keys, F.max("_newest").over(earlier).alias("_carried")
    )
    so_far = F.max("timestamp").over(Window.partitionBy(*keys).orderBy("offset"))
    newest = F.greatest("_so_far", "_carried")  # skips nulls
    return ranged.withColumn("_so_far", so_far).join(carried, keys).select(
        "topic", (F.unix_micros(newest) - F.unix_micros("timestamp")).alias("late_us")
    )


def watermark_delay_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic, the share of records that a watermark delay of so many seconds would keep."""
    topics = [distinct_records(read_table(spark, sf_dir, t), columns=["timestamp"]) for t in TOPIC_TABLES]
    late = lateness(reduce(DataFrame.unionByName, topics))
    seconds = F.expr("(late_us + 999999) div 1000000")
    counted = late.groupBy("topic", seconds.alias("delay_seconds")).agg(F.count(F.lit(1)).alias("records"))
    topic = Window.partitionBy("topic")
    kept = F.sum("records").over(topic.orderBy("delay_seconds")) / F.sum("records").over(topic)
    return counted.withColumn("share_kept", kept)
