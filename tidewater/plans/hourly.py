"""Reports by clock hour (UTC): which words are on the rise, and how readings are spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.records import decode_readings, decode_text
from tidewater.plans.sql_text import distinct_records_sql
from tidewater.sources.tables import read_table
from tidewater.sources.topics import distinct_records
from tidewater.workspace import run_folder

TRENDING_WORDS = 10
#: Size of a reading summary; its quantiles are off by some 0.2 percent in rank, and exact for fewer readings than this.
SKETCH_SIZE = 2000

# DuckDB statement (tables as views): the ten words of each hour whose counts rose most.
TRENDING_SQL = f"""WITH records AS (SELECT decode(value) AS word, date_trunc('hour', "timestamp") AS hour
                 FROM {distinct_records_sql('word_feed')}),
counted AS (SELECT hour, word, count(*) AS count FROM records WHERE word <> '' GROUP BY ALL),
risen AS (SELECT c.hour, c.word, c.count, coalesce(b.count, 0) AS before FROM counted c
          LEFT JOIN counted b ON b.word = c.word AND b.hour = c.hour - INTERVAL 1 HOUR
          WHERE c.hour > (SELECT min(hour) FROM records))
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY count - before DESC, word) AS rank, word, count, before
FROM risen WHERE count > before QUALIFY rank <= 10"""


def clock_hour(time: str, later: int = 0) -> Column:
    """Start of the UTC hour of ``time``, or of one ``later``, whatever the session's time zone."""
    return F.timestamp_seconds((F.floor(F.unix_micros(time) / 3_600_000_000) + later) * 3600)


def trending_words(records: DataFrame, top: int = TRENDING_WORDS) -> DataFrame:
    """``hour, rank, word, count, before``: the ``top`` words of each hour whose count rose most over the hour before.

    Equal rises go by the words' bytes. Null and empty words are left out, and
    so is the first hour, which has none before it.
    """
    words = records.select(decode_text("value").alias("word"), clock_hour("timestamp").alias("hour"))
    counted = words.where("word <> ''").groupBy("hour", "word").agg(F.count(F.lit(1)).alias("count"))
    # Each count also stands, as the one before, in the next hour, so both meet in one aggregation.
    both = counted.select("word", F.explode(F.array(
        F.struct("hour", "count", F.lit(0).cast("bigint").alias("before")),
        F.struct((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.lit(0).cast("bigint").alias("count"),
                 F.col("count").alias("before")),
    )).alias("_at")).select("word", "_at.*")
    changes = both.groupBy("hour", "word").agg(F.sum("count").alias("count"), F.sum("before").alias("before"))
    first = records.select(F.min(clock_hour("timestamp"))).scalar()
    by_rise = Window.partitionBy("hour").orderBy(F.desc(F.col("count") - F.col("before")), "word")
    ranked = changes.where((F.col("count") > F.col("before")) & (F.col("hour") > first)).withColumn(
        "rank", F.row_number().over(by_rise)
    )
    return ranked.where(F.col("rank") <= top).select("hour", "rank", "word", "count", "before")


def word_trending(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each clock hour, the ten words whose use rose most over the hour before."""
    return trending_words(distinct_records(read_table(spark, sf_dir, "word_feed"), columns=["value", "timestamp"]))


def summarise_readings(readings: DataFrame) -> DataFrame:
    """``deviceId, hour, summary``: one mergeable summary of each device's readings per clock hour, NaN left out."""
    known = readings.where(~F.isnan("kwh"))
    return known.groupBy("deviceId", clock_hour("readingTime").alias("hour")).agg(
        F.kll_sketch_agg_double("kwh", SKETCH_SIZE).alias("summary")
    )


def summary_percentiles(summaries: DataFrame, *keys: str) -> DataFrame:
    """Stored summaries merged by ``keys``: how many readings they cover, their median and their 99th percentile."""
    merged = summaries.groupBy(*keys).agg(F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))

    def quantile(rank: float) -> Column:
        return F.kll_sketch_get_quantile_double("summary", F.lit(rank))

    return merged.select(
        *keys, F.kll_sketch_get_n_double("summary").alias("readings"), quantile(0.5).alias("median"), quantile(0.99).alias("p99")
    )


def device_reading_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device's median and 99th percentile per clock hour, and overall with a null hour.

    The readings are read once, into a stored table of hourly summaries. All
    rows come from that table, as those of any other span of hours could.
    """
    meter = distinct_records(read_table(spark, sf_dir, "meter_feed"), columns=["key", "value", "timestamp"])
    path = f"{run_folder(spark, 'device_reading_percentiles')}/summaries"
    summarise_readings(decode_readings(meter, time_name="readingTime")).write.parquet(path)
    summaries = spark.read.parquet(path)
    overall = summary_percentiles(summaries, "deviceId").withColumn("hour", F.lit(None).cast("timestamp"))
    return summary_percentiles(summaries, "deviceId", "hour").unionByName(overall)
