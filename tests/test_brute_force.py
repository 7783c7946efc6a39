"""Jobs without a SQL statement, checked against brute-force batch results or round trips."""

import pytest
from pyspark.sql import functions as F

from tidewater.functions.records import decode_orders, decode_readings, parse_json_object
from tidewater.plans import device_status, publish, records, static_join, word_count
from tidewater.plans.replay import utc
from tidewater.sources.tables import read_table
from tidewater.sources.topics import distinct_records

from .conftest import as_multiset

FOLDERS = ["sf0.001", "odd"]


def word_totals(spark, path):
    words = distinct_records(read_table(spark, path, "word_feed"))
    return words.groupBy(F.col("value").cast("string").alias("word")).count()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job",
    [
        word_count.word_running_count,
        word_count.word_count_restart,
        word_count.word_count_replay,
        word_count.word_publish_and_count,
        word_count.foreach_row_writer,
        word_count.word_count_client_write,
    ],
)
def test_word_counts_equal_batch_counts(spark, data_root, folder, job):
    path = f"{data_root}/{folder}"
    got = job(spark, path).collect()
    assert as_multiset(got) == as_multiset(word_totals(spark, path).collect())
    assert sum(r["count"] for r in got) == distinct_records(read_table(spark, path, "word_feed")).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_count_table_upsert_keeps_untouched_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    totals = word_totals(spark, path)
    store = read_table(spark, path, "count_store")
    untouched = store.join(totals, store.word.eqNullSafe(totals.word), "left_anti").select(
        "word", F.col("count").cast("bigint")
    )
    expected = totals.unionByName(untouched).collect()
    assert as_multiset(word_count.count_table_upsert(spark, path).collect()) == as_multiset(expected)
    assert as_multiset(word_count.count_table_read(spark, path).collect()) == as_multiset(expected)
    assert as_multiset(word_count.keyed_table_compact(spark, path).collect()) == as_multiset(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_count_table_ensure_leaves_existing_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = word_count.count_table_ensure(spark, path)
    assert got.schema.simpleString() == "struct<word:string,count:int>"
    assert as_multiset(got.collect()) == as_multiset(read_table(spark, path, "count_store").collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_word_count_changelog(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    words = distinct_records(read_table(spark, path, "word_feed")).select(
        F.col("value").cast("string").alias("word"), (F.col("timestamp") >= F.lit(utc(2026, 3, 2, 12))).alias("late")
    )
    first = words.where(~F.col("late")).groupBy("word").count().select(F.lit(0).alias("b"), "word", "count")
    lifetime = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.max("late").alias("touched"))
    second = lifetime.where("touched").select(F.lit(1).alias("b"), "word", "count")
    expected = first.unionByName(second).collect()
    assert as_multiset(word_count.word_count_changelog(spark, path).collect()) == as_multiset(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_stream_read_keeps_every_record_once(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = word_count.topic_stream_read(spark, path)
    assert as_multiset(got.collect()) == as_multiset(distinct_records(read_table(spark, path, "word_feed")).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_company_order_count(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    orders = decode_orders(distinct_records(read_table(spark, path, "order_feed")))
    expected = orders.groupBy("stockName").count().collect()
    assert as_multiset(word_count.company_order_count(spark, path).collect()) == as_multiset(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_jobs_round_trip(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    listings = distinct_records(read_table(spark, path, "listing_feed"))
    got = publish.listing_topic_publish(spark, path)
    assert as_multiset(got.collect()) == as_multiset(
        listings.select(F.lit(None).cast("string"), F.col("value").cast("string"), F.lit("companies")).collect()
    )
    readings = decode_readings(distinct_records(read_table(spark, path, "meter_feed")))
    back = publish.reading_topic_publish(spark, path).select("key", F.col("value").cast("double"), "topic")
    assert as_multiset(back.collect()) == as_multiset(readings.select("deviceId", "kwh", F.lit("readings")).collect())
    orders = decode_orders(distinct_records(read_table(spark, path, "order_feed")), time_name=None)
    sent = publish.order_topic_publish(spark, path)
    assert sent.where("key IS NOT NULL OR topic <> 'stocks'").count() == 0
    parsed = sent.select(parse_json_object(F.col("value")).alias("o")).select("o.*")
    assert as_multiset(parsed.collect()) == as_multiset(orders.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoders_round_trip(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    orders = records.order_json_decode(spark, path)
    encoded = records.order_json_encode(spark, path)
    parsed = encoded.select(parse_json_object(F.col("value")).alias("o")).select("o.*")
    assert as_multiset(parsed.collect()) == as_multiset(orders.collect())
    kv = records.reading_key_value_encode(spark, path)
    assert kv.where("value IS NULL").count() == 0
    assert as_multiset(kv.select("key", F.col("value").cast("double")).collect()) == as_multiset(
        records.reading_parse(spark, path).collect()
    )
    assert as_multiset(records.word_decode(spark, path).collect()) == as_multiset(
        distinct_records(read_table(spark, path, "word_feed")).select(F.col("value").cast("string")).collect()
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_struct_matches_stats(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = device_status.lifetime_status_struct(spark, path).select("deviceId", "current_status.*").collect()
    stats = device_status.device_stats(spark, path).withColumn("status", F.lit("ON")).collect()
    assert as_multiset(got) == as_multiset(stats)


def test_static_join_matches_batch_join(spark, data_root):
    path = f"{data_root}/odd"
    companies = read_table(spark, path, "company_sheet")
    orders = decode_orders(distinct_records(read_table(spark, path, "order_feed")))
    expected = orders.join(companies, orders.stockName == companies.companyName).select(
        "companyName", "numberOfShares", "orderType"
    )
    assert as_multiset(static_join.order_company_join(spark, path).collect()) == as_multiset(expected.collect())
