"""Table checks, as-of matches, compaction and client writes, against separate results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidewater.plans import audits, ingest, word_count
from tidewater.plans.replay import utc
from tidewater.sources.tables import read_table
from tidewater.sources.topics import distinct_records
from tidewater.streaming.sinks import ClientRowWriter
from tidewater.streaming.tables import KeyedTable
from tidewater.workspace import run_folder

from .conftest import as_multiset

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_lists_every_difference(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    records = distinct_records(read_table(spark, path, "word_feed"))
    counted = Counter(row[0] for row in records.select(F.hex("value")).collect())
    stored = {row[0]: row[1] for row in
              read_table(spark, path, "count_store").select(F.hex(F.col("word").cast("binary")), "count").collect()}
    expected = Counter()
    for word in counted.keys() | stored.keys():
        if word not in stored:
            expected[(word, "missing", None, counted[word])] += 1
        elif word not in counted:
            expected[(word, "extra", stored[word], 0)] += 1
        elif stored[word] != counted[word]:
            expected[(word, "different", stored[word], counted[word])] += 1
    got = audits.count_table_reconcile(spark, path)
    rows = got.select(F.hex(F.col("word").cast("binary")), "problem", "stored", "counted").collect()
    assert Counter(tuple(r) for r in rows) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_reads_by_name_see_every_word_so_far(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    words = distinct_records(read_table(spark, path, "word_feed")).select(F.col("value").cast("string").alias("word"), "timestamp")
    expected = Counter()
    for number, end in enumerate([utc(2026, 3, 2, 8), utc(2026, 3, 2, 16), utc(2026, 3, 3)]):
        counts = words.where(F.col("timestamp") < F.lit(end)).groupBy("word").count()
        expected += as_multiset(counts.select(F.lit(number), "word", "count").collect())
    assert as_multiset(word_count.word_count_by_name(spark, path).collect()) == expected


def test_compaction_leaves_one_version_to_read(spark):
    run = run_folder(spark, "compaction")
    table = KeyedTable(spark, f"{run}/t", "word string, count bigint")
    name = f"c_{run[-12:]}"
    table.ensure(name, "counts")
    batch = lambda *rows: spark.createDataFrame(list(rows), "word string, count bigint")
    table.upsert(batch(("a", 1), (None, 1)), 0)
    table.upsert(batch(("a", 2), ("b", 1)), 1)
    assert table.compact() == 1
    assert table.compact() == 1  # nothing new
    now = {("a", 2), ("b", 1), (None, 1)}
    assert sorted(map(str, table.stored().select("word", "count").collect())) == sorted(map(str, table.current().collect()))
    assert {tuple(r) for r in spark.table(f"{name}.counts").collect()} == now
    assert spark.table(f"{name}.counts_versions").count() == 3
    assert list(table.batches(after=1)) == []
    table.upsert(batch(("b", 5)), 2)
    now = {("a", 2), ("b", 5), (None, 1)}
    again = KeyedTable(spark, f"{run}/t", "word string, count bigint")
    again.ensure(name, "counts")
    assert spark.table(f"{name}.counts_versions").count() == 4
    for rows in (table.current(), again.current(), spark.table(f"{name}.counts")):
        assert {tuple(r) for r in rows.collect()} == now
    assert {tuple(r) for r in table.current(upto=0).collect()} == {("a", 1), (None, 1)}
    assert table.compact() == 2 and table.stored().count() == 3


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_order_is_valid_or_set_aside(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    valid, aside = ingest.ingest_checked_orders(spark, path)
    both = valid.rows().select("partition", "offset").union(aside.rows().select("partition", "offset"))
    records = distinct_records(read_table(spark, path, "order_feed")).select("partition", "offset")
    assert as_multiset(both.collect()) == as_multiset(records.collect())


def test_order_checks(spark):
    payloads = {  # made up for the test
        '{"stockName":"a","numberOfShares":1,"orderType":"buy"}': None,
        ' {"stockName":"","numberOfShares":2147483647,"orderType":"sell"} \n': None,
        '{"stockName":"a","numberOfShares":1,"orderType":"buy"}]': "payload",
        "{}": "stockName", "[]": "payload", "": "payload", None: "payload",
        '{"stockName":5,"numberOfShares":1,"orderType":"buy"}': "stockName",
        '{"stockName":"a","numberOfShares":1.0,"orderType":"buy"}': "numberOfShares",
        '{"stockName":"a","numberOfShares":1e2,"orderType":"buy"}': "numberOfShares",
        '{"stockName":"a","numberOfShares":"1","orderType":"buy"}': "numberOfShares",
        '{"stockName":"a","numberOfShares":2147483648,"orderType":"buy"}': "numberOfShares",
        '{"stockName":"a","numberOfShares":0,"orderType":"BUY"}': "numberOfShares",
        '{"stockName":"a","numberOfShares":1,"orderType":"BUY"}': "orderType",
        '{"stockName":"a","numberOfShares":1}': "orderType",
    }
    rows = [(0, i, None if p is None else p.encode(), utc(2026, 1, 1)) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary, timestamp timestamp")
    got = {r["offset"]: r["reason"] for r in ingest.checked_orders(df).collect()}
    assert got == dict(enumerate(payloads.values()))


def test_client_is_closed_with_the_error():
    closed = []

    class Client:
        def write(self, row):
            raise ValueError(row)

        def close(self, error):
            closed.append(error)

    writer = ClientRowWriter(lambda partition, batch: Client())
    assert writer.open(0, 0)
    with pytest.raises(ValueError) as err:
        writer.process("x")
    writer.close(err.value)
    writer.close(None)  # already closed
    assert closed == [err.value]
