"""The static join job: stock orders whose company is on a company list.

The order stream (JSON payloads) is joined with a static table of company
names, read from a CSV file with a header or from a table. Each order gives
one row per matching list row, so repeated names multiply; orders of
unlisted companies, or without a name, give nothing. Alongside the join, a
second query taps the raw orders to the console. Each query has its own
checkpoint; both run together and stop together.

Plan per micro-batch: scan -> de-duplication on the record id -> JSON parse
(JVM) -> join with the static side. Spark broadcasts the static side when its
size, known from the file, is under the broadcast threshold, and shuffles
both sides otherwise; nothing forces either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import decode_orders
from tidewater.operators.joins import join_static
from tidewater.plans.replay import Replay
from tidewater.plans.sql_text import ORDERS_CTE, distinct_records_sql
from tidewater.sources.tables import read_csv, read_table, write_csv
from tidewater.sources.topics import distinct_records, dump_topic
from tidewater.streaming.runner import await_all, run_available, start_all, tee
from tidewater.streaming.sinks import console, print_written, show_static, to_table
from tidewater.streaming.tables import BatchTable
from tidewater.workspace import run_folder

JOINED_SCHEMA = "companyName string, numberOfShares int, orderType string"
ORDER_SCHEMA = "stockName string, numberOfShares int, orderType string, stockInputTime timestamp"

# DuckDB statement (tables as views): orders joined with the company sheet.
ORDERS_ON_SHEET_SQL = f"""WITH {ORDERS_CTE}
SELECT c.companyName, o.numberOfShares, o.orderType
FROM orders_decoded o JOIN company_sheet c ON o.stockName = c.companyName"""
# DuckDB statement: the company list as read back from its CSV file.
COMPANY_LIST_SQL = "SELECT companyName FROM company_sheet WHERE companyName IS NOT NULL"
# DuckDB statement: rows received by the tap and by the join.
TAP_AND_JOIN_COUNTS_SQL = f"""WITH {ORDERS_CTE}
SELECT 'tap' AS sink, CAST(count(*) AS BIGINT) AS n FROM {distinct_records_sql('order_feed')}
UNION ALL
SELECT 'join', CAST(count(*) AS BIGINT) FROM orders_decoded o JOIN company_sheet c ON o.stockName = c.companyName"""


def orders(records: DataFrame, dedupe: bool = True, horizon: str | None = None) -> DataFrame:
    """``stockName, numberOfShares, orderType, stockInputTime`` per order record.

    ``horizon`` bounds the de-duplication state (see ``distinct_records``).
    """
    return decode_orders(distinct_records(records, horizon=horizon) if dedupe else records)


def listed_orders(
    records: DataFrame, companies: DataFrame, dedupe: bool = True, horizon: str | None = None
) -> DataFrame:
    """Orders joined with the company list: ``companyName, numberOfShares, orderType``."""
    decoded = orders(records, dedupe, horizon).select("stockName", "numberOfShares", "orderType")
    return join_static(decoded, companies.select("companyName"), "stockName", "companyName")


def start_static_join(
    records_for,
    companies: DataFrame,
    table: BatchTable,
    checkpoint_root: str,
    tap_table: BatchTable | None = None,
    trigger_available: bool = True,
):
    """Start the tap and the join as two queries over the order topic.

    ``records_for()`` returns a fresh stream of the topic, so each query has
    its own source and progress. The static table is shown and the stream's
    schema printed first, as the job has always done.
    """
    show_static(companies, truncate=False)
    stream = records_for()
    stream.printSchema()
    tap = orders(records_for())
    tap_writer = (
        tap.writeStream.foreachBatch(tee(to_table(tap_table), print_written(tap_table)))
        if tap_table is not None
        else console(tap)
    ).option("checkpointLocation", f"{checkpoint_root}/tap")
    join_writer = (
        listed_orders(stream, companies)
        .writeStream.outputMode("append")
        .foreachBatch(tee(to_table(table), print_written(table, truncate=True)))
        .option("checkpointLocation", f"{checkpoint_root}/join")
    )
    writers = [tap_writer, join_writer]
    if trigger_available:
        writers = [w.trigger(availableNow=True) for w in writers]
    return start_all(writers)


def order_company_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The job end to end over the order topic and the company sheet table."""
    run = run_folder(spark, "order_company_join")
    table = BatchTable(spark, f"{run}/joined", JOINED_SCHEMA)
    taps = BatchTable(spark, f"{run}/tap", ORDER_SCHEMA)
    topic = dump_topic(spark, sf_dir, "order_feed")
    companies = read_table(spark, sf_dir, "company_sheet")
    await_all(start_static_join(topic.read_stream, companies, table, f"{run}/checkpoints", taps))
    return table.rows()


def company_csv(spark: SparkSession, sf_dir: str, run: str) -> DataFrame:
    """The company sheet written as CSV with a header, then read back as strings."""
    path = f"{run}/companies.csv"
    write_csv(read_table(spark, sf_dir, "company_sheet"), path)
    return read_csv(spark, path, multiline=True)  # names may hold line ends


def company_csv_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The company list read from a CSV file with a header."""
    return company_csv(spark, sf_dir, run_folder(spark, "company_csv_read"))


def order_company_csv_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The static join with its company list read from a CSV file."""
    run = run_folder(spark, "order_company_csv_join")
    companies = company_csv(spark, sf_dir, run)
    table = BatchTable(spark, f"{run}/joined", JOINED_SCHEMA)
    taps = BatchTable(spark, f"{run}/tap", ORDER_SCHEMA)
    topic = dump_topic(spark, sf_dir, "order_feed")
    await_all(start_static_join(topic.read_stream, companies, table, f"{run}/checkpoints", taps))
    return table.rows()


def order_company_join_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the join after the first half of the orders, restart it on its own
    checkpoint; every joined row comes out exactly once overall.

    The sink writes each batch under its batch id, and a batch replayed after
    a failure supersedes its earlier attempt instead of adding to it.
    """
    run = run_folder(spark, "order_company_join_restart")
    table = BatchTable(spark, f"{run}/joined", JOINED_SCHEMA)
    companies = read_table(spark, sf_dir, "company_sheet")
    replay = Replay(spark, sf_dir, "order_feed", run)
    for part in replay.by_position():
        replay.feed(part)
        run_available(
            listed_orders(replay.stream(), companies)
            .writeStream.outputMode("append")
            .foreachBatch(to_table(table))
            .option("checkpointLocation", f"{run}/checkpoint")
        )
    return table.rows()


def order_tap_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tap and the join as two queries with their own checkpoints, run
    and stopped together; rows received by each sink."""
    run = run_folder(spark, "order_tap_fanout")
    table = BatchTable(spark, f"{run}/joined", JOINED_SCHEMA)
    taps = BatchTable(spark, f"{run}/tap", ORDER_SCHEMA)
    topic = dump_topic(spark, sf_dir, "order_feed")
    companies = read_table(spark, sf_dir, "company_sheet")
    await_all(start_static_join(topic.read_stream, companies, table, f"{run}/checkpoints", taps))
    tap_n = taps.read().agg(F.count(F.lit(1)).alias("n")).select(F.lit("tap").alias("sink"), "n")
    join_n = table.read().agg(F.count(F.lit(1)).alias("n")).select(F.lit("join").alias("sink"), "n")
    return tap_n.unionByName(join_n)


def console_tap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print the static table and schema, then each batch of the order stream
    (20 rows at most, cells truncated); returns the rows each batch received."""
    run = run_folder(spark, "console_tap")
    topic = dump_topic(spark, sf_dir, "order_feed")
    companies = read_table(spark, sf_dir, "company_sheet")
    show_static(companies, truncate=False)
    stream = orders(topic.read_stream())
    stream.printSchema()
    counts = BatchTable(spark, f"{run}/batches", "n bigint")

    def count_batch(df: DataFrame, batch_id: int) -> None:
        counts.write_batch(df.agg(F.count(F.lit(1)).alias("n")), batch_id)

    def show_batch(df: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        df.show(20, truncate=True)

    run_available(
        stream.writeStream.foreachBatch(tee(count_batch, show_batch)).option("checkpointLocation", f"{run}/checkpoint")
    )
    return counts.read().select("batch_id", "n")
