"""What stored orders and listings add up to: trades between orders, and orders drawn by a listing.

A busy company may have a large share of all records, so no window here spans
a company's whole history. Its orders are cut into slices, a window works
inside each slice, and one row per slice carries on what later or earlier
slices need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.records import decode_text
from tidewater.operators.joins import latest_before
from tidewater.operators.silence import silent_spans
from tidewater.plans.ingest import checked_orders
from tidewater.plans.sql_text import LISTINGS_CTE, ORDERS_CTE
from tidewater.sources.tables import read_table
from tidewater.sources.topics import distinct_records
from tidewater.workspace import run_folder

SLICE_MINUTES = 5
#: Orders of one company that are matched in one window, on average.
ORDERS_PER_SLICE = 100_000
#: A longer pause between listings ends a period.
PERIOD_GAP = "60 seconds"
#: So long after a period's last listing, orders still count as drawn by it.
AFTER_LISTING = "20 seconds"

_VALID_ORDERS = f"""{ORDERS_CTE},
valid AS (SELECT * FROM orders_decoded
          WHERE stockName IS NOT NULL AND numberOfShares >= 1 AND orderType IN ('buy', 'sell'))"""

# DuckDB statement (tables as views): pairs of orders whose ranges of numbered shares overlap.
ORDER_FILLS_SQL = f"""WITH {_VALID_ORDERS},
queued AS (SELECT *, CAST(sum(numberOfShares) OVER (PARTITION BY stockName, orderType
           ORDER BY stockInputTime, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS BIGINT) AS last FROM valid)
SELECT b.stockName, b."partition" AS buyPartition, b."offset" AS buyOffset, s."partition" AS sellPartition, s."offset" AS sellOffset,
       least(b.last, s.last) - greatest(b.last - b.numberOfShares, s.last - s.numberOfShares) AS shares,
       greatest(b.stockInputTime, s.stockInputTime) AS tradeTime
FROM queued b JOIN queued s ON b.stockName = s.stockName AND b.orderType = 'buy' AND s.orderType = 'sell'
 AND b.last > s.last - s.numberOfShares AND s.last > b.last - b.numberOfShares"""

# DuckDB statement: listing periods with the orders that they drew.
PERIOD_ORDERS_SQL = f"""WITH {_VALID_ORDERS}, {LISTINGS_CTE},
marked AS (SELECT companyName, companyTradingTime AS t, coalesce(companyTradingTime - lag(companyTradingTime) OVER (
           PARTITION BY companyName ORDER BY companyTradingTime) > INTERVAL 60 SECOND, true) AS fresh
           FROM listings_decoded WHERE companyName IS NOT NULL),
numbered AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY companyName ORDER BY t, fresh DESC
             ROWS UNBOUNDED PRECEDING) AS period FROM marked),
periods AS (SELECT companyName, min(t) AS listedFrom, max(t) AS listedTo, count(*) AS listings
            FROM numbered GROUP BY companyName, period)
SELECT companyName, listedFrom, listedTo, listings, count(stockName) AS orders,
       CAST(coalesce(sum(numberOfShares) FILTER (orderType = 'buy'), 0) AS BIGINT) AS sharesBought,
       CAST(coalesce(sum(numberOfShares) FILTER (orderType = 'sell'), 0) AS BIGINT) AS sharesSold
FROM periods LEFT JOIN valid ON stockName = companyName
 AND stockInputTime BETWEEN listedFrom AND listedTo + INTERVAL 20 SECOND
GROUP BY companyName, listedFrom, listedTo, listings"""


def valid_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order topic's valid orders, each record once."""
    orders = checked_orders(distinct_records(read_table(spark, sf_dir, "order_feed")))
    return orders.where("reason IS NULL").drop("value", "reason")


def queue_orders(orders: DataFrame) -> DataFrame:
    """``orders`` with ``last``, the number of their last share, and ``traded``, how many of the company's shares trade.

    The shares of a company's buy orders are numbered from 1 in the order of
    time, partition and offset, and those of its sell orders likewise. Bought
    share n trades with sold share n, so as many trade as the smaller side has.
    """
    queue, company = ["stockName", "orderType"], Window.partitionBy("stockName")
    sliced = orders.withColumn("_slice", F.floor(F.unix_micros("stockInputTime") / (SLICE_MINUTES * 60_000_000)))
    sums = sliced.groupBy(*queue, "_slice").agg(F.sum("numberOfShares").alias("_sum"))
    earlier = Window.partitionBy(*queue).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)

    def side(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("orderType") == kind, F.col("_sum"))).over(company), F.lit(0))

    carried = sums.select(
        *queue, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.least(side("buy"), side("sell")).alias("traded"),
    )
    in_slice = Window.partitionBy(*queue, "_slice").orderBy("stockInputTime", "partition", "offset")
    so_far = F.sum("numberOfShares").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    return (
        sliced.withColumn("_sum", so_far).join(carried, [*queue, "_slice"])
        .select(*orders.columns, (F.col("_before") + F.col("_sum")).alias("last"), "traded")
    )


def fills(queued: DataFrame) -> DataFrame:
    """One row per buy and sell order that trade with each other, from ``queue_orders``.

    Every trade ends where the buy or the sell order runs out. So the ends of
    both sides, in one row, cut the shares into trades, and the two orders of a
    trade are the next ones to end at or after it. Windows run from the last
    share down, as Spark carries on a window that grows row by row, but reads
    one that shrinks again for every row.
    """
    order = F.struct("partition", "offset", "stockInputTime")
    ends = queued.where("last - numberOfShares < traded").groupBy("stockName", "last").agg(
        F.max(F.when(F.col("orderType") == "buy", order)).alias("_buy"),
        F.max(F.when(F.col("orderType") == "sell", order)).alias("_sell"),
    )
    widths = ends.groupBy("stockName").agg(
        F.ceil(F.max("last") / F.ceil(F.count(F.lit(1)) / ORDERS_PER_SLICE)).alias("_width")
    )
    sliced = ends.join(widths, "stockName").withColumn("_slice", F.expr("last div _width"))

    def following(name: str, window) -> Column:
        return F.last(name, ignorenulls=True).over(window)

    slices = sliced.groupBy("stockName", "_slice").agg(
        F.max("last").alias("_end"), F.min_by("_buy", F.when(F.col("_buy").isNotNull(), F.col("last"))).alias("_buy"),
        F.min_by("_sell", F.when(F.col("_sell").isNotNull(), F.col("last"))).alias("_sell"),
    )
    by_slice = Window.partitionBy("stockName").orderBy(F.desc("_slice"))
    later = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        "stockName", "_slice", F.lead("_end").over(by_slice).alias("_end"),
        following("_buy", later).alias("_later_buy"), following("_sell", later).alias("_later_sell"),
    )
    in_slice = Window.partitionBy("stockName", "_slice").orderBy(F.desc("last"))
    onward = in_slice.rowsBetween(Window.unboundedPreceding, 0)
    matched = sliced.select(
        "stockName", "_slice", "last", F.lead("last").over(in_slice).alias("_previous"),
        following("_buy", onward).alias("_buy"), following("_sell", onward).alias("_sell"),
    )
    buy, sell = F.coalesce("_buy", "_later_buy"), F.coalesce("_sell", "_later_sell")
    trades = matched.join(carried, ["stockName", "_slice"]).select(
        "stockName", buy.alias("buy"), sell.alias("sell"),
        (F.col("last") - F.coalesce("_previous", "_end", F.lit(0))).alias("shares"),
    )
    return trades.where("buy IS NOT NULL AND sell IS NOT NULL").select(
        "stockName", F.col("buy.partition").alias("buyPartition"), F.col("buy.offset").alias("buyOffset"),
        F.col("sell.partition").alias("sellPartition"), F.col("sell.offset").alias("sellOffset"), "shares",
        F.greatest("buy.stockInputTime", "sell.stockInputTime").alias("tradeTime"),
    )


def open_orders(queued: DataFrame) -> DataFrame:
    """The orders with shares that do not trade, and how many, from ``queue_orders``."""
    left = F.least(F.col("numberOfShares"), F.col("last") - F.col("traded"))
    return queued.where("last > traded").select(
        "stockName", "orderType", "partition", "offset", "stockInputTime", left.alias("openShares")
    )


def match_orders(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Trades between the topic's orders, and the stored table of open orders."""
    run = run_folder(spark, "order_fills")
    valid_orders(spark, sf_dir).write.parquet(f"{run}/orders")  # queueing reads them twice
    queue_orders(spark.read.parquet(f"{run}/orders")).write.parquet(f"{run}/queued")
    queued = spark.read.parquet(f"{run}/queued")
    open_orders(queued).write.parquet(f"{run}/open")
    return fills(queued), spark.read.parquet(f"{run}/open")


def order_fills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each company's buy orders matched with its sell orders, first come first
    served and in parts if need be; what stays open is written to a table."""
    return match_orders(spark, sf_dir)[0]


def listing_periods(listings: DataFrame) -> DataFrame:
    """``companyName, listedFrom, listedTo``: stretches of listings with no pause longer than ``PERIOD_GAP``."""
    pauses = silent_spans(listings, "companyName", "companyTradingTime", PERIOD_GAP, f"{SLICE_MINUTES} minutes")
    edges = listings.groupBy("companyName").agg(
        F.min("companyTradingTime").alias("listedFrom"), F.max("companyTradingTime").alias("_last")
    )
    starts = edges.select("companyName", "listedFrom", F.lit(None).cast("timestamp").alias("_ended"), "_last").unionByName(
        pauses.select("companyName", F.col("silentTo").alias("listedFrom"), F.col("silentFrom").alias("_ended"),
                      F.lit(None).cast("timestamp").alias("_last"))
    )
    company = Window.partitionBy("companyName")
    ended = F.lead("_ended").over(company.orderBy("listedFrom"))
    return starts.select("companyName", "listedFrom", F.coalesce(ended, F.max("_last").over(company)).alias("listedTo"))


def listing_period_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every unbroken period in which a company was listed, its listings, the orders it drew and their shares.

    Each record looks up the latest edge of a period before it. Only then are
    records added up, so a long period of a busy company is no single task.
    """
    listings = distinct_records(read_table(spark, sf_dir, "listing_feed"), columns=["value", "timestamp"]).select(
        decode_text("value").alias("companyName"), F.col("timestamp").alias("companyTradingTime")
    ).where("companyName IS NOT NULL")
    periods = listing_periods(listings)
    closed = F.col("listedTo") + F.expr(f"INTERVAL {AFTER_LISTING} 1 MICROSECOND")
    edges = periods.select("companyName", F.explode(F.array("listedFrom", closed)).alias("listedFrom"))

    def shares(kind: str) -> Column:
        return F.when(F.col("orderType") == kind, F.col("numberOfShares")).otherwise(0).cast("bigint")

    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    counts = ["listings", "orders", "sharesBought", "sharesSold"]
    records = listings.select("companyName", F.col("companyTradingTime").alias("_time"), one, none, none, none).union(
        valid_orders(spark, sf_dir).select("stockName", "stockInputTime", none, one, shares("buy"), shares("sell"))
    ).toDF("_name", "_time", *counts)
    placed = latest_before(records, edges, "_name", "companyName", "_time", "listedFrom")
    sums = placed.groupBy(F.col("_name").alias("companyName"), "listedFrom").agg(*[F.sum(c).alias(c) for c in counts])
    return periods.join(sums, ["companyName", "listedFrom"])
