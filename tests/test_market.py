"""Order matching and listing periods, against DuckDB and a share-by-share queue."""

import random
from collections import Counter, deque
from datetime import timedelta

import pytest

from tidewater.plans import market
from tidewater.plans.replay import utc
from .test_plans import plan_of


def test_fills_of_a_queue(spark):
    """Made-up orders: ties in time, equal ends on both sides, a company with one side only."""
    rng, start = random.Random(5), utc(2026, 1, 1)
    orders = [(i % 3, i, rng.choice("ab"), rng.randint(1, 4), rng.choice(["buy", "sell"]), start + timedelta(minutes=rng.randint(0, 30)))
              for i in range(80)] + [(0, 100, "c", 2147483647, "buy", start)]
    expected = Counter()
    for name in "abc":
        own = sorted((o for o in orders if o[2] == name), key=lambda o: (o[5], o[0], o[1]))
        sold = deque(o[:2] for o in own if o[4] == "sell" for _ in range(o[3]))
        for buy in (o for o in own if o[4] == "buy"):
            for _ in range(min(buy[3], len(sold))):
                expected[(name, *buy[:2], *sold.popleft())] += 1
    df = spark.createDataFrame(orders, market_schema())
    got = market.fills(market.queue_orders(df)).collect()
    assert {tuple(r)[:5]: r.shares for r in got} == expected and len(got) == len(expected)
    assert market.fills(market.queue_orders(df.limit(0))).count() == 0


def test_no_window_of_fills_shrinks(spark):
    """Spark reads a window from a row to the end anew for every row, so a busy company would take quadratic time."""
    row = (0, 0, "a", 1, "buy", utc(2026, 1, 1), 1, 1)  # made up
    queued = spark.createDataFrame([row], f"{market_schema()}, last bigint, traded bigint")
    plan = plan_of(market.fills(queued))
    assert "RowFrame, unboundedpreceding" in plan and "unboundedfollowing" not in plan


def market_schema() -> str:
    return "partition int, offset bigint, stockName string, numberOfShares int, orderType string, stockInputTime timestamp"


def test_a_pause_of_a_minute_does_not_end_a_period(spark):
    start = utc(2026, 1, 1)
    at = [0, 60, 120.000001, 180, 180, 600]
    df = spark.createDataFrame([("a", start + timedelta(seconds=s)) for s in at], "companyName string, companyTradingTime timestamp")
    spans = [((r.listedFrom - start.replace(tzinfo=None)).total_seconds(), (r.listedTo - start.replace(tzinfo=None)).total_seconds())
             for r in market.listing_periods(df).collect()]
    assert sorted(spans) == [(0, 60), (120.000001, 180), (600, 600)]
