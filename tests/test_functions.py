"""Column functions on small rows built here (all values made up for the test)."""

import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions.records import (
    ORDER_FIELDS,
    encode_json,
    encode_number,
    parse_json_object,
    parse_reading,
    within_interval,
)

PAYLOADS = [
    ('{"stockName":"a","numberOfShares":3,"orderType":"buy","z":1}', ("a", 3, "buy")),
    ('{"stockName":"a"}', ("a", None, None)),
    ('{"stockName":"a","numberOfShares":"3","orderType":"buy"}', ("a", None, "buy")),
    ('{"stockName":"a","numberOfShares":3000000000}', ("a", None, None)),
    ('{"stockName":"a","numberOfShares":4.0}', ("a", None, None)),
    ('{"stockName":"a","numberOfShares":-2}', ("a", -2, None)),
    ('{"stockName":"a","numberOfShares":0}', ("a", 0, None)),
    (' { "stockName" : "a b" , "orderType" : "sell" } ', ("a b", None, "sell")),
    ('{"STOCKNAME":"a"}', (None, None, None)),
    ("oops", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
    ("[]", (None, None, None)),
    ("null", (None, None, None)),
    ('{"stockName":"a","numberOfShares":3', (None, None, None)),
    ('{"stockName":"a"} {"stockName":"b"}', (None, None, None)),
    ('{"stockName":"a"} trailing', (None, None, None)),
    ('[{"stockName":"a"}]', (None, None, None)),
    ('{"stockName":"a"}]junk}', (None, None, None)),
    ('{"stockName":"a"}],[{"x":1}', (None, None, None)),
    ('{"stockName":"a"},{"end of payload":1}]}', (None, None, None)),
    ('{"stockName":"a"},', (None, None, None)),
    ('{"stockName":"a"},{"stockName":"b"}', (None, None, None)),
    ('{"stockName":"a","end of payload":5}', ("a", None, None)),
    ("5", (None, None, None)),
    ("{}", (None, None, None)),
]


def test_parse_json_object_cases(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "v string")
    got = df.select(parse_json_object(F.col("v")).alias("o")).select("o.*").collect()
    assert [tuple(r) for r in got] == [want for _, want in PAYLOADS]


def test_parse_reading_accepts_java_style_numbers(spark):
    texts = ["1.5", " 1.5 ", "\t2.0\n", "1.5d", "1e2", "-3", "NaN", "Infinity", "-Infinity", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_reading(F.col("v"))).collect()]
    assert got[:6] == [1.5, 1.5, 2.0, 1.5, 100.0, -3.0]
    assert math.isnan(got[6]) and got[7] == math.inf and got[8] == -math.inf
    assert got[9] == 0.0


@pytest.mark.parametrize("bad", ["x", ""])
def test_parse_reading_fails_on_other_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception, match="not a number"):
        df.select(parse_reading(F.col("v"))).collect()


def test_encode_json_round_trips(spark):
    rows = [("a", 3, "buy"), ("naïve \"q\" \\ b", None, "sell"), (None, None, None), ("x", -2, None)]
    df = spark.createDataFrame(rows, "stockName string, numberOfShares int, orderType string")
    encoded = df.select(encode_json(*ORDER_FIELDS).alias("value"))
    values = [r[0] for r in encoded.collect()]
    assert values[0] == '{"stockName":"a","numberOfShares":3,"orderType":"buy"}'
    assert "naïve" in values[1]
    assert values[2] == "{}"
    back = encoded.select(parse_json_object(F.col("value")).alias("o")).select("o.*").collect()
    assert [tuple(r) for r in back] == rows


def test_encode_number_reads_back_exactly(spark):
    values = [0.1 + 0.2, 1e-300, 5e-324, 1.7976931348623157e308, 2.0 / 3, -0.0, 12345.678, 1e21]
    specials = [float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values + specials], "x double")
    back = df.select(encode_number("x").cast("double").alias("y"), "x").collect()
    for y, x in back:
        assert (math.isnan(x) and math.isnan(y)) or y == x


def test_within_interval_is_inclusive(spark):
    df = spark.sql(
        "SELECT TIMESTAMP'2024-01-01 00:01:40' AS start, t FROM VALUES "
        "(TIMESTAMP'2024-01-01 00:01:39'), (TIMESTAMP'2024-01-01 00:01:40'), "
        "(TIMESTAMP'2024-01-01 00:02:00'), (TIMESTAMP'2024-01-01 00:02:00.001') AS v(t)"
    )
    got = [r[0] for r in df.select(within_interval("t", "start", "20 seconds")).collect()]
    assert got == [False, True, True, False]


def test_pre_aggregation_merges_chunks_without_losing_nan():
    import pandas as pd

    from tidewater.operators.status import _pre_aggregate

    # Made-up readings in three chunks; a tiny merge threshold forces merging.
    chunks = [
        pd.DataFrame({"deviceId": ["a", "b", None], "kwh": [1.0, 2.0, 3.0]}),
        pd.DataFrame({"deviceId": ["a", "b"], "kwh": [float("nan"), 4.0]}),
        pd.DataFrame({"deviceId": ["a", None], "kwh": [5.0, float("inf")]}),
    ]
    out = next(_pre_aggregate("deviceId", "kwh", compact_rows=1)(iter(chunks)))
    rows = {r.deviceId if isinstance(r.deviceId, str) else None: r for r in out.itertuples()}
    assert rows["a"].n == 3 and rows["a"].nan
    assert rows["b"].n == 2 and rows["b"].total == 6.0 and not rows["b"].nan
    assert rows[None].n == 2 and rows[None].total == float("inf")


def test_one_fold_call_keeps_many_devices_apart():
    """Made-up partial sums: three devices share a state entry, and each falls silent at its own time."""
    from tidewater.operators.status import _fold

    class State:
        exists = hasTimedOut = False

        def getCurrentProcessingTimeMs(self):
            return self.now

        def update(self, value):
            self.get, self.exists = value, True

        def setTimeoutDuration(self, duration):
            self.wakes = self.now + duration

    def call(now, *rows):
        state.now, state.hasTimedOut, state.wakes = now, not rows, None
        chunks = [pd.DataFrame([row], columns=["deviceId", "n", "total", "nan"]) for row in rows]
        return {tuple(r)[:3] + tuple(r)[4:] for out in fold((0,), iter(chunks), state) for r in out.itertuples(index=False)}

    import pandas as pd

    state, fold = State(), _fold("deviceId", 10)
    assert call(0, (b"a", 1, 1.0, False), (b"b", 2, 5.0, False), (b"a", 1, 2.0, False)) == {(b"a", 2, 3.0, "ON"), (b"b", 2, 5.0, "ON")}
    assert call(5, (b"b", 1, 1.0, False), (None, 1, 0.0, True)) == {(b"b", 3, 6.0, "ON"), (None, 1, 0.0, "ON")}
    assert state.wakes == 10
    assert call(11) == {(b"a", 2, 3.0, "OFF")} and state.wakes == 15
    assert call(16) == {(b"b", 3, 6.0, "OFF"), (None, 1, 0.0, "OFF")} and state.wakes is None
    assert call(20, (b"a", 1, 1.0, False)) == {(b"a", 3, 4.0, "ON")}
