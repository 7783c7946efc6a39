"""Running aggregates per key, as native Spark aggregations.

On a stream these become stateful aggregations whose state holds one row per
key; Spark aggregates each batch partially before the shuffle, so a key that
carries a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def running_count(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Lifetime count of rows per key; null is a key of its own.

    One row is one occurrence: nothing is split or normalised.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def running_stats(df: DataFrame, key: str = "deviceId", value: str = "kwh") -> DataFrame:
    """Lifetime ``numOfReadings``, ``total`` and ``avg`` per key.

    ``avg`` is ``total / numOfReadings`` over all rows so far, never a mean of
    batch means. NaN and infinities carry into the total and the mean.
    """
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("numOfReadings"),
        F.sum(value).alias("total"),
    )
    return agg.select(key, "numOfReadings", "total", (F.col("total") / F.col("numOfReadings")).alias("avg"))


def status_struct(df: DataFrame, key: str = "deviceId", name: str = "current_status") -> DataFrame:
    """Name the statistics as a key plus one nested status column.

    The struct's fields are ``numOfReadings, total, avg, status`` in that order;
    rows without a ``status`` column are ON.
    """
    status = F.col("status") if "status" in df.columns else F.lit("ON")
    return df.select(
        key,
        F.struct(
            F.col("numOfReadings").cast("bigint").alias("numOfReadings"),
            F.col("total").cast("double").alias("total"),
            F.col("avg").cast("double").alias("avg"),
            status.alias("status"),
        ).alias(name),
    )
