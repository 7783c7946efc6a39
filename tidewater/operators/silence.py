"""Silent spans: stretches of event time in which a key sent nothing.

For every key, each pair of consecutive event times further apart than
``gap`` is a silent span ``(silentFrom, silentTo)``.

A window over each key's whole history would put a key that carries a third
of all rows into one task. Instead time is cut into slices: a window per
``(key, slice)`` finds the gaps inside slices, and a per-slice summary (first
and last time, one row per key and slice) finds the gaps that cross slice
boundaries. The summary is small, so its window per key is cheap. Slices no
wider than ``gap`` cannot hold one, so the first of the two is then left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.status import duration_ms


def silent_spans(
    events: DataFrame, key: str, time: str, gap: str = "10 minutes", slice_width: str = "5 minutes"
) -> DataFrame:
    """``key, silentFrom, silentTo, seconds`` for every gap longer than ``gap``."""
    gap_us = duration_ms(gap) * 1000
    slice_us = duration_ms(slice_width) * 1000
    sliced = events.select(key, time).withColumn("_slice", F.floor(F.unix_micros(time) / F.lit(slice_us)))

    summary = sliced.groupBy(key, "_slice").agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    spans = (
        summary.withColumn("_next", F.lead("_first").over(Window.partitionBy(key).orderBy("_slice")))
        .where(F.unix_micros("_next") - F.unix_micros("_last") > F.lit(gap_us))
        .select(key, F.col("_last").alias("silentFrom"), F.col("_next").alias("silentTo"))
    )
    if slice_us > gap_us:
        within = Window.partitionBy(key, "_slice").orderBy(time)
        inner = (
            sliced.withColumn("_next", F.lead(time).over(within))
            .where(F.unix_micros("_next") - F.unix_micros(time) > F.lit(gap_us))
            .select(key, F.col(time).alias("silentFrom"), F.col("_next").alias("silentTo"))
        )
        spans = spans.unionByName(inner)
    seconds = (F.unix_micros("silentTo") - F.unix_micros("silentFrom")) / F.lit(1_000_000.0)
    return spans.withColumn("seconds", seconds)
