"""Per-key status with lifetime statistics and an inactivity timeout.

Each micro-batch folds the readings of the keys it touched into keyed state
and emits one ON row per touched key with its lifetime ``numOfReadings``,
``total`` and ``avg``. A key that receives nothing for ``timeout`` of
processing time is emitted once more as OFF, totals unchanged; its next
reading turns it ON again and the totals continue. State is kept for every
key ever seen.

Keys with a timeout need timers, so their fold is Python, the only one in the
plan. Before the shuffle to the keyed
state, every task reduces its rows to one partial ``(count, total)`` per key,
so a key holding a third of all rows still reaches the state operator as at
most one row per task. A call of the fold costs milliseconds whatever it
does, so it is given many keys at once: the keys are dealt over a fixed number
of groups, each with one state entry and one timer.
"""

from __future__ import annotations

import math
import pickle
import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators.aggregates import running_stats

# Functions of this module run inside Python workers on the executors; ship
# them by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Groups of keys that share a state entry. A checkpoint depends on it.
KEY_GROUPS = 1024
_UNITS_MS = {"ms": 1, "millisecond": 1, "second": 1000, "sec": 1000, "s": 1000, "minute": 60_000,
             "min": 60_000, "hour": 3_600_000, "h": 3_600_000, "day": 86_400_000}


def duration_ms(duration: str | int | float) -> int:
    """``"10 seconds"`` -> 10000. Plain numbers are milliseconds."""
    if isinstance(duration, (int, float)):
        return int(duration)
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+?)s?\s*", duration)
    if not m or m.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(float(m.group(1)) * _UNITS_MS[m.group(2).lower()])


def _sums(parts: list[pa.Table], key: str) -> pa.Table:
    """Group count and total per key over partial rows; null is a key of its own."""
    grouped = pa.concat_tables(parts).group_by(key, use_threads=False).aggregate([("n", "sum"), ("total", "sum")])
    return grouped.select([key, "n_sum", "total_sum"]).rename_columns([key, "n", "total"])


def _pre_aggregate(key: str, value: str, compact_rows: int = 200_000):
    """Per task: one partial ``(n, total, nan)`` row per key over all its chunks. A null value counts as NaN.

    Rows are merged into the partials whenever they outnumber them (and
    ``compact_rows``). So memory follows the number of keys in the task, and
    time the number of rows, however many keys there are. pandas hands a NaN
    over as null, so a NaN total travels as the flag ``nan`` with a zero total.
    """

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged, parts, held = None, [], 0
        for pdf in chunks:
            if not len(pdf):
                continue
            names = pa.array(pdf[key], from_pandas=True)
            if pa.types.is_null(names.type):
                names = names.cast(pa.binary())
            total = pa.array(pdf[value].to_numpy("float64", na_value=math.nan))
            parts.append(pa.table({key: names, "n": np.ones(len(pdf), "int64"), "total": total}))
            held += len(pdf)
            if held > max(compact_rows, len(merged or ())):
                merged = _sums([merged, *parts] if merged else parts, key)
                parts, held = [], 0
        if held:
            merged = _sums([merged, *parts] if merged else parts, key)
        if merged:
            out = merged.to_pandas()
            yield out.assign(nan=out["total"].isna(), total=out["total"].fillna(0.0))

    return run


def _fold(key: str, timeout: int):
    """Fold partial rows into a group's state: ``{key: (n, total, time to turn OFF, or None if it is)}``."""

    def run(_: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        known = pickle.loads(state.get[0]) if state.exists else {}
        touched = set()
        for pdf in () if state.hasTimedOut else chunks:
            for name, n, total, nan in zip(*(pdf[c].tolist() for c in (key, "n", "total", "nan"))):
                n0, total0, _ = known.get(name, (0, 0.0, None))
                known[name] = n0 + n, total0 + (math.nan if nan else total), now + timeout
                touched.add(name)
        silent = [name for name, (_, _, until) in known.items() if until is not None and until < now]
        for name in silent:
            known[name] = *known[name][:2], None
        state.update((pickle.dumps(known),))
        ends = [until for _, _, until in known.values() if until is not None]
        if ends:
            state.setTimeoutDuration(max(1, min(ends) - now))
        rows = [(name, *known[name][:2], status) for names, status in ((touched, "ON"), (silent, "OFF")) for name in names]
        if rows:
            names, counts, totals, statuses = zip(*rows)
            nan = [math.isnan(total) for total in totals]
            totals = [0.0 if flag else total for flag, total in zip(nan, totals)]
            yield pd.DataFrame({key: names, "numOfReadings": counts, "total": totals, "nan": nan, "status": statuses})

    return run


def status_fold(
    readings: DataFrame,
    key: str = "deviceId",
    value: str = "kwh",
    timeout: str | int | None = "10 seconds",
) -> DataFrame:
    """Fold a stream of ``(key, value)`` readings into per-key status rows.

    Returns a streaming DataFrame ``key, numOfReadings, total, avg, status``
    to be written in update mode. ``timeout`` is processing time; ``None``
    disables the OFF transition. NaN and infinite readings carry into the
    total and the mean, as in plain addition. Keys pass through Python as
    bytes, so those that are not valid UTF-8 stay as they are.

    Without a timeout no key needs a timer, and the fold is a native
    aggregation with no Python in it.
    """
    if timeout is None:
        return running_stats(readings, key, value).withColumn("status", F.lit("ON"))
    partial = readings.select(F.col(key).cast("binary").alias(key), value).mapInPandas(
        _pre_aggregate(key, value), f"{key} binary, n bigint, total double, nan boolean"
    )
    folded = partial.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))).groupBy("_group").applyInPandasWithState(
        _fold(key, duration_ms(timeout)),
        f"{key} binary, numOfReadings bigint, total double, nan boolean, status string",
        "keys binary",
        "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    total = F.when(F.col("nan"), F.lit(float("nan"))).otherwise(F.col("total"))
    return folded.select(
        F.col(key).cast("string").alias(key),
        "numOfReadings",
        total.alias("total"),
        (total / F.col("numOfReadings")).alias("avg"),
        "status",
    )
