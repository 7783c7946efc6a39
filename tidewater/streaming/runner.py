"""Starting, bounding and supervising streaming queries.

A production job runs its queries until stopped. Bounded runs (a backfill, a
replay of a dump, a scheduled catch-up) use the helpers here: process what is
available and stop, keep a query alive long enough for processing-time
timeouts to fire, or run several queries together so that one failure stops
them all.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.sources.topics import distinct_records

log = logging.getLogger(__name__)


def _await(query: StreamingQuery, timeout_s: float | None) -> None:
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise err


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, in as many batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    _await(query, timeout_s)
    return query


def run_once(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Run exactly one micro-batch over what is available, then stop.

    Unlike ``run_available`` this ends even when a stateful operator with
    processing-time timeouts would keep asking for more batches.
    """
    query = writer.trigger(once=True).start()
    _await(query, timeout_s)
    return query


def run_past_timeout(
    writer: DataStreamWriter,
    timeout_s: float,
    trigger_s: float = 1.0,
    limit_s: float | None = None,
) -> StreamingQuery:
    """Process what is available, then keep running until a batch starts more
    than ``timeout_s`` after the last batch with data, so that keys silent that
    long time out, and stop.

    Such a query never reports itself idle (every trigger checks timers), so
    progress is read from the query's recent batches instead.
    """
    query = writer.trigger(processingTime=f"{int(trigger_s * 1000)} milliseconds").start()
    started = time.time()
    try:
        while True:
            err = query.exception()
            if err is not None:
                raise err
            if _idle_past(query.recentProgress, timeout_s):
                break
            if limit_s is not None and time.time() - started > limit_s:
                raise TimeoutError("query did not pass its timeout in time")
            time.sleep(trigger_s / 4)
    finally:
        # Stopping can interrupt a batch being planned; that batch is not
        # committed and reruns on restart, so its error is not the job's.
        query.stop()
    return query


def _field(progress, name):
    return progress[name] if isinstance(progress, dict) else getattr(progress, name)


def _idle_past(progress: list, timeout_s: float) -> bool:
    """Whether a completed batch started ``timeout_s`` after the last one with data ended.

    Timers are set while a batch runs, so they count from its end at the latest.
    """
    if not progress:
        return False
    stamps = [_iso_to_epoch(_field(p, "timestamp")) for p in progress]
    with_data = [
        t + (_field(p, "durationMs") or {}).get("triggerExecution", 0) / 1000
        for p, t in zip(progress, stamps)
        if int(_field(p, "numInputRows")) > 0
    ]
    last_data = max(with_data) if with_data else stamps[0]
    return any(t > last_data + timeout_s for t in stamps)


def _iso_to_epoch(stamp: str) -> float:
    return datetime.fromisoformat(stamp.replace("Z", "+00:00")).timestamp()


def await_all(queries: Iterable[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for every query to end; on the first failure stop all and raise it."""
    pending = list(queries)
    deadline = None if timeout_s is None else time.time() + timeout_s
    try:
        while pending:
            for q in list(pending):
                if q.awaitTermination(0.2):
                    err = q.exception()
                    if err is not None:
                        raise err
                    pending.remove(q)
            if deadline is not None and time.time() > deadline:
                raise TimeoutError("queries did not finish in time")
    finally:
        for q in pending:
            q.stop()


def start_all(writers: Iterable[DataStreamWriter]) -> list[StreamingQuery]:
    """Start several queries; if one fails to start, stop the ones already running."""
    started: list[StreamingQuery] = []
    try:
        for w in writers:
            started.append(w.start())
    except Exception:
        for q in started:
            q.stop()
        raise
    return started


def dropped_as_late(query: StreamingQuery, records: DataFrame) -> int:
    """How many of a topic's ``records`` the query's last run dropped as late.

    ``records`` are those that the run read for the first time. Spark's own
    counter includes every copy of a record; here copies count once.
    """
    read = [p for p in query.recentProgress if int(_field(p, "numInputRows")) > 0]
    watermark = (_field(read[0], "eventTime") or {}).get("watermark") if read else None
    if watermark is None:
        return 0
    late = F.col("timestamp") <= F.lit(datetime.fromisoformat(watermark.replace("Z", "+00:00")))
    return distinct_records(records, columns=["timestamp"]).where(late).count()


def state_rows(query: StreamingQuery) -> list[int]:
    """Total state rows per recent batch, summed over stateful operators."""
    out = []
    for progress in query.recentProgress:
        ops = progress["stateOperators"] if isinstance(progress, dict) else progress.stateOperators
        out.append(sum(int(op["numRowsTotal"] if isinstance(op, dict) else op.numRowsTotal) for op in ops or []))
    return out


BatchFn = Callable[[DataFrame, int], None]


def tee(*sinks: BatchFn) -> BatchFn:
    """One ``foreachBatch`` function that hands each batch to several sinks in turn.

    The batch is cached for the duration, so its plan (and any state it
    updates) runs once however many sinks read it.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for sink in sinks:
                sink(df, batch_id)
        finally:
            df.unpersist()

    return run
