"""Operators: running aggregates, the keyed status fold and joins."""

from tidewater.operators.aggregates import running_count, running_stats, status_struct
from tidewater.operators.silence import silent_spans
from tidewater.operators.status import duration_ms, status_fold

__all__ = [
    "duration_ms",
    "running_count",
    "running_stats",
    "silent_spans",
    "status_fold",
    "status_struct",
]
