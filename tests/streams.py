"""Helpers that build small envelope rows for scripted streaming tests."""

from datetime import datetime, timedelta, timezone

from tidewater.sources.topics import ENVELOPE_SCHEMA, FileTopic
from tidewater.workspace import run_folder

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


class ScriptedTopic:
    """A file topic that test code appends envelope rows to, batch by batch."""

    def __init__(self, spark, label: str, name: str = "t"):
        self.spark = spark
        self.run = run_folder(spark, label)
        self.topic = FileTopic(spark, f"{self.run}/topics/{name}", name=name)
        self.name = name
        self.offset = 0

    def add(self, rows):
        """``rows`` are ``(key, value, seconds)``; text is encoded as UTF-8."""
        out = []
        for key, value, seconds in rows:
            out.append(
                (
                    None if key is None else key.encode("utf-8"),
                    None if value is None else value.encode("utf-8"),
                    self.name,
                    0,
                    self.offset,
                    at(seconds),
                    0,
                )
            )
            self.offset += 1
        self.topic.append_records(self.spark.createDataFrame(out, ENVELOPE_SCHEMA))

    def stream(self):
        return self.topic.read_stream()
