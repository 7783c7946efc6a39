"""Sources: topics (Kafka or Parquet files) and static tables."""

from tidewater.sources.tables import read_csv, read_table, write_csv
from tidewater.sources.topics import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    RECORD_ID,
    FileTopic,
    KafkaTopic,
    distinct_records,
    dump_topic,
)

__all__ = [
    "ENVELOPE_COLUMNS",
    "ENVELOPE_SCHEMA",
    "RECORD_ID",
    "FileTopic",
    "KafkaTopic",
    "distinct_records",
    "dump_topic",
    "read_csv",
    "read_table",
    "write_csv",
]
