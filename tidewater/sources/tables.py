"""Static tables: Parquet tables and CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Keep values exactly as written: white space around a value is data, and
# quotes inside a quoted value are doubled (RFC 4180), so a backslash is an
# ordinary character.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}
# Read for a field with nothing in it, which is null; a quoted empty value is an
# empty text. Spark takes both for null unless this differs from the empty text.
_NO_VALUE = "\u0001"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``<folder>/<table>.parquet`` as a batch DataFrame."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as UTF-8 CSV with a header line, in one distributed write.

    The path must not exist yet; nothing is overwritten.

    Values holding the delimiter, quotes or line ends are quoted; a row whose
    only value is null is left out, as a blank line would be.
    """
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV with a header as a table of strings.

    Column names come from the header and every column is a string: no type
    is inferred. Blank lines give no row; a later line equal to the header is
    data. A field without anything in it is null, a quoted empty one an empty
    text. ``multiline`` allows quoted values spanning lines, at the cost of
    reading each file in one task.
    """
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=_NO_VALUE, inferSchema="false")
    return reader.option("multiLine", str(multiline).lower()).csv(path)
