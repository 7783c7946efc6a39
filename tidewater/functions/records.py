"""Column functions that decode, parse and encode topic records.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, VariantType

# The fields of a stock order, in the order they are encoded.
ORDER_SCHEMA = "stockName string, numberOfShares int, orderType string"
ORDER_FIELDS = ["stockName", "numberOfShares", "orderType"]

# Name of the field that marks the end of a payload while it is parsed.
_END = "end of payload"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c: str | Column) -> Column:
    """Payload bytes as text, exactly: no trimming, splitting or case folding.

    Null stays null; the empty string and the text ``null`` are ordinary values.
    """
    return _col(c).cast("string")


def event_time(records: DataFrame, name: str, *keep: str | Column) -> DataFrame:
    """Expose the record timestamp as a named event-time column.

    The column keeps its time-zone-aware ``timestamp`` type, so it can carry a
    watermark.
    """
    return records.select(*keep, F.col("timestamp").alias(name))


def json_object_candidates(text: str | Column, schema: str | StructType = ORDER_SCHEMA) -> Column:
    """Text parsed as the first of two elements of a JSON array of ``schema`` structs.

    The second element carries a hash of the text. It only comes back, in
    second place, if the text is exactly one JSON value: a second object, or
    text that closes the array itself, would move it or cut it off. Text fields
    are read as variants, which still know whether the value was a JSON
    string. Select this once, then ``single_object`` of it, so each payload is
    parsed once.
    """
    typed = [
        StructField(f.name, VariantType() if isinstance(f.dataType, StringType) else f.dataType)
        for f in _fields(schema)
    ]
    end = F.xxhash64(_col(text))
    parsed = F.from_json(
        F.concat(F.lit("["), _col(text), F.lit(f',{{"{_END}":'), end.cast("string"), F.lit("}]")),
        ArrayType(StructType([*typed, StructField(_END, LongType())])),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.struct(parsed.alias("found"), end.alias("end"))


def single_object(candidates: str | Column, schema: str | StructType = ORDER_SCHEMA) -> Column:
    """The parsed struct when the text held exactly one JSON object, else null."""
    found = _col(candidates).getField("found")
    one = found.getItem(0)
    values = []
    for f in _fields(schema):
        value = one.getField(f.name)
        if isinstance(f.dataType, StringType):
            value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        values.append(value.alias(f.name))
    whole = F.get(found, F.lit(1)).getField(_END) == _col(candidates).getField("end")
    return F.when((F.size(found) == 2) & one.isNotNull() & whole, F.struct(*values))


def parse_json_object(text: str | Column, schema: str | StructType = ORDER_SCHEMA) -> Column:
    """Parse text holding exactly one JSON object against a fixed schema.

    Field names match case-sensitively; missing fields are null and extra ones
    ignored. A field of the wrong type (a quoted number, a fraction or an
    out-of-range integer for an ``int``, anything but a JSON string for a
    ``string``) nulls only itself. Anything but one
    complete object (malformed or truncated text, two objects, trailing
    text, an array, a bare literal, the empty string or null) yields a null
    struct, which flattens to all-null fields with the row kept.
    """
    return single_object(json_object_candidates(text, schema), schema)


def _fields(schema: str | StructType) -> list[StructField]:
    return (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields


def decode_orders(records: DataFrame, time_name: str | None = "stockInputTime", *keep: str) -> DataFrame:
    """Order records to ``[keep...,] stockName, numberOfShares, orderType[, time]`` rows.

    The payload is parsed once per row, in its own projection.
    """
    times = [F.col("timestamp").alias(time_name)] if time_name else []
    tail = [time_name] if time_name else []
    parsed = records.select(*keep, json_object_candidates(decode_text("value")).alias("_orders"), *times)
    one = parsed.select(*keep, single_object("_orders").alias("_order"), *tail)
    return one.select(*keep, "_order.*", *tail)


def parse_reading(text: str | Column, default: float = 0.0) -> Column:
    """Reading text to a double in kilowatt-hours.

    Surrounding white space is ignored; decimals, exponents, a trailing ``d``
    or ``f``, signs, ``NaN`` and ``Infinity`` are accepted. Null text reads as
    ``default``. Any other text fails the job instead of becoming a number or
    a null, whatever the session's ANSI setting.
    """
    raw = _col(text)
    number = raw.try_cast("double")
    # Spark's cast also reads other spellings of these two, and hexadecimal numbers.
    foreign = raw.rlike("[nNxX]") & ~raw.rlike(r"^\s*[+-]?(NaN|Infinity)\s*$")
    return (
        F.when(raw.isNull(), F.lit(default))
        .when(number.isNull() | foreign, F.raise_error(F.concat(F.lit("reading is not a number: "), raw)))
        .otherwise(number)
    )


def decode_readings(records: DataFrame, time_name: str | None = None) -> DataFrame:
    """Meter records to ``deviceId, kwh[, time]``: key as text, value parsed."""
    cols = [decode_text("key").alias("deviceId"), parse_reading(decode_text("value")).alias("kwh")]
    if time_name:
        cols.append(F.col("timestamp").alias(time_name))
    return records.select(*cols)


def encode_json(*columns: str | Column) -> Column:
    """Compact JSON object of the given columns, null fields left out.

    Numbers are bare, strings use standard escapes and keep non-ASCII
    characters as they are; all-null input gives ``{}``.
    """
    return F.to_json(F.struct(*[_col(c) for c in columns]))


def encode_number(c: str | Column) -> Column:
    """A double as text that reads back as exactly the same double."""
    return _col(c).cast("string")


def encode_key_value(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """Format rows as keyed text records ``key string, value string``."""
    return df.select(_col(key).cast("string").alias("key"), encode_number(value).alias("value"))


def within_interval(time: str | Column, start: str | Column, within: str = "20 seconds") -> Column:
    """``start <= time <= start + within``, both bounds inclusive.

    ``within`` stays an interval literal, so Spark can derive state expiry
    from it when the predicate is a stream-stream join condition.
    """
    t, s = _col(time), _col(start)
    return (t >= s) & (t <= s + F.expr(f"INTERVAL {within}"))
