"""Column-level functions: decode, parse, encode and interval predicates."""

from tidewater.functions.records import (
    ORDER_FIELDS,
    ORDER_SCHEMA,
    decode_orders,
    decode_readings,
    decode_text,
    encode_json,
    encode_key_value,
    encode_number,
    event_time,
    json_object_candidates,
    parse_json_object,
    single_object,
    parse_reading,
    within_interval,
)

__all__ = [
    "ORDER_FIELDS",
    "ORDER_SCHEMA",
    "decode_orders",
    "decode_readings",
    "decode_text",
    "encode_json",
    "encode_key_value",
    "encode_number",
    "event_time",
    "json_object_candidates",
    "parse_json_object",
    "single_object",
    "parse_reading",
    "within_interval",
]
