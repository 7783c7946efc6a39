"""DuckDB fragments shared by the jobs' SQL statements.

Each job with a SQL statement restates, in DuckDB over the same Parquet
tables (views named after them), what the job returns; tests compare the
two. These fragments give one row per record id and decode payloads the way
the jobs do.
"""

# One row per (topic, partition, offset) of an envelope table.
def distinct_records_sql(table: str) -> str:
    return f'(SELECT DISTINCT ON (topic, "partition", "offset") * FROM {table})'


# A reading's text as a double: surrounding white space and a trailing
# d/D/f/F removed, null reads 0.0.
READING_KWH = (
    "CASE WHEN value IS NULL THEN 0.0 ELSE CAST(regexp_replace("
    "trim(decode(value), ' \t\n\r'), '[dDfF]$', '') AS DOUBLE) END"
)

# An order payload's fields: only one complete JSON object counts; string
# fields must be JSON strings, the share count a JSON integer in 32-bit range.
_OBJ = "(json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')"
ORDER_STOCK_NAME = (
    f"CASE WHEN {_OBJ} AND json_type(decode(value), '$.stockName') = 'VARCHAR' "
    "THEN json_extract_string(decode(value), '$.stockName') END"
)
ORDER_TYPE = (
    f"CASE WHEN {_OBJ} AND json_type(decode(value), '$.orderType') = 'VARCHAR' "
    "THEN json_extract_string(decode(value), '$.orderType') END"
)
ORDER_SHARES = (
    f"CASE WHEN {_OBJ} AND json_type(decode(value), '$.numberOfShares') IN ('BIGINT', 'UBIGINT', 'HUGEINT') "
    "AND TRY_CAST(json_extract_string(decode(value), '$.numberOfShares') AS INTEGER) IS NOT NULL "
    "THEN CAST(json_extract_string(decode(value), '$.numberOfShares') AS INTEGER) END"
)

ORDERS_CTE = (
    "orders_decoded AS (SELECT \"partition\", \"offset\", "
    f"{ORDER_STOCK_NAME} AS stockName, {ORDER_SHARES} AS numberOfShares, {ORDER_TYPE} AS orderType, "
    f"\"timestamp\" AS stockInputTime FROM {distinct_records_sql('order_feed')})"
)
LISTINGS_CTE = (
    "listings_decoded AS (SELECT decode(value) AS companyName, \"timestamp\" AS companyTradingTime "
    f"FROM {distinct_records_sql('listing_feed')})"
)
READINGS_CTE = (
    "readings_decoded AS (SELECT \"partition\", \"offset\", decode(key) AS deviceId, "
    f"{READING_KWH} AS kwh, \"timestamp\" AS readingTime FROM {distinct_records_sql('meter_feed')})"
)
