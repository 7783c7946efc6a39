"""Values that must come through unchanged: bytes, empty texts, line ends, types (all made up for the test)."""

import pytest
from pyspark.sql import functions as F

from tidewater.functions import parse_json_object, parse_reading
from tidewater.operators.silence import silent_spans
from tidewater.plans import device_status, word_count
from tidewater.sources.tables import read_csv, write_csv
from tidewater.sources.topics import ENVELOPE_SCHEMA
from tidewater.streaming.runner import run_available, run_once
from tidewater.streaming.sinks import JsonLinesRowWriter, upsert_into
from tidewater.workspace import run_folder

from .conftest import as_multiset
from .streams import ScriptedTopic, at

ODD_BYTES = [b"\xff\xfe", b"\xfe", b"a", None]


def _records(spark, topic, rows):
    """Append ``(key bytes, value bytes)`` records."""
    full = [(k, v, "t", 0, i, at(i), 0) for i, (k, v) in enumerate(rows)]
    topic.topic.append_records(spark.createDataFrame(full, ENVELOPE_SCHEMA))


@pytest.mark.parametrize("text,want", [
    ('{"stockName":5,"orderType":"buy"}', (None, None, "buy")),
    ('{"stockName":"a","orderType":true}', ("a", None, None)),
    ('{"stockName":null,"numberOfShares":1}', (None, 1, None)),
    ('{"stockName":{"x":1},"orderType":["buy"]}', (None, None, None)),
    ('{"stockName":"5"}', ("5", None, None)),
])
def test_text_fields_must_be_json_strings(spark, text, want):
    row = spark.createDataFrame([(text,)], "v string").select(parse_json_object("v").alias("o")).first()
    assert tuple(row.o) == want


@pytest.mark.parametrize("bad", ["inf", "nan", "0x1p3", "-INFINITY"])
def test_other_spellings_of_numbers_fail(spark, bad):
    with pytest.raises(Exception, match="not a number"):
        spark.createDataFrame([(bad,)], "v string").select(parse_reading("v")).collect()


def test_csv_keeps_empty_texts_and_line_ends(spark):
    rows = [("", "a"), (None, "b"), ("two\nlines", None), ("x\r\ny", ""), (" ", "c")]
    path = f"{run_folder(spark, 'test-csv-odd')}/rows.csv"
    write_csv(spark.createDataFrame(rows, "p string, q string"), path)
    assert as_multiset(read_csv(spark, path, multiline=True).collect()) == as_multiset(rows)


def test_device_ids_keep_their_bytes(spark):
    meter = ScriptedTopic(spark, "test-bytes-meter")
    _records(spark, meter, [(k, b"1.5") for k in ODD_BYTES * 2])
    table = device_status.status_table(spark, f"{meter.run}/status")
    run_once(device_status.status_writer(meter.stream(), upsert_into(table), f"{meter.run}/ck", timeout=None))
    got = table.current().select(F.hex(F.col("deviceId").cast("binary")), "numOfReadings", "total").collect()
    assert as_multiset(got) == as_multiset([(k and k.hex().upper(), 2, 3.0) for k in ODD_BYTES])


def test_row_writer_job_keeps_bytes(spark, data_root):
    path = f"{data_root}/odd"
    as_bytes = [F.hex(F.col("word").cast("binary")), "count"]
    got = word_count.foreach_row_writer(spark, path).select(*as_bytes).collect()
    assert as_multiset(got) == as_multiset(word_count.word_running_count(spark, path).select(*as_bytes).collect())


def test_row_writer_takes_hadoop_names_of_s3():
    assert JsonLinesRowWriter("s3a://bucket/rows/").folder == "s3://bucket/rows"


def test_current_rows_are_readable_by_name(spark):
    words = ScriptedTopic(spark, "test-by-name")
    table = word_count.count_table(spark, f"{words.run}/db/counts")
    space = f"t_{words.run[-12:]}".replace("-", "_")
    table.load_base(spark.createDataFrame([("old", 7), ("a", 7)], "word string, count int"))
    table.ensure(space, "counts")
    table.ensure(space, "counts")
    assert as_multiset(spark.table(f"`{space}`.counts").collect()) == as_multiset([("old", 7), ("a", 7)])
    for batch in ([(None, "a", 1), (None, "b", 2)], [(None, "a", 3), (None, None, 4)]):
        words.add(batch)
        run_available(word_count.word_count_writer(words.stream(), table, f"{words.run}/ck", horizon="1 hour"))
    named = spark.table(f"`{space}`.counts")
    assert named.columns == ["word", "count"]
    assert as_multiset(named.collect()) == as_multiset([("old", 7), ("a", 2), ("b", 1), (None, 1)])
    assert as_multiset(named.collect()) == as_multiset(table.current().collect())


def test_silent_spans_do_not_depend_on_the_slices(spark):
    events = spark.createDataFrame([("a", at(t)) for t in (0, 100, 900, 1000, 5000)], "k string, t timestamp")
    narrow, wide = (as_multiset(silent_spans(events, "k", "t", "10 minutes", w).collect()) for w in ("5 minutes", "1 hour"))
    assert narrow == wide and len(narrow) == 2
