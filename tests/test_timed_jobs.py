"""Jobs that run into timeouts or print as they go, compared with separate batch results on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions import decode_readings
from tidewater.operators.aggregates import running_stats
from tidewater.plans import device_status, static_join
from tidewater.sources.tables import read_table
from tidewater.sources.topics import ENVELOPE_SCHEMA, distinct_records

from .conftest import as_multiset


@pytest.mark.parametrize("job", [device_status.device_power_status, device_status.device_status_publish])
def test_every_device_ends_off_with_its_lifetime_totals(spark, data_root, job):
    path = f"{data_root}/odd"
    got = job(spark, path)
    if "current_status" in got.columns:
        got = got.select("deviceId", "current_status.*")
    stats = running_stats(decode_readings(distinct_records(read_table(spark, path, "meter_feed"))))
    assert as_multiset(got.collect()) == as_multiset(stats.withColumn("status", F.lit("OFF")).collect())


@pytest.mark.parametrize("job,rows", [
    (device_status.device_status_changelog, [("a", 2, "OFF"), ("a", 2, "ON"), ("b", 1, "ON"), ("b", 2, "ON")]),
    (device_status.device_power_status, [("a", 2, "OFF"), ("b", 2, "OFF")]),
])
def test_status_jobs_keep_state_for_devices_only(spark, tmp_path, monkeypatch, job, rows):
    """Readings made up for the test, one of them stored twice."""
    monkeypatch.setattr(device_status, "run_folder", lambda _, label: f"{tmp_path}/run")
    readings = [(b"a", 0, 6), (b"a", 1, 7), (b"a", 1, 7), (b"b", 2, 8), (b"b", 3, 20)]
    records = [(key, b"1.5", "meter", 0, offset, device_status.utc(2026, 3, 2, hour), 0) for key, offset, hour in readings]
    spark.createDataFrame(records, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/meter_feed.parquet")
    got = job(spark, str(tmp_path))
    if "current_status" in got.columns:
        got = got.select("deviceId", "current_status.*")
    assert sorted(tuple(r) for r in got.select("deviceId", "numOfReadings", "status").collect()) == rows
    # One stateful step, the fold over devices; none that remembers every record.
    assert os.listdir(f"{tmp_path}/run/checkpoint/state") == ["0"]
    assert not os.path.exists(f"{tmp_path}/run/distinct/state")


def test_console_tap_prints_and_counts_every_order(spark, data_root, capfd):
    path = f"{data_root}/odd"
    batches = static_join.console_tap(spark, path).collect()
    assert sum(b.n for b in batches) == distinct_records(read_table(spark, path, "order_feed")).count()
    assert "Batch: 0" in capfd.readouterr().out
