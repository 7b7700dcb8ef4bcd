"""Archiving, late-reading counts and the fault forecast."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ridegrid.operators import forecast
from ridegrid.plans import archive, refresh
from ridegrid.schemas import DAILY_REVENUE, WIRE_LINES
from ridegrid.session import new_work_dir
from ridegrid.sources.tables import FleetStore, read_table
from ridegrid.streaming import counters
from tests.rows import reading, telemetry
from tests.support import data_dir, spark_rows

NOW = "2026-03-13T00:00:00+00:00"


def ids(df):
    return sorted(r.event_id for r in df.collect())


def test_archive_repeats_safely_and_takes_latecomers(spark):
    rows = [reading("a", "2026-03-05T23:59:59.999999+00:00"), reading("b", "2026-03-06T00:00:00+00:00"),
            reading("c", "2026-03-01T10:00:00+00:00", anomaly=" "), reading("d", "2026-03-12T10:00:00+00:00")]
    cold = FleetStore(spark, new_work_dir(spark, "cold"))
    first, second = (FleetStore(spark, new_work_dir(spark, "live")) for _ in range(2))
    archive.archive_old_readings(telemetry(spark, rows), cold, first, NOW)
    archive.archive_old_readings(telemetry(spark, rows), cold, FleetStore(spark, new_work_dir(spark, "live")), NOW)
    assert ids(cold.read("telemetry")) == ["a", "c"] and ids(first.read("telemetry")) == ["b", "d"]
    late = telemetry(spark, [reading("e", "2026-03-01T11:00:00+00:00", scooter="SC0002")])
    archive.archive_old_readings(first.read("telemetry").unionByName(late), cold, second, NOW)
    assert ids(second.read("telemetry")) == ["b", "d"]
    got = {r.report_date.day: (r.reading_count, r.vehicle_count, r.anomaly_count) for r in archive.archive_manifest(cold).collect()}
    assert got == {1: (2, 2, 0), 5: (1, 1, 0)}


def test_late_readings_add_up_and_a_replayed_batch_changes_nothing(spark):
    store = FleetStore(spark, new_work_dir(spark, "late"))
    day, late = "2026-03-02T10:00:00+00:00", "2026-03-03T02:00:00+00:00"
    batch = counters.late_readings(telemetry(spark, [
        reading("a", day, ingested=late), reading("b", day, trip=None, ingested="2026-03-09T00:00:00+00:00"),
        reading("c", day, ingested="2026-03-03T01:59:59+00:00")]))
    for run, number in [("x", 0), ("x", 0), ("x", 1), ("y", 1)]:
        counters.merge_late_readings(store, batch, run, number)
    (row,) = store.read("late_readings").collect()
    assert (row.late_count, row.riding_late_count) == (6, 3)
    assert row.last_arrival == dt.datetime(2026, 3, 9)


def test_fault_forecast(spark):
    table = read_table(spark, data_dir("sf0.1"), "telemetry")
    found = forecast.forecast_vehicle_faults(table, "2026-03-10", "2026-03-13")
    quality = forecast.forecast_quality(found)
    assert quality["ranking"] >= 0.55 and abs(quality["mean_probability"] - quality["fault_share"]) < 0.05
    # Readings of a day or after it don't change its probabilities.
    day = F.col("fault_day") == F.lit(dt.date(2026, 3, 11))
    earlier = forecast.forecast_vehicle_faults(table.filter("ts < '2026-03-11'"), "2026-03-10", "2026-03-13")
    columns = ["scooter_id", "fault_probability"]
    assert spark_rows(earlier.filter(day).select(columns)) == spark_rows(found.filter(day).select(columns))


def test_fault_forecast_of_few_vehicles(spark):
    rows = [reading("a", "2026-03-09T10:00:00+00:00", anomaly="motor_fault"), reading("b", "2026-03-12T10:00:00+00:00", scooter="SC2")]
    got = forecast.forecast_vehicle_faults(telemetry(spark, rows), "2026-03-10", "2026-03-13").collect()
    assert {(r.fault_day.day, r.scooter_id, r.had_fault) for r in got} == {
        (10, "SC0001", False), (11, "SC0001", False), (12, "SC0001", False), (13, "SC0001", None), (13, "SC2", None)}
    assert all(0 <= r.fault_probability <= 1 for r in got)
    empty = forecast.forecast_vehicle_faults(telemetry(spark, []), "2026-03-10", "2026-03-13")
    assert empty.count() == 0 and forecast.forecast_quality(empty)["ranking"] is None


def test_refresh_of_the_days_that_a_load_made_stale(spark):
    def line(event_id, day, trip, odometer):
        """A valid log line, made up for the test."""
        return json.dumps({"event_id": event_id, "scooter_id": "SC0001", "timestamp": f"2026-03-{day}T10:00:00+00:00",
                           "lat": 41.05, "lon": 29.0, "speed_kmh": 10, "odometer_km": odometer, "trip_id": trip})

    texts = [line("a", 10, None, 1), line("b", 11, "T1", 1), line("c", 11, "T1", 3), line("d", 14, "T9", 9)]
    lines = spark.createDataFrame([("f", n, text) for n, text in enumerate(texts, 1)], WIRE_LINES)

    def store_with(*stored):
        store = FleetStore(spark, new_work_dir(spark, "refresh"))
        store.append("telemetry", telemetry(spark, list(stored)))
        old = (dt.date(2026, 3, 13), 7, Decimal(7), Decimal("70.00"), Decimal(1), dt.datetime(2026, 3, 14))
        store.replace("daily_revenue", spark.createDataFrame([old], DAILY_REVENUE))
        return store

    # The 13th has stored trip readings and follows a stale day; the 9th precedes all, and the 14th is not over.
    store = store_with(reading("x", "2026-03-09T10:00:00+00:00", trip="T0"),
                       reading("y", "2026-03-13T10:00:00+00:00", trip="T2", odo="5"))
    now = "2026-03-14T06:00:00+00:00"
    got = refresh.load_and_refresh_rollups(store, lines, new_work_dir(spark, "stage"), now)
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2026, 3, 11), 2, 1, None, Decimal("12.00"), 1),
        (dt.date(2026, 3, 13), 0, 1, Decimal("70.00"), Decimal("5.00"), 1)]
    assert store.read("telemetry").count() == 6
    # The same log again makes nothing stale.
    assert refresh.load_and_refresh_rollups(store, lines, new_work_dir(spark, "stage"), now).count() == 0
