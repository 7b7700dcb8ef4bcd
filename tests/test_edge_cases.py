"""Edge cases of billing, grid, rounding, routing and merges on made-up rows."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ridegrid.operators import dashboard, ingest, rollups
from ridegrid.plans import nightly
from ridegrid.schemas import TRIPS, WIRE_LINES
from ridegrid.session import new_work_dir
from ridegrid.sources.tables import FleetStore
from tests.rows import alert, alerts, reading, t, telemetry

D = Decimal


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_plain_trip_and_one_reading(spark):
    df = telemetry(spark, [
        reading("a", "2026-03-02T10:00:00", odo="10.000"),
        reading("b", "2026-03-02T10:05:30", odo="11.250"),
        reading("c", "2026-03-02T11:00:00", trip="T2", odo="5.000"),
    ])
    bills = {r.trip_id: r for r in rollups.trip_summaries(df, "2026-03-02").collect()}
    assert (bills["T1"].distance_km, bills["T1"].duration_min, bills["T1"].revenue_tl) == \
        (D("1.250"), D("5.50"), D("9.38"))
    assert (bills["T2"].distance_km, bills["T2"].duration_min, bills["T2"].revenue_tl) == \
        (D("0.000"), D("0.00"), D("5.00"))


def test_sub_second_duration_and_missing_odometer(spark):
    df = telemetry(spark, [
        reading("a", "2026-03-02T00:00:00.900000"),
        reading("b", "2026-03-02T00:00:01.200000"),
    ])
    r = one(rollups.trip_summaries(df, "2026-03-02"))
    assert r.duration_min == D("0.01")
    assert r.distance_km is None and r.revenue_tl == D("5.00")
    rev = one(rollups.revenue_by_day(rollups.trip_summaries(df, "2026-03-02"), "2026-03-02"))
    assert rev.total_trips == 1 and rev.total_km is None and rev.avg_trip_km is None


def test_day_bounds(spark):
    df = telemetry(spark, [reading("a", "2026-03-12T00:00:00"), reading("b", "2026-03-13T00:00:00")])
    from ridegrid.operators.filters import filter_report_day
    assert [r.event_id for r in filter_report_day(df, "2026-03-12").collect()] == ["a"]


def test_grid_ties_and_cell_distance_tie(spark):
    df = telemetry(spark, [
        reading("a", "2026-03-12T10:00:00", lat=41.0175, lon=29.0175, speed="6.60"),
        reading("b", "2026-03-12T10:00:01", lat=41.0175, lon=29.0175, speed="6.60"),
        reading("c", "2026-03-12T10:00:02", lat=41.0175, lon=29.0175, speed="6.60"),
        reading("d", "2026-03-12T10:00:03", lat=-41.0175, lon=-29.0175, speed="6.60", trip="T2"),
    ])
    cells = {(r.grid_lat, r.grid_lon): r for r in rollups.hotspot_cells(df, "2026-03-12").collect()}
    assert cells[(D("41.02000"), D("29.02000"))].total_km == D("0.006")
    assert cells[(D("41.02000"), D("29.02000"))].ride_count == 1
    assert (D("-41.02000"), D("-29.02000")) in cells


def test_revisited_cell_and_missing_position(spark):
    df = telemetry(spark, [
        reading("a", "2026-03-12T10:00:00", lat=41.05, lon=29.0),
        reading("b", "2026-03-12T10:01:00", lat=41.06, lon=29.0),
        reading("c", "2026-03-12T10:02:00", lat=41.05, lon=29.0),
        reading("d", "2026-03-12T10:03:00", lat=None, lon=29.0),
        reading("e", "2026-03-12T10:04:00", lat=41.05, lon=None),
    ])
    cells = rollups.hotspot_cells(df, "2026-03-12").collect()
    assert sorted(r.ride_count for r in cells) == [1, 1]
    assert one(rollups.trip_summaries(df, "2026-03-12")).ended_at == t("2026-03-12T10:04:00")


def test_mean_rounds_once(spark):
    km = F.when(F.col("id") < 10_000, F.lit(D("0.001"))).otherwise(F.lit(D("0.000")))
    trips = spark.range(20_001).select(
        F.col("id").cast("string").alias("trip_id"), F.lit("SC0001").alias("scooter_id"),
        F.lit(t("2026-02-28T10:00:00")).alias("started_at"),
        F.lit(t("2026-02-28T10:05:00")).alias("ended_at"),
        km.cast("decimal(10,3)").alias("distance_km"),
        F.lit(D("0.00")).cast("decimal(8,2)").alias("duration_min"),
        F.lit(D("5.00")).cast("decimal(8,2)").alias("revenue_tl"))
    r = one(rollups.revenue_by_day(trips, "2026-02-28"))
    assert r.total_km == D("10.000") and r.avg_trip_km == D("0.000")


def _store(spark):
    return FleetStore(spark, new_work_dir(spark, "test-" + uuid.uuid4().hex[:6]))


MIDNIGHT = [
    reading("a", "2026-03-01T23:58:00", odo="100.000"),
    reading("b", "2026-03-01T23:59:59", odo="100.600"),
    reading("c", "2026-03-02T00:00:00", odo="100.605"),
    reading("d", "2026-03-02T00:03:00", odo="101.605"),
]


def test_midnight_trip_over_two_nightly_runs(spark):
    df = telemetry(spark, MIDNIGHT)
    store = _store(spark)
    nightly.daily_summary(store, df, "2026-03-01")
    trip = one(store.read("trips"))
    assert (trip.distance_km, trip.duration_min, trip.revenue_tl) == (D("0.600"), D("1.98"), D("7.10"))
    nightly.daily_summary(store, df, "2026-03-02")
    trip = one(store.read("trips"))
    assert trip.started_at == t("2026-03-01T23:58:00")
    assert (trip.distance_km, trip.duration_min, trip.revenue_tl) == (D("1.000"), D("3.00"), D("8.50"))
    revenue = store.read("daily_revenue").collect()
    assert [(r.report_date, r.total_revenue_tl) for r in revenue] == [(dt.date(2026, 3, 1), D("7.10"))]
    whole = one(rollups.whole_trip_summaries(df))
    assert (whole.distance_km, whole.duration_min, whole.revenue_tl) == (D("1.605"), D("5.00"), D("10.62"))


def test_rerun_changes_only_revenue_creation_time(spark):
    df = telemetry(spark, MIDNIGHT)
    store = _store(spark)
    nightly.daily_summary(store, df, "2026-03-01", now="2026-03-02T02:00:00+00:00")
    before = {n: sorted(map(tuple, store.read(n).collect())) for n in ("trips", "daily_hotspots")}
    nightly.daily_summary(store, df, "2026-03-01", now="2026-03-02T05:00:00+00:00")
    after = {n: sorted(map(tuple, store.read(n).collect())) for n in ("trips", "daily_hotspots")}
    assert before == after
    assert one(store.read("daily_revenue")).created_at == t("2026-03-02T05:00:00")


def test_stale_cell_stays_and_null_replaces(spark):
    store = _store(spark)
    day = dt.date(2026, 3, 12)
    stored = spark.createDataFrame(
        [(day, D("41.05000"), D("29.00000"), 7, D("1.000")), (day, D("41.06000"), D("29.00000"), 3, D("2.000"))],
        "report_date date, grid_lat decimal(8,5), grid_lon decimal(8,5), ride_count int, total_km decimal(12,3)")
    store.replace("daily_hotspots", stored)
    df = telemetry(spark, [reading("a", "2026-03-12T10:00:00", lat=41.05, lon=29.0, speed=None)])
    nightly.upsert_hotspots(store, rollups.hotspot_cells(df, day), day)
    cells = {r.grid_lat: r for r in store.read("daily_hotspots").collect()}
    assert cells[D("41.05000")].ride_count == 1 and cells[D("41.05000")].total_km is None
    assert cells[D("41.06000")].ride_count == 3


def test_shared_trip_id_fails_before_writing(spark):
    store = _store(spark)
    df = telemetry(spark, [reading("a", "2026-03-02T10:00:00", scooter="SC0001"),
                           reading("b", "2026-03-02T10:01:00", scooter="SC0002")])
    with pytest.raises(nightly.SharedTripIdError):
        nightly.daily_summary(store, df, "2026-03-02")
    assert not store.exists("trips") and not store.exists("daily_revenue")
    assert one(rollups.shared_trip_ids(df)).vehicle_count == 2


def test_upsert_keeps_vehicle_start_and_creation(spark):
    store = _store(spark)
    old = (("T1", "SC0009", t("2026-03-01T23:00:00"), t("2026-03-01T23:59:00"), D("1.000"),
            D("59.00"), D("8.50"), t("2026-03-02T02:00:00")),)
    store.replace("trips", spark.createDataFrame(old, TRIPS))
    df = telemetry(spark, [reading("a", "2026-03-02T00:10:00", scooter="SC0009", odo=None)])
    nightly.upsert_trips(store, rollups.trip_summaries(df, "2026-03-02"), "2026-03-03T02:00:00+00:00")
    r = one(store.read("trips"))
    assert (r.scooter_id, r.started_at, r.created_at) == ("SC0009", t("2026-03-01T23:00:00"),
                                                         t("2026-03-02T02:00:00"))
    assert r.ended_at == t("2026-03-02T00:10:00") and r.distance_km is None and r.revenue_tl == D("5.00")


def test_type_share_and_histogram(spark):
    rows = []
    for name, n in zip("abcdef", [5, 4, 3, 2, 1, 1]):
        rows += [alert(f"{name}{i}", "2026-03-12T10:00:00", anomaly=name) for i in range(n)]
    shares = dashboard.alert_type_share(alerts(spark, rows)).collect()
    assert [(r.anomaly_type, r.pct) for r in sorted(shares, key=lambda r: r.anomaly_type)] == [
        ("a", D("33.33")), ("b", D("26.67")), ("c", D("20.00")), ("d", D("13.33")), ("e", D("6.67"))]
    hist = dashboard.alert_histogram(alerts(spark, [
        alert("x", "2026-03-12T00:00:00"), alert("y", "2026-03-12T00:00:29.999000"),
        alert("z", "2026-03-12T00:01:00")])).collect()
    assert sorted((r.bucket_start, r.alert_count) for r in hist) == [
        (t("2026-03-12T00:00:00"), 2), (t("2026-03-12T00:01:00"), 1)]


# Raw lines below are made up for the test, including deliberately broken ones.
GOOD = ('{"event_id": "e1", "scooter_id": "SC0001", "timestamp": "2026-03-12T10:00:00+03:00", '
        '"lat": 41.05, "lon": 29.0, "location": {"lat": 41.05, "lon": 29.0}, "speed_kmh": 12.345, '
        '"battery_pct": 50, "odometer_km": 1.0005, "trip_id": "T1", "gps_valid": true, '
        '"fault_code": null, "anomaly_type": "topple"}')
BAD = {
    GOOD[:60]: "not_json",
    "[1]": "not_json",
    "null": "not_json",
    "ölçüm hatası": "not_json",
    GOOD + GOOD: "not_json",
    GOOD + "]" + GOOD: "not_json",
    GOOD + "," + GOOD: "not_json",
    GOOD + " x": "not_json",
    GOOD + "}": "not_json",
    GOOD.replace('"SC0001"', "null"): "missing_field",
    GOOD.replace('"2026-03-12T10:00:00+03:00"', '"yesterday"'): "bad_time",
    GOOD.replace("12.345", "10000"): "bad_value",
    GOOD.replace("12.345", '"bad"'): "bad_value",
    GOOD.replace('"SC0001"', '"SC00000000000000001"'): "too_long",
}


def lines_df(spark, lines):
    return spark.createDataFrame([("f1", i + 1, line) for i, line in enumerate(lines)], WIRE_LINES)


def test_reject_reasons_and_typing(spark):
    lines = [GOOD, "", "  \t", *BAD]
    rejects = {r.raw: r.reason for r in ingest.reject_bad_lines(
        lines_df(spark, lines), "2026-03-16T06:00:00+00:00").collect()}
    assert rejects == BAD
    r = one(ingest.enforce_schema(lines_df(spark, lines), "2026-03-16T06:00:00+00:00"))
    assert r.ts == t("2026-03-12T07:00:00")
    assert (r.speed_kmh, r.battery_pct, r.odometer_km) == (D("12.35"), D("50.00"), D("1.001"))
    assert r.gps_valid is True and r.fault_code is None


def test_duplicate_event_first_line_wins(spark):
    second = GOOD.replace("12.345", "20.0")
    lines = lines_df(spark, [GOOD, second])
    readings = ingest.readings_of(ingest.checked_lines(lines), "2026-03-16T06:00:00+00:00",
                                  keep_order=True)
    assert one(ingest.earliest_per_event(readings)).speed_kmh == D("12.35")


def test_replay_fails_before_any_write_on_a_shared_trip_id(spark):
    store = _store(spark)
    df = telemetry(spark, [reading("a", "2026-03-01T10:00:00", trip="T1"),
                           reading("b", "2026-03-02T10:00:00", trip="T2", scooter="SC0001"),
                           reading("c", "2026-03-02T10:01:00", trip="T2", scooter="SC0002")])
    with pytest.raises(nightly.SharedTripIdError):
        nightly.daily_summary_replay(store, df, "2026-03-01", "2026-03-02")
    assert not store.exists("trips") and not store.exists("daily_revenue")


def test_carriage_returns(spark):
    lines = lines_df(spark, [GOOD + "\r", "\r", " \t\r"])
    assert ingest.reject_bad_lines(lines, "2026-03-16T06:00:00+00:00").isEmpty()
    assert one(ingest.enforce_schema(lines, "2026-03-16T06:00:00+00:00")).event_id == "e1"
    assert one(ingest.read_log_lines(lines)).line == GOOD
