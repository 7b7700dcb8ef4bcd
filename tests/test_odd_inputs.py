"""Merges, counters, dates and the command line on odd but valid input."""

import datetime as dt
import uuid
from decimal import Decimal as D

from pyspark.sql import functions as F

from ridegrid.functions.scalar import duration_min, utc_date
from ridegrid.plans import folder_jobs as jobs
from ridegrid.plans import nightly
from ridegrid.schemas import  TRIPS
from ridegrid.session import new_work_dir
from ridegrid.sources.tables import FleetStore
from ridegrid.streaming import counters
from tests.support import data_dir
from tests.test_edge_cases import GOOD, lines_df, reading, telemetry

UTC = dt.timezone.utc


def test_trip_stored_without_a_start_is_not_doubled(spark):
    store = FleetStore(spark, new_work_dir(spark, "trips-" + uuid.uuid4().hex[:6]))
    stored = spark.createDataFrame([("T1", "SC0001", None, None, D("1.000"), D("1.00"), D("8.50"), None)], TRIPS)
    store.replace("trips", stored)
    store.replace("daily_revenue", spark.createDataFrame([], jobs.read_table(spark, data_dir("sf0.001"), "daily_revenue").schema))
    rows = telemetry(spark, [reading("a", "2026-03-01T10:00:00", trip="T1"), reading("b", "2026-03-01T10:05:00", trip="T1")])
    nightly.daily_summary(store, rows, "2026-03-01")
    trips = store.read("trips").collect()
    assert [(t.trip_id, t.started_at) for t in trips] == [("T1", None)]
    assert sum(r.total_trips for r in store.read("daily_revenue").collect()) == 0


def test_fresh_stream_adds_to_stored_hotspots_and_a_replay_does_not(spark):
    store = FleetStore(spark, new_work_dir(spark, "live-" + uuid.uuid4().hex[:6]))

    def merge(event, trip, run, batch):
        delta = counters.hotspot_sketch_delta(telemetry(spark, [reading(event, "2026-03-01T10:00:00", trip=trip)]))
        counters.merge_hotspot_sketches(store, delta, run, batch)
        return [r.ride_count for r in counters.current_hotspots(store).collect()]

    assert merge("a", "T1", "first", 5) == [1]
    assert merge("b", "T2", "second", 0) == [2]
    assert merge("b", "T3", "second", 0) == [2]


def test_far_dates_and_durations(spark):
    row = spark.range(1).select(
        utc_date(F.lit(dt.datetime(2400, 1, 1, 23, 59, 59, 999999, UTC))).alias("late"),
        utc_date(F.lit(dt.datetime(1969, 12, 31, 23, 59, 59, 999999, UTC))).alias("early"),
        duration_min(F.lit(dt.datetime(1970, 1, 1, tzinfo=UTC)), F.lit(dt.datetime(2026, 3, 1, tzinfo=UTC))).alias("long")).first()
    assert (row.late, row.early, row.long) == (dt.date(2400, 1, 1), dt.date(1969, 12, 31), None)


def test_lines_with_a_repeated_key_are_typed(spark):
    from ridegrid.operators import ingest
    from ridegrid.session import apply_job_settings

    apply_job_settings(spark)
    twice = GOOD[:-1] + ', "fw": 1, "fw": 2, "diag": {"a": 1, "a": [{}]}}'
    assert ingest.enforce_schema(lines_df(spark, [twice]), jobs.LOAD_TIME).count() == 1


def test_dashboard_and_quality_report_values(spark):
    d = data_dir("sf0.01")
    world = (-90.0, 90.0, -180.0, 180.0)
    table = jobs.alert_dashboard(spark, d, lookback=86_400, interval_s=3600, k=2, viewport=world)
    panels = {name: [r for r in table.collect() if r.panel == name] for name in
              ("alert_histogram", "alert_type_share", "alert_map_points")}
    recent = jobs.recent_alerts(spark, d, lookback=86_400).collect()
    assert sum(r.alert_count for r in panels["alert_histogram"]) == len(recent)
    assert len(panels["alert_histogram"]) == len({r.timestamp.replace(minute=0, second=0, microsecond=0) for r in recent})
    assert len(panels["alert_type_share"]) == 2
    assert abs(sum(r.pct for r in panels["alert_type_share"]) - 100) <= D("0.01")
    assert len(panels["alert_map_points"]) == sum(r.location is not None for r in recent)
    report = {(r.audit, r.item, r.metric): r.value for r in jobs.data_quality_report(spark, d).collect()}
    stats = jobs.ingest_stats(spark, d).first().asDict()
    values = {str(v) for v in report.values()}
    assert any(str(v) in values or f"{float(v)}" in values for v in stats.values() if isinstance(v, int))
