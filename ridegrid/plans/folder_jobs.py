"""Every job as a function of (spark, data_dir).

``data_dir`` holds the stored tables as ``<name>.parquet`` (telemetry,
wire_lines, alerts, trips, daily_hotspots, daily_revenue). Jobs that write
do so into a fresh store below the cluster's checkpoint folder, seeded from
``data_dir``, and return what they wrote, read back. Parameters default to
the values of a nightly run over the current data set and can be passed
by keyword.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.operators import alerts as alert_ops
from ridegrid.operators import dashboard, filters, forecast, ingest, missed_fares as missed, quality, rollups, vehicles
from ridegrid.plans import archive, nightly, refresh
from ridegrid.plans import ingest as ingest_plan
from ridegrid.schemas import (ALERT_COLUMNS, HOTSPOT_COLUMNS, REVENUE_COLUMNS,
                              TELEMETRY_COLUMNS, TRIP_COLUMNS, WIRE_COLUMNS, WIRE_RECORD)
from ridegrid.session import apply_job_settings, new_work_dir
from ridegrid.sources.logs import write_wire_jsonl
from ridegrid.sources.tables import FleetStore, read_table, table_stream
from ridegrid.streaming import counters
from ridegrid.streaming import ingest as stream_ingest
from ridegrid.streaming.resume import ingest_with_restart
from ridegrid.streaming.resume import work_off_backlog as work_off

log = logging.getLogger(__name__)

LOAD_TIME = "2026-03-16T06:00:00+00:00"
DASHBOARD_NOW = "2026-03-13T00:00:00+00:00"
DASHBOARD_LOOKBACK = dt.timedelta(days=1)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, data_dir, name)


def seeded_store(spark: SparkSession, data_dir: str, purpose: str, seed: list[str]) -> FleetStore:
    """A fresh store below the checkpoint folder, seeded from ``data_dir``."""
    apply_job_settings(spark)
    return FleetStore(spark, new_work_dir(spark, purpose)).load_from(data_dir, seed)


# ------------------------------------------------------------------ audits

def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_stats(_table(spark, data_dir, "telemetry"))


def routing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.routing_reconciliation(_table(spark, data_dir, "telemetry"),
                                          _table(spark, data_dir, "alerts"))


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness_check(_table(spark, data_dir, "telemetry"))


def consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.consistency_check(_table(spark, data_dir, "telemetry"))


def geo_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.geo_validity_check(_table(spark, data_dir, "telemetry"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(_table(spark, data_dir, "telemetry"))


def reject_summary(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    lines = _table(spark, data_dir, "wire_lines")
    checked = ingest.checked_lines(lines)
    rejects = checked.filter(F.col(ingest.REASON).isNotNull()) \
        .select("file_name", F.col(ingest.REASON).alias("reason"))
    return quality.reject_summary(rejects)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.revenue_reconciliation(_table(spark, data_dir, "trips"),
                                          _table(spark, data_dir, "daily_revenue"))


def hotspot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hotspot_reconciliation(_table(spark, data_dir, "telemetry"),
                                          _table(spark, data_dir, "daily_hotspots"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored-data audits as one long table: (audit, item, metric, value)."""
    telemetry = _table(spark, data_dir, "telemetry")
    alerts = _table(spark, data_dir, "alerts")
    return quality.quality_report(telemetry, alerts)


# ------------------------------------------------------------------ dashboard

def _recent(spark: SparkSession, data_dir: str, now: str, lookback: dt.timedelta) -> DataFrame:
    return filters.filter_recent(_table(spark, data_dir, "alerts"), now, lookback)


def recent_alerts(spark: SparkSession, data_dir: str, now: str = DASHBOARD_NOW,
                  lookback: dt.timedelta | int = DASHBOARD_LOOKBACK) -> DataFrame:
    return _recent(spark, data_dir, now, lookback).select(*ALERT_COLUMNS)


def alert_map_points(spark: SparkSession, data_dir: str, now: str = DASHBOARD_NOW,
                     lookback: dt.timedelta | int = DASHBOARD_LOOKBACK,
                     viewport: dashboard.Viewport = dashboard.MAP_VIEWPORT) -> DataFrame:
    return dashboard.alert_map_points(_recent(spark, data_dir, now, lookback), viewport)


def alert_histogram(spark: SparkSession, data_dir: str, now: str = DASHBOARD_NOW,
                    lookback: dt.timedelta | int = DASHBOARD_LOOKBACK, interval_s: int = 30) -> DataFrame:
    return dashboard.alert_histogram(_recent(spark, data_dir, now, lookback), interval_s)


def alert_type_share(spark: SparkSession, data_dir: str, now: str = DASHBOARD_NOW,
                     lookback: dt.timedelta | int = DASHBOARD_LOOKBACK, k: int = 5) -> DataFrame:
    return dashboard.alert_type_share(_recent(spark, data_dir, now, lookback), k)


def alert_dashboard(spark: SparkSession, data_dir: str, now: str = DASHBOARD_NOW,
                    lookback: dt.timedelta | int = DASHBOARD_LOOKBACK, interval_s: int = 30, k: int = 5,
                    viewport: dashboard.Viewport = dashboard.MAP_VIEWPORT) -> DataFrame:
    """The three panels for one time range, as one table tagged by ``panel``."""
    return dashboard.dashboard_table(_table(spark, data_dir, "alerts"), now, lookback, interval_s, k, viewport)


def alert_incidents(spark: SparkSession, data_dir: str, gap: dt.timedelta | int = dt.timedelta(minutes=30)) -> DataFrame:
    return vehicles.alert_incidents(_table(spark, data_dir, "alerts"), gap)


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.alert_latency(_table(spark, data_dir, "alerts"), _table(spark, data_dir, "alert_arrivals"))


# ------------------------------------------------------------------ vehicles

def vehicle_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.vehicle_health_daily(_table(spark, data_dir, "telemetry"))


def fleet_status(spark: SparkSession, data_dir: str, now: str = DASHBOARD_NOW) -> DataFrame:
    return vehicles.fleet_status(_table(spark, data_dir, "telemetry"), now)


def trip_flow_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.trip_flow_by_cell(_table(spark, data_dir, "telemetry"))


def forecast_vehicle_faults(spark: SparkSession, data_dir: str, first_day: str = "2026-03-10",
                            coming_day: str = "2026-03-13") -> DataFrame:
    """Fault probabilities per vehicle and day; their quality on the known days is logged."""
    found = forecast.forecast_vehicle_faults(_table(spark, data_dir, "telemetry"), first_day, coming_day)
    log.info("fault forecast: %s", forecast.forecast_quality(found))
    return found


# ------------------------------------------------------------------ raw log lines

def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_log_lines(_table(spark, data_dir, "wire_lines"))


def extract_routing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.extract_routing_fields(_table(spark, data_dir, "wire_lines"))


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.route_alerts(extract_routing_fields(spark, data_dir))


def route_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both routes written partitioned by ``route``, then read back whole."""
    routed = ingest.route_two_way(extract_routing_fields(spark, data_dir))
    out = new_work_dir(spark, "routes")
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select(*routed.columns)


def wire_to_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.wire_to_row(_table(spark, data_dir, "wire_lines"))


def reject_bad_lines(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    """Rejected lines with their reason, written to a rejects table and read back."""
    store = seeded_store(spark, data_dir, "rejects", [])
    parsed = ingest_plan.save_parsed(spark, _table(spark, data_dir, "wire_lines"),
                                     new_work_dir(spark, "stage"), now)
    ingest_plan.store_rejects(store, parsed)
    return store.read("rejects").select("raw", "reason", "ingested_at")


def enforce_schema(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    return ingest.enforce_schema(_table(spark, data_dir, "wire_lines"), now)


def load_by_name(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    return ingest.load_by_name(_table(spark, data_dir, "wire_lines"), now)


def insert_new_readings(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    """The readings appended to stored telemetry by one load of the log."""
    store = seeded_store(spark, data_dir, "insert", ["telemetry"])
    stage = new_work_dir(spark, "stage")
    parsed = ingest_plan.save_parsed(spark, _table(spark, data_dir, "wire_lines"), stage, now)
    return ingest_plan.store_new_readings(spark, store, parsed, stage).select(*TELEMETRY_COLUMNS)


def ingest_log_files(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    """Stored telemetry after loading the landed log files."""
    store = seeded_store(spark, data_dir, "ingest", ["telemetry", "alerts"])
    ingest_plan.load_lines(spark, store, _table(spark, data_dir, "wire_lines"),
                           new_work_dir(spark, "stage"), now)
    return store.read("telemetry")


def _valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = ingest.checked_lines(_table(spark, data_dir, "wire_lines"))
    return ingest.readings_of(checked, LOAD_TIME)


def alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert documents of the valid lines the router keeps (label set)."""
    routed = alert_ops.anomalous(_valid_readings(spark, data_dir))
    return alert_ops.to_alert_documents(routed)


def telemetry_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.to_alert_documents(_valid_readings(spark, data_dir))


# ------------------------------------------------------------------ stored readings

def backfill_alerts_from_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the alert store from stored telemetry, then read it back."""
    store = seeded_store(spark, data_dir, "backfill", [])
    store.replace("alerts", alert_ops.backfill_alerts(_table(spark, data_dir, "telemetry")))
    return store.read("alerts")


def dedupe_alert_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.dedupe_alert_index(_table(spark, data_dir, "alerts"))


def row_to_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.row_to_wire(_table(spark, data_dir, "telemetry"))


def export_wire_jsonl(spark: SparkSession, data_dir: str,
                      max_records_per_file: int = 100_000) -> DataFrame:
    """Write stored readings as JSONL log files and read the files back."""
    out = new_work_dir(spark, "export")
    write_wire_jsonl(alert_ops.row_to_wire(_table(spark, data_dir, "telemetry")), out,
                     max_records_per_file)
    return spark.read.schema(WIRE_RECORD).json(out).select(*WIRE_COLUMNS)


def filter_report_day(spark: SparkSession, data_dir: str, report_date: str = "2026-03-12") -> DataFrame:
    return filters.filter_report_day(_table(spark, data_dir, "telemetry"), report_date) \
        .select(*TELEMETRY_COLUMNS)


def filter_riding(spark: SparkSession, data_dir: str, located: bool = False) -> DataFrame:
    return filters.filter_riding(_table(spark, data_dir, "telemetry"), located)


def shared_trip_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.shared_trip_ids(_table(spark, data_dir, "telemetry"))


# ------------------------------------------------------------------ rollups

def trip_summaries(spark: SparkSession, data_dir: str, report_date: str = "2026-03-02") -> DataFrame:
    return rollups.trip_summaries(_table(spark, data_dir, "telemetry"), report_date)


def whole_trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.whole_trip_summaries(_table(spark, data_dir, "telemetry"))


def trip_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.trip_day_parts(_table(spark, data_dir, "telemetry"))


def hotspot_cells(spark: SparkSession, data_dir: str, report_date: str = "2026-03-12") -> DataFrame:
    return rollups.hotspot_cells(_table(spark, data_dir, "telemetry"), report_date)


def hotspots_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hotspots_range(_table(spark, data_dir, "telemetry"))


def revenue_by_day(spark: SparkSession, data_dir: str, report_date: str = "2026-02-28") -> DataFrame:
    return rollups.revenue_by_day(_table(spark, data_dir, "trips"), report_date)


def revenue_whole_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.revenue_whole_trip(_table(spark, data_dir, "telemetry"))


def missed_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return missed.missed_fares(_table(spark, data_dir, "telemetry"), _table(spark, data_dir, "trips"))


def upsert_trips(spark: SparkSession, data_dir: str, report_date: str = "2026-03-02",
                 now: str = "2026-03-03T02:00:00+00:00") -> DataFrame:
    store = seeded_store(spark, data_dir, "trips", ["trips"])
    bills = rollups.trip_summaries(_table(spark, data_dir, "telemetry"), report_date)
    nightly.upsert_trips(store, bills.checkpoint(eager=True), now)
    return store.read("trips").select(*TRIP_COLUMNS)


def upsert_hotspots(spark: SparkSession, data_dir: str, report_date: str = "2026-03-12") -> DataFrame:
    store = seeded_store(spark, data_dir, "hotspots", ["daily_hotspots"])
    cells = rollups.hotspot_cells(_table(spark, data_dir, "telemetry"), report_date)
    nightly.upsert_hotspots(store, cells, report_date)
    return store.read("daily_hotspots").select(*HOTSPOT_COLUMNS)


def upsert_revenue(spark: SparkSession, data_dir: str, report_date: str = "2026-02-28",
                   now: str = "2026-03-01T02:00:00+00:00") -> DataFrame:
    store = seeded_store(spark, data_dir, "revenue", ["trips", "daily_revenue"])
    nightly.upsert_revenue(store, report_date, now)
    return store.read("daily_revenue").select(*REVENUE_COLUMNS)


def daily_summary(spark: SparkSession, data_dir: str, report_date: str = "2026-03-02",
                  now: str = "2026-03-03T02:00:00+00:00") -> DataFrame:
    store = seeded_store(spark, data_dir, "nightly", ["trips", "daily_hotspots", "daily_revenue"])
    nightly.daily_summary(store, _table(spark, data_dir, "telemetry"), report_date, now)
    return store.read("daily_revenue").select(*REVENUE_COLUMNS)


def daily_summary_replay(spark: SparkSession, data_dir: str, first_day: str = "2026-03-02",
                         last_day: str = "2026-03-12") -> DataFrame:
    store = seeded_store(spark, data_dir, "replay", ["trips", "daily_hotspots", "daily_revenue"])
    nightly.daily_summary_replay(store, _table(spark, data_dir, "telemetry"), first_day, last_day)
    return store.read("daily_revenue").select(*REVENUE_COLUMNS)


def load_and_refresh_rollups(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    """What loading the log and rebuilding the rollups it made stale changed per day."""
    store = seeded_store(spark, data_dir, "refresh", ["telemetry", "alerts", "trips", "daily_hotspots", "daily_revenue"])
    return refresh.load_and_refresh_rollups(store, _table(spark, data_dir, "wire_lines"), new_work_dir(spark, "stage"), now)


def archive_old_readings(spark: SparkSession, data_dir: str, now: str = DASHBOARD_NOW, keep_days: int = 7) -> DataFrame:
    """The manifest of the archive after stored readings past their retention moved there."""
    cold, live = seeded_store(spark, data_dir, "archive", []), seeded_store(spark, data_dir, "live", [])
    archive.archive_old_readings(_table(spark, data_dir, "telemetry"), cold, live, now, keep_days)
    return archive.archive_manifest(cold)


# ------------------------------------------------------------------ streams
# Each stream reads its table as a streaming source, runs until the input
# is drained (available-now trigger) and returns the table it keeps.

def stream_dual_write(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    """Stored telemetry after streaming the log in: telemetry, alerts and rejects written."""
    store = seeded_store(spark, data_dir, "stream-ingest", ["telemetry", "alerts"])
    checkpoint = new_work_dir(spark, "stream-ingest-checkpoint")
    query = stream_ingest.start_dual_write(table_stream(spark, data_dir, "wire_lines"), store,
                                           checkpoint, now=now, available_now=True)
    query.awaitTermination()
    return store.read("telemetry")


def stream_resume(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    """Stored telemetry after streaming the log in with a stop and a restart."""
    store = seeded_store(spark, data_dir, "resume", ["telemetry", "alerts"])
    ingest_with_restart(_table(spark, data_dir, "wire_lines"), store, now)
    return store.read("telemetry")


def work_off_backlog(spark: SparkSession, data_dir: str, now: str = LOAD_TIME) -> DataFrame:
    """The log of batches in which the log lines of an outage were loaded."""
    store = seeded_store(spark, data_dir, "backlog", ["telemetry", "alerts"])
    return work_off(_table(spark, data_dir, "wire_lines"), store, new_work_dir(spark, "backlog-batches"), now)


def stream_alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert documents the routing stream added to the alert store."""
    store = seeded_store(spark, data_dir, "stream-alerts", ["alerts"])
    checkpoint = new_work_dir(spark, "stream-alerts-checkpoint")
    query = stream_ingest.start_alert_routing(table_stream(spark, data_dir, "wire_lines"), store,
                                              checkpoint, available_now=True)
    query.awaitTermination()
    before = _table(spark, data_dir, "alerts").select("event_id").filter(F.col("event_id").isNotNull())
    added = store.read("alerts").filter(F.col("event_id").isNotNull())
    return added.join(before, "event_id", "left_anti").select(*ALERT_COLUMNS)


def stream_alert_counts(spark: SparkSession, data_dir: str, lateness: str = "3 days") -> DataFrame:
    store = seeded_store(spark, data_dir, "alert-counts", [])
    checkpoint = new_work_dir(spark, "alert-counts-checkpoint")
    query = counters.start_alert_counts(table_stream(spark, data_dir, "alerts"), store, checkpoint,
                                        lateness=lateness, available_now=True)
    query.awaitTermination()
    return store.read("alert_counts")


def stream_hotspots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "live-hotspots", [])
    checkpoint = new_work_dir(spark, "live-hotspots-checkpoint")
    query = counters.start_hotspots_approx(table_stream(spark, data_dir, "telemetry"), store,
                                           checkpoint, available_now=True)
    query.awaitTermination()
    return counters.current_hotspots(store)


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "late-readings", [])
    checkpoint = new_work_dir(spark, "late-readings-checkpoint")
    query = counters.start_late_readings(table_stream(spark, data_dir, "telemetry"), store,
                                         checkpoint, available_now=True)
    query.awaitTermination()
    return store.read("late_readings").drop("last_run", "last_batch")
