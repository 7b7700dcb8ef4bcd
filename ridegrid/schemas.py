"""Declared schemas of every table; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

TELEMETRY = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("scooter_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed_kmh", T.DecimalType(6, 2)),
    T.StructField("battery_pct", T.DecimalType(5, 2)),
    T.StructField("odometer_km", T.DecimalType(10, 3)),
    T.StructField("trip_id", T.StringType()),
    T.StructField("gps_valid", T.BooleanType()),
    T.StructField("fault_code", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
TELEMETRY_COLUMNS = [f.name for f in TELEMETRY.fields]
READING_COLUMNS = TELEMETRY_COLUMNS[:-1]  # the 12 columns a wire record maps to

ALERTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("scooter_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("location", POINT),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed_kmh", T.FloatType()),
    T.StructField("battery_pct", T.FloatType()),
    T.StructField("odometer_km", T.FloatType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("gps_valid", T.BooleanType()),
    T.StructField("fault_code", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
])
ALERT_COLUMNS = [f.name for f in ALERTS.fields]

WIRE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The producer's JSON record, as written back out by the exporter.
WIRE_RECORD = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("scooter_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("location", POINT),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("battery_pct", T.DoubleType()),
    T.StructField("odometer_km", T.DoubleType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("gps_valid", T.BooleanType()),
    T.StructField("fault_code", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
])
WIRE_COLUMNS = [f.name for f in WIRE_RECORD.fields]

TRIP_BILL = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("scooter_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("distance_km", T.DecimalType(10, 3)),
    T.StructField("duration_min", T.DecimalType(8, 2)),
    T.StructField("revenue_tl", T.DecimalType(8, 2)),
])
TRIPS = T.StructType(TRIP_BILL.fields + [T.StructField("created_at", T.TimestampType())])
TRIP_COLUMNS = [f.name for f in TRIPS.fields]

HOTSPOTS = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("grid_lat", T.DecimalType(8, 5)),
    T.StructField("grid_lon", T.DecimalType(8, 5)),
    T.StructField("ride_count", T.IntegerType()),
    T.StructField("total_km", T.DecimalType(12, 3)),
])
HOTSPOT_COLUMNS = [f.name for f in HOTSPOTS.fields]
HOTSPOT_KEY = ["report_date", "grid_lat", "grid_lon"]

REVENUE_TOTALS = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("total_trips", T.IntegerType()),
    T.StructField("total_km", T.DecimalType(12, 3)),
    T.StructField("total_revenue_tl", T.DecimalType(12, 2)),
    T.StructField("avg_trip_km", T.DecimalType(8, 3)),
])
DAILY_REVENUE = T.StructType(REVENUE_TOTALS.fields + [T.StructField("created_at", T.TimestampType())])
REVENUE_COLUMNS = [f.name for f in DAILY_REVENUE.fields]

REJECTS = T.StructType([
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
# The stored rejects also keep where each line came from, which makes a
# re-load idempotent and lets the summary count rejects per file.
STORED_REJECTS = T.StructType(REJECTS.fields + [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

# What each landed log file brought, which also tells which files are loaded.
LOADED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("rejected_count", T.LongType()),
    T.StructField("new_count", T.LongType()),
    T.StructField("known_count", T.LongType()),
    T.StructField("alert_count", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ALERT_COUNTS = T.StructType([
    T.StructField("bucket_start", T.TimestampType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("alert_count", T.LongType()),
])

# Live hotspot cells: a HyperLogLog sketch of the trip ids seen in the cell
# that day, the exact speed sum in hundredths, and the stream run and batch
# last merged into the row (which makes a replayed batch a no-op).
HOTSPOT_SKETCHES = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("grid_lat", T.DecimalType(8, 5)),
    T.StructField("grid_lon", T.DecimalType(8, 5)),
    T.StructField("trips_sketch", T.BinaryType()),
    T.StructField("speed_cents", T.LongType()),
    T.StructField("last_run", T.StringType()),
    T.StructField("last_batch", T.LongType()),
])

# Readings stored too late for their day's nightly run, per day, with the
# stream run and batch last added to the row.
LATE_READINGS = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("late_count", T.LongType()),
    T.StructField("riding_late_count", T.LongType()),
    T.StructField("last_arrival", T.TimestampType()),
    T.StructField("last_run", T.StringType()),
    T.StructField("last_batch", T.LongType()),
])

ALERT_ARRIVALS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "alert_arrivals": ALERT_ARRIVALS,
    "telemetry": TELEMETRY,
    "alerts": ALERTS,
    "wire_lines": WIRE_LINES,
    "trips": TRIPS,
    "daily_hotspots": HOTSPOTS,
    "daily_revenue": DAILY_REVENUE,
    "rejects": STORED_REJECTS,
    "loaded_files": LOADED_FILES,
    "alert_counts": ALERT_COUNTS,
    "hotspot_sketches": HOTSPOT_SKETCHES,
    "late_readings": LATE_READINGS,
}

# Column length limits of the stored readings (characters).
MAX_SCOOTER_ID = 16
MAX_CODE = 32
