"""Nightly rollups: billed trips, grid hotspots and daily revenue.

All aggregates are algebraic (min, max, sum, count) or one exact distinct
count, so Spark combines them map-side before the shuffle; a vehicle or cell
holding a large share of the readings does not concentrate raw rows in one
task. Money and distance stay decimal; ratios are rounded once, exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.scalar import (as_date, duration_min, fare_tl, from_unscaled, grid_snap,
                                       round_ratio, speed_km, unscaled, utc_date)
from ridegrid.operators.filters import filter_report_day, filter_riding
from ridegrid.schemas import HOTSPOT_COLUMNS

BILL_COLUMNS = ["trip_id", "scooter_id", "started_at", "ended_at",
                "distance_km", "duration_min", "revenue_tl"]


def bill_trips(riding: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (trip_id, scooter_id, *extra_keys): first and last reading, odometer
    range, elapsed minutes and fare. One-reading trips bill 0 km, 0 min."""
    keys = ["trip_id", "scooter_id", *extra_keys]
    agg = riding.groupBy(*keys).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.min("odometer_km").alias("_odo_min"), F.max("odometer_km").alias("_odo_max"))
    # Null, like a missing odometer, if two readings are further apart than a distance can be.
    distance = (F.col("_odo_max") - F.col("_odo_min")).try_cast("decimal(10,3)")
    return agg.select(
        "trip_id", "scooter_id", "started_at", "ended_at",
        distance.alias("distance_km"),
        duration_min("started_at", "ended_at").alias("duration_min"),
        fare_tl(distance).alias("revenue_tl"),
        *extra_keys)


def trip_summaries(telemetry: DataFrame, report_date: dt.date | str) -> DataFrame:
    """One report day's trips, billed over that day's readings only."""
    return bill_trips(filter_riding(filter_report_day(telemetry, report_date)))


def trip_day_parts(telemetry: DataFrame) -> DataFrame:
    """Every trip billed separately for each UTC day it has readings (one pass)."""
    riding = filter_riding(telemetry).withColumn("report_date", utc_date("ts"))
    return bill_trips(riding, ("report_date",))


def whole_trip_summaries(telemetry: DataFrame) -> DataFrame:
    """Every trip billed once over all its readings, whatever days it spans."""
    return bill_trips(filter_riding(telemetry))


def shared_trip_ids(telemetry: DataFrame) -> DataFrame:
    """(report_date, trip_id) seen on two or more vehicles that UTC day."""
    return (filter_riding(telemetry)
            .select(utc_date("ts").alias("report_date"), "trip_id", "scooter_id")
            .groupBy("report_date", "trip_id")
            .agg(F.count_distinct("scooter_id").alias("vehicle_count"))
            .filter(F.col("vehicle_count") > 1))


def _cells(located: DataFrame, day_col) -> DataFrame:
    cells = located.select(
        day_col.alias("report_date"),
        grid_snap("lat").alias("grid_lat"), grid_snap("lon").alias("grid_lon"),
        "trip_id", unscaled("speed_kmh", 2).alias("_speed_cents"))
    return (cells.filter(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull())
            .groupBy("report_date", "grid_lat", "grid_lon")
            .agg(F.count_distinct("trip_id").cast("int").alias("ride_count"),
                 F.sum("_speed_cents").alias("_cents"))
            .select("report_date", "grid_lat", "grid_lon", "ride_count",
                    speed_km(F.col("_cents")).alias("total_km")))


def hotspot_cells(telemetry: DataFrame, report_date: dt.date | str) -> DataFrame:
    """One day's distinct trips and speed-based km per 0.005-degree cell.

    A trip counts once in each cell it touches. The exact distinct count
    is planned as two aggregations, the first keyed on (cell, trip), which
    spreads a busy cell over many tasks.
    """
    day = filter_report_day(telemetry, report_date)
    located = filter_riding(day, located=True)
    return _cells(located, F.lit(as_date(report_date)).cast("date")).select(*HOTSPOT_COLUMNS)


def hotspots_range(telemetry: DataFrame) -> DataFrame:
    """Daily hotspot cells for every UTC day of the input, in one job."""
    located = filter_riding(telemetry, located=True)
    return _cells(located, utc_date("ts")).select(*HOTSPOT_COLUMNS)


def revenue_totals(trips: DataFrame, day_col: str = "report_date") -> DataFrame:
    """Per day: trip count, total km, total fare and mean km of trips with km."""
    agg = trips.groupBy(day_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("distance_km").alias("_n_km"),
        F.sum(unscaled("distance_km", 3)).alias("_metres"),
        F.sum("revenue_tl").alias("_revenue"))
    return agg.select(
        F.col(day_col).alias("report_date"),
        F.col("_n").cast("int").alias("total_trips"),
        from_unscaled(F.col("_metres"), 12, 3).alias("total_km"),
        F.col("_revenue").cast("decimal(12,2)").alias("total_revenue_tl"),
        F.when(F.col("_n_km") > 0,
               round_ratio(F.col("_metres"), F.col("_n_km"), 8, 3, num_scale=3))
        .alias("avg_trip_km"))


def revenue_by_day(trips: DataFrame, report_date: dt.date | str) -> DataFrame:
    """Totals of the stored trips that started on ``report_date`` (no trips, no row)."""
    started = filter_report_day(trips, report_date, column="started_at")
    return revenue_totals(started.withColumn("report_date", utc_date("started_at")))


def revenue_whole_trip(telemetry: DataFrame) -> DataFrame:
    """Daily revenue from whole-trip bills, each trip on its UTC start date."""
    bills = whole_trip_summaries(telemetry).withColumn("report_date", utc_date("started_at"))
    return revenue_totals(bills)


# Reference SQL (DuckDB, tables as views under their names). Rounding is
# done in integers (half away from zero for the non-negative values here),
# because DuckDB's decimal division returns a double.
def sql_day(column: str, day: str, next_day: str) -> str:
    return (f"{column} >= TIMESTAMPTZ '{day} 00:00:00+00' "
            f"AND {column} < TIMESTAMPTZ '{next_day} 00:00:00+00'")


_SQL_BILL = """
    trip_id, scooter_id, min(ts) AS started_at, max(ts) AS ended_at,
    CAST(max(odometer_km) - min(odometer_km) AS DECIMAL(10,3)) AS distance_km,
    CAST(CAST((2 * (epoch_us(max(ts)) - epoch_us(min(ts))) + 600000) // 1200000 AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(8,2)) AS duration_min,
    CAST(CAST(500 + coalesce((35 * greatest(0, CAST((max(odometer_km) - min(odometer_km)) * 1000 AS BIGINT))
         + 50) // 100, 0) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(8,2)) AS revenue_tl"""

_SQL_DAY_NO = "epoch_us(ts) // 86400000000"

TRIP_SUMMARIES_SQL = f"""
SELECT {_SQL_BILL} FROM telemetry
WHERE trip_id IS NOT NULL AND {sql_day('ts', '2026-03-02', '2026-03-03')}
GROUP BY trip_id, scooter_id
"""

WHOLE_TRIP_SUMMARIES_SQL = f"""
SELECT {_SQL_BILL} FROM telemetry WHERE trip_id IS NOT NULL GROUP BY trip_id, scooter_id
"""

TRIP_DAY_PARTS_SQL = f"""
SELECT {_SQL_BILL}, DATE '1970-01-01' + CAST({_SQL_DAY_NO} AS INTEGER) AS report_date
FROM telemetry WHERE trip_id IS NOT NULL GROUP BY trip_id, scooter_id, {_SQL_DAY_NO}
"""

_SQL_GRID = "CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(18,9)) * 200, 0) * 0.005 AS DECIMAL(8,5))"
_SQL_CELLS = f"""
SELECT {{day}} AS report_date, {_SQL_GRID.format(c='lat')} AS grid_lat, {_SQL_GRID.format(c='lon')} AS grid_lon,
       count(DISTINCT trip_id)::INTEGER AS ride_count,
       CAST(CAST((sum(CAST(speed_kmh * 100 AS BIGINT)) + 180) // 360 AS DECIMAL(18,0)) * 0.001
            AS DECIMAL(12,3)) AS total_km
FROM telemetry
WHERE trip_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL {{where}}
GROUP BY 1, 2, 3
"""

HOTSPOT_CELLS_SQL = _SQL_CELLS.format(
    day="DATE '2026-03-12'", where="AND " + sql_day("ts", "2026-03-12", "2026-03-13"))

HOTSPOTS_RANGE_SQL = _SQL_CELLS.format(
    day=f"DATE '1970-01-01' + CAST({_SQL_DAY_NO} AS INTEGER)", where="")

SQL_TOTALS = """
    count(*)::INTEGER AS total_trips, CAST(sum(distance_km) AS DECIMAL(12,3)) AS total_km,
    CAST(sum(revenue_tl) AS DECIMAL(12,2)) AS total_revenue_tl,
    CASE WHEN count(distance_km) > 0 THEN CAST(CAST((2 * sum(CAST(distance_km * 1000 AS BIGINT))
         + count(distance_km)) // (2 * count(distance_km)) AS DECIMAL(18,0)) * 0.001 AS DECIMAL(8,3)) END
         AS avg_trip_km"""

REVENUE_BY_DAY_SQL = f"""
SELECT DATE '2026-02-28' AS report_date, {SQL_TOTALS}
FROM trips WHERE {sql_day('started_at', '2026-02-28', '2026-03-01')}
HAVING count(*) > 0
"""

REVENUE_WHOLE_TRIP_SQL = f"""
SELECT DATE '1970-01-01' + CAST(epoch_us(started_at) // 86400000000 AS INTEGER) AS report_date, {SQL_TOTALS}
FROM ({WHOLE_TRIP_SUMMARIES_SQL}) b GROUP BY 1
"""

SHARED_TRIP_ID_CHECK_SQL = f"""
SELECT DATE '1970-01-01' + CAST({_SQL_DAY_NO} AS INTEGER) AS report_date, trip_id,
       count(DISTINCT scooter_id)::BIGINT AS vehicle_count
FROM telemetry WHERE trip_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT scooter_id) > 1
"""

FILTER_REPORT_DAY_SQL = f"SELECT * FROM telemetry WHERE {sql_day('ts', '2026-03-12', '2026-03-13')}"

FILTER_RIDING_SQL = "SELECT * FROM telemetry WHERE trip_id IS NOT NULL"
