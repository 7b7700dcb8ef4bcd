"""Trips that the nightly job billed too low, with the fare still owed.

A night bills only what had arrived of its day, and a later night's bill replaces
the earlier one. So readings that came late, and all days but the last of a trip
that crossed midnight, are missing from the bill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.scalar import BASE_FARE_TL, FARE_PER_KM_TL, utc_date
from ridegrid.operators.filters import filter_riding
from ridegrid.operators.quality import arrived_late


def _fare(low: str, high: str) -> Column:
    km = F.coalesce(F.col(high) - F.col(low), F.lit(0))
    return F.round(km * F.lit(FARE_PER_KM_TL) + F.lit(BASE_FARE_TL), 2).cast("decimal(12,2)")


def missed_fares(telemetry: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips whose whole fare (``due_tl``) is above that of their last nightly bill (``billed_tl``).

    Trips with an id in ``trips`` began before ``telemetry`` and are left out.
    """
    odometer, on_time = F.col("odometer_km"), ~arrived_late()
    days = filter_riding(telemetry).groupBy("trip_id", "scooter_id", utc_date("ts").alias("day")).agg(
        F.min("ts").alias("started_at"), F.min(odometer).alias("low"), F.max(odometer).alias("high"),
        F.struct(F.min(F.when(on_time, odometer)).alias("low"), F.max(F.when(on_time, odometer)).alias("high")).alias("bill"),
        F.max(F.when(on_time, F.col("ts"))).alias("billed_until"))
    whole = (days.join(trips.select("trip_id"), "trip_id", "left_anti").groupBy("trip_id", "scooter_id")
             .agg(F.min("started_at").alias("started_at"), F.min("low").alias("low"), F.max("high").alias("high"),
                  # A day without readings on time has no bill; its null is passed over.
                  F.max_by("bill", "billed_until").alias("bill"), F.max("billed_until").alias("billed_until")))
    billed = F.when(F.col("billed_until").isNull(), 0).otherwise(_fare("bill.low", "bill.high")).cast("decimal(12,2)")
    return (whole.select("trip_id", "scooter_id", "started_at", billed.alias("billed_tl"), _fare("low", "high").alias("due_tl"))
            .withColumn("owed_tl", (F.col("due_tl") - F.col("billed_tl")).cast("decimal(12,2)")).filter("owed_tl > 0"))


def _sql_fare(km: str) -> str:
    return f"CAST(CAST(500 + (35 * CAST(coalesce({km}, 0) * 1000 AS BIGINT) + 50) // 100 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2))"


# Reference SQL (DuckDB, tables as views under their names).
MISSED_FARES_SQL = f"""
WITH riding AS (SELECT *, epoch_us(ts) // 86400000000 AS day_no FROM telemetry
                WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = telemetry.trip_id)),
     bills AS (SELECT trip_id, scooter_id, day_no, max(odometer_km) - min(odometer_km) AS km FROM riding
               WHERE epoch_us(ingested_at) < (day_no + 1) * 86400000000 + 7200000000 GROUP BY ALL),
     last_bills AS (SELECT b.* FROM bills b WHERE day_no = (
         SELECT max(day_no) FROM bills o WHERE o.trip_id = b.trip_id AND o.scooter_id = b.scooter_id)),
     due AS (SELECT trip_id, scooter_id, min(ts) AS started_at, {_sql_fare('max(odometer_km) - min(odometer_km)')} AS due_tl
             FROM riding GROUP BY ALL),
     both_fares AS (SELECT d.trip_id, d.scooter_id, d.started_at,
                CASE WHEN b.trip_id IS NULL THEN 0.00::DECIMAL(12,2) ELSE {_sql_fare('b.km')} END AS billed_tl, d.due_tl
              FROM due d LEFT JOIN last_bills b ON b.trip_id = d.trip_id AND b.scooter_id = d.scooter_id)
SELECT *, CAST(due_tl - billed_tl AS DECIMAL(12,2)) AS owed_tl FROM both_fares WHERE due_tl > billed_tl
"""
