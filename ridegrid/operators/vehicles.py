"""Reports per vehicle, incident and place, for service and for moving scooters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.scalar import grid_snap, instant, is_set, utc_date

ANOMALY_LABELS = ["topple", "critical_battery", "gps_loss", "motor_fault"]


def has_position() -> Column:
    """Both coordinates, not the (0, 0) of a receiver without a fix, and not marked invalid."""
    return (F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
            & F.coalesce("gps_valid", F.lit(True)))


def vehicle_health_daily(telemetry: DataFrame) -> DataFrame:
    """Readings, anomalies by label, lowest battery and odometer gain per vehicle and UTC day."""
    label = F.col("anomaly_type")
    counts = [F.count_if(label == name).alias(f"{name}_count") for name in ANOMALY_LABELS]
    return (telemetry.groupBy("scooter_id", utc_date("ts").alias("report_date"))
            .agg(F.count("*").alias("reading_count"), *counts,
                 F.count_if(is_set(label) & ~label.isin(ANOMALY_LABELS)).alias("other_anomaly_count"),
                 F.min("battery_pct").alias("lowest_battery_pct"),
                 (F.max("odometer_km") - F.min("odometer_km")).cast("decimal(11,3)").alias("odometer_gain_km")))


def fleet_status(telemetry: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Each vehicle's latest state at ``now``; position and battery from the latest readings that have one."""
    order = F.struct("ts", "event_id")

    def latest(*columns: str, where: Column | None = None) -> Column:
        row = F.struct(*columns)
        return F.max_by(row, order if where is None else F.when(where, order))

    return (telemetry.filter(F.col("ts") <= instant(now)).groupBy("scooter_id")
            .agg(latest("ts", "trip_id", "anomaly_type").alias("seen"),
                 latest("lat", "lon", "ts", where=has_position()).alias("located"),
                 latest("battery_pct", where=F.col("battery_pct").isNotNull()).alias("charged"))
            .select("scooter_id", F.col("seen.ts").alias("last_seen_at"), "seen.trip_id", "seen.anomaly_type",
                    "located.lat", "located.lon", F.col("located.ts").alias("located_at"), "charged.battery_pct"))


def trip_flow_by_cell(telemetry: DataFrame) -> DataFrame:
    """Trips that start and end in each grid cell on each UTC day."""
    order, place = F.struct("ts", "event_id"), F.struct("ts", "lat", "lon")
    trips = (telemetry.filter(F.col("trip_id").isNotNull() & has_position()).groupBy("trip_id", "scooter_id")
             .agg(F.min_by(place, order).alias("first"), F.max_by(place, order).alias("last")))
    ends = trips.select(F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("starts")),
                                          F.struct(F.col("last").alias("at"), F.lit(0).alias("starts")))).alias("end"))
    started, total = F.sum("end.starts").cast("bigint"), F.count("*")
    return (ends.groupBy(utc_date(F.col("end.at.ts")).alias("report_date"), grid_snap(F.col("end.at.lat")).alias("grid_lat"),
                         grid_snap(F.col("end.at.lon")).alias("grid_lon"))
            .agg(started.alias("trips_started"), (total - started).alias("trips_ended"),
                 (total - 2 * started).alias("net_change")))


def alert_incidents(alerts: DataFrame, gap: dt.timedelta | int = dt.timedelta(minutes=30)) -> DataFrame:
    """A vehicle's alerts of one type as incidents that end with a pause longer than ``gap`` (or seconds)."""
    gap = gap if isinstance(gap, dt.timedelta) else dt.timedelta(seconds=gap)
    micros = gap // dt.timedelta(microseconds=1)
    key = ["scooter_id", "anomaly_type"]
    known = (alerts.filter(F.col("scooter_id").isNotNull() & F.col("timestamp").isNotNull())
             .select(*key, "timestamp", "event_id").distinct())
    # Alerts of one moment share the running count, so they share an incident.
    in_order = Window.partitionBy(*key).orderBy("timestamp")
    pause = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(in_order))
    return (known.withColumn("begins", F.coalesce(pause > micros, F.lit(True)).cast("int"))
            .withColumn("incident", F.sum("begins").over(in_order)).groupBy(*key, "incident")
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                 F.count_distinct("event_id").alias("alert_count")).drop("incident"))


def alert_latency(alerts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per UTC day of the reading, how long its alert took to reach the alert store."""
    read = (alerts.filter(F.col("event_id").isNotNull()).groupBy("event_id")
            .agg(F.min("timestamp").alias("read_at")).filter(F.col("read_at").isNotNull()))
    came = arrivals.groupBy("event_id").agg(F.min("arrived_at").alias("arrived_at"))
    delay = F.unix_micros("arrived_at") - F.unix_micros("read_at")
    delays = (read.join(came, "event_id", "left")
              .groupBy(utc_date("read_at").alias("report_date"), delay.alias("delay")).agg(F.count("*").alias("events")))
    # Ranks over distinct delays, whose counts are already summed.
    by_delay = Window.partitionBy("report_date").orderBy("delay")
    ranked = (delays.withColumn("timed", F.when(F.col("delay").isNotNull(), F.col("events")).otherwise(0))
              .withColumn("reached", F.sum("timed").over(by_delay))
              .withColumn("all_timed", F.sum("timed").over(Window.partitionBy("report_date"))))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("all_timed") * percent, F.col("delay"))) / 1e6

    return ranked.groupBy("report_date").agg(
        F.sum("events").alias("alert_count"), F.sum("timed").alias("timed_count"), quantile(50).alias("median_delay_s"),
        quantile(95).alias("p95_delay_s"), (F.max("delay") / 1e6).alias("max_delay_s"))


# Reference SQL (DuckDB) of the reports; fleet status as of 2026-03-13 00:00 UTC.
_DAY = "CAST(timezone('UTC', {ts}) AS DATE)"
_POSITION = "lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) AND coalesce(gps_valid, true)"
_CELL = "CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(18,9)) * 200, 0) * 0.005 AS DECIMAL(8,5))"

VEHICLE_HEALTH_DAILY_SQL = f"""
SELECT scooter_id, {_DAY.format(ts='ts::TIMESTAMPTZ')} AS report_date, count(*) AS reading_count,
       count(*) FILTER (anomaly_type = 'topple') AS topple_count,
       count(*) FILTER (anomaly_type = 'critical_battery') AS critical_battery_count,
       count(*) FILTER (anomaly_type = 'gps_loss') AS gps_loss_count,
       count(*) FILTER (anomaly_type = 'motor_fault') AS motor_fault_count,
       count(*) FILTER (regexp_matches(anomaly_type, '\\S') AND anomaly_type NOT IN
                        ('topple', 'critical_battery', 'gps_loss', 'motor_fault')) AS other_anomaly_count,
       min(battery_pct) AS lowest_battery_pct,
       CAST(max(odometer_km) - min(odometer_km) AS DECIMAL(11,3)) AS odometer_gain_km
FROM telemetry GROUP BY ALL
"""

FLEET_STATUS_SQL = f"""
WITH seen AS (SELECT *, row_number() OVER (PARTITION BY scooter_id ORDER BY ts DESC, event_id DESC) AS n,
                     {_POSITION} AS located
              FROM telemetry WHERE ts::TIMESTAMPTZ <= TIMESTAMPTZ '2026-03-13 00:00:00+00'),
     place AS (SELECT * FROM seen WHERE located QUALIFY row_number() OVER (PARTITION BY scooter_id ORDER BY n) = 1),
     charge AS (SELECT * FROM seen WHERE battery_pct IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY scooter_id ORDER BY n) = 1)
SELECT s.scooter_id, s.ts AS last_seen_at, s.trip_id, s.anomaly_type, p.lat, p.lon, p.ts AS located_at, c.battery_pct
FROM seen s LEFT JOIN place p USING (scooter_id) LEFT JOIN charge c USING (scooter_id) WHERE s.n = 1
"""

TRIP_FLOW_BY_CELL_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY trip_id, scooter_id ORDER BY ts, event_id) AS a,
                  row_number() OVER (PARTITION BY trip_id, scooter_id ORDER BY ts DESC, event_id DESC) AS z
           FROM telemetry WHERE trip_id IS NOT NULL AND {_POSITION}),
     e AS (SELECT ts, lat, lon, 1 AS s FROM r WHERE a = 1 UNION ALL SELECT ts, lat, lon, 0 FROM r WHERE z = 1)
SELECT {_DAY.format(ts='ts::TIMESTAMPTZ')} AS report_date, {_CELL.format(c='lat')} AS grid_lat,
       {_CELL.format(c='lon')} AS grid_lon, sum(s)::BIGINT AS trips_started, sum(1 - s)::BIGINT AS trips_ended,
       sum(1 - 2 * s)::BIGINT AS net_change
FROM e GROUP BY ALL
"""

ALERT_INCIDENTS_SQL = """
WITH a AS (SELECT *, timestamp - lag(timestamp) OVER w > INTERVAL 30 MINUTE AS later
           FROM alerts WHERE scooter_id IS NOT NULL AND timestamp IS NOT NULL
           WINDOW w AS (PARTITION BY scooter_id, anomaly_type ORDER BY timestamp)),
     b AS (SELECT *, sum(CASE WHEN later THEN 1 ELSE 0 END)
                     OVER (PARTITION BY scooter_id, anomaly_type ORDER BY timestamp) AS incident FROM a)
SELECT scooter_id, anomaly_type, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(DISTINCT event_id) AS alert_count
FROM b GROUP BY scooter_id, anomaly_type, incident
"""

ALERT_LATENCY_SQL = f"""
WITH r AS (SELECT event_id, min(timestamp) AS read_at FROM alerts WHERE event_id IS NOT NULL GROUP BY 1
           HAVING min(timestamp) IS NOT NULL),
     c AS (SELECT event_id, min(arrived_at) AS arrived_at FROM alert_arrivals GROUP BY 1),
     d AS (SELECT {_DAY.format(ts='read_at::TIMESTAMPTZ')} AS report_date, (epoch_us(arrived_at) - epoch_us(read_at)) / 1e6 AS delay
           FROM r LEFT JOIN c USING (event_id))
SELECT report_date, count(*) AS alert_count, count(delay) AS timed_count,
       quantile_disc(delay, 0.5) AS median_delay_s, quantile_disc(delay, 0.95) AS p95_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY 1
"""
