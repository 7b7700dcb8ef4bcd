"""The alert dashboard's three panels: time chart, type shares and map."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.scalar import round_ratio
from ridegrid.operators.filters import filter_recent

# Saved map viewport of the dashboard (degrees): south, north, west, east.
MAP_VIEWPORT = (40.9799, 41.11247, 28.82813, 29.0918)
Viewport = tuple[float, float, float, float]


def alert_histogram(recent: DataFrame, interval_s: int = 30) -> DataFrame:
    """Documents per epoch-aligned bucket; empty buckets have no row."""
    width = interval_s * 1_000_000
    micros = F.unix_micros("timestamp")
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
    return (recent.filter(F.col("timestamp").isNotNull())
            .groupBy(start.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("alert_count")))


def alert_type_share(recent: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` anomaly types by documents (ties by ascending type) and each
    one's share of the shown total, to 2 places; there is no 'other' bucket."""
    counts = recent.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("alert_count"))
    top = counts.orderBy(F.desc("alert_count"), F.asc("anomaly_type")).limit(k)
    # ``top`` holds at most k rows, so the window over all of them is tiny.
    shown = F.sum("alert_count").over(Window.partitionBy())
    return top.select("anomaly_type", "alert_count",
                      round_ratio(F.col("alert_count") * 100, shown, 5, 2).alias("pct"))


def alert_map_points(recent: DataFrame, viewport: Viewport = MAP_VIEWPORT) -> DataFrame:
    """Documents inside the map viewport as labelled points (null location drops)."""
    south, north, west, east = viewport
    lat, lon = F.col("location.lat"), F.col("location.lon")
    return (recent.filter(F.col("location").isNotNull()
                          & lat.between(south, north) & lon.between(west, east))
            .select("event_id", "scooter_id", "timestamp", "anomaly_type",
                    lat.alias("lat"), lon.alias("lon")))


def dashboard_panels(alerts: DataFrame, now: dt.datetime | str, lookback: dt.timedelta | int,
                     interval_s: int = 30, k: int = 5, viewport: Viewport = MAP_VIEWPORT) -> dict[str, DataFrame]:
    recent = filter_recent(alerts, now, lookback)
    return {"alert_histogram": alert_histogram(recent, interval_s),
            "alert_type_share": alert_type_share(recent, k),
            "alert_map_points": alert_map_points(recent, viewport)}


def dashboard_table(alerts: DataFrame, now: dt.datetime | str, lookback: dt.timedelta | int,
                    interval_s: int = 30, k: int = 5, viewport: Viewport = MAP_VIEWPORT) -> DataFrame:
    """All three panels of one refresh as one table, tagged by ``panel``."""
    panels = dashboard_panels(alerts, now, lookback, interval_s, k, viewport)
    out = None
    for name, df in panels.items():
        tagged = df.withColumn("panel", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out.select("panel", "bucket_start", "anomaly_type", "alert_count", "pct",
                      "event_id", "scooter_id", "timestamp", "lat", "lon")


# Reference SQL (DuckDB) for the panels over the dashboard's saved range:
# now = 2026-03-13 00:00 UTC, one day back, both ends included.
RECENT_ALERTS_SQL = """
SELECT * FROM alerts
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-12 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-03-13 00:00:00+00'
"""

ALERT_MAP_POINTS_SQL = f"""
SELECT event_id, scooter_id, "timestamp", anomaly_type, location.lat AS lat, location.lon AS lon
FROM ({RECENT_ALERTS_SQL}) r
WHERE location IS NOT NULL AND location.lat BETWEEN 40.9799 AND 41.11247
  AND location.lon BETWEEN 28.82813 AND 29.0918
"""

ALERT_HISTOGRAM_SQL = f"""
SELECT to_timestamp((epoch_us("timestamp") // 30000000) * 30) AS bucket_start,
       count(*)::BIGINT AS alert_count
FROM ({RECENT_ALERTS_SQL}) r WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

ALERT_TYPE_SHARE_SQL = f"""
WITH c AS (SELECT anomaly_type, count(*) AS n FROM ({RECENT_ALERTS_SQL}) r GROUP BY 1),
     top AS (SELECT * FROM c ORDER BY n DESC, anomaly_type ASC NULLS FIRST LIMIT 5)
SELECT anomaly_type, n::BIGINT AS alert_count,
       CAST(CAST((2 * 10000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(5,2)) AS pct
FROM top
"""
