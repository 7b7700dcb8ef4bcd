"""Moving readings past their retention from live telemetry to cold storage.

The archive is a store of its own, partitioned by day. Live telemetry is
written anew without the moved readings, and only after the archive was read
back and holds each of them, so a failure at any point loses nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.scalar import instant, is_set, utc_date
from ridegrid.plans.ingest import keys_not_stored
from ridegrid.sources.tables import FleetStore


def archive_old_readings(telemetry: DataFrame, archive: FleetStore, live: FleetStore,
                         now: dt.datetime | str, keep_days: int = 7) -> None:
    """Archive the readings taken more than ``keep_days`` before ``now`` and write the others to ``live``.

    ``live`` must not be the store that ``telemetry`` is read from; readers
    change over to it afterwards. Readings that the archive holds are not added
    again, so the job can be repeated, and old readings that came later join
    their day.
    """
    too_old = F.coalesce(F.col("ts") < instant(now) - F.make_dt_interval(F.lit(keep_days)), F.lit(False))
    moving = telemetry.filter(too_old)
    archive.append("telemetry", keys_not_stored(moving, archive.read("telemetry"), "event_id"))
    lost = moving.select("event_id").join(archive.read("telemetry").select("event_id"), "event_id", "left_anti").take(1)
    if lost:
        raise RuntimeError(f"the archive lacks reading {lost[0].event_id}; live telemetry is unchanged")
    live.replace("telemetry", telemetry.filter(~too_old))


def archive_manifest(archive: FleetStore) -> DataFrame:
    """What the archive holds of each UTC day."""
    return (archive.read("telemetry").groupBy(utc_date("ts").alias("report_date"))
            .agg(F.count("*").alias("reading_count"), F.count_distinct("scooter_id").alias("vehicle_count"),
                 F.count_if(is_set("anomaly_type")).alias("anomaly_count"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


# Reference SQL (DuckDB) of the manifest after archiving at 2026-03-13 00:00 UTC.
ARCHIVE_MANIFEST_SQL = r"""
SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS report_date, count(*) AS reading_count,
       count(DISTINCT scooter_id) AS vehicle_count, count(*) FILTER (regexp_matches(anomaly_type, '\S')) AS anomaly_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM telemetry WHERE epoch_us(ts) < epoch_us(TIMESTAMPTZ '2026-03-06 00:00:00+00') GROUP BY 1
"""
