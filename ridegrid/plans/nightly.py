"""The nightly rollup job and its replay over a range of days.

For one report day the job bills the day's trips into ``trips``, counts
the day's grid hotspots into ``daily_hotspots``, then totals the day's
revenue from the trips table as just merged into ``daily_revenue``.

Each merge rewrites only the date partitions it touches:

* trips: partitions (by start date) of stored trips whose id was billed
  again, plus the report day for new trips. A trip crossing midnight keeps
  its first day's start (and partition) and takes the last day's measures.
* hotspots and revenue: the month partition holding the report day (these
  tables hold one row per day, or per day and grid cell).

The day's new bills are written to the checkpoint folder once, checked for
a trip id shared by two vehicles (the job fails before any write), and read
from there by the merges, which cuts their lineage. Each merge is
idempotent, so re-running a night (after a failure, or to correct it)
changes nothing but revenue's ``created_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.scalar import as_date, instant, utc_date
from ridegrid.operators import rollups
from ridegrid.operators.merge import keyed_merge
from ridegrid.schemas import HOTSPOT_COLUMNS, HOTSPOT_KEY, REVENUE_COLUMNS, TRIP_COLUMNS
from ridegrid.sources.tables import FleetStore

TRIP_MEASURES = ["ended_at", "distance_km", "duration_min", "revenue_tl"]
HOTSPOT_MEASURES = ["ride_count", "total_km"]
REVENUE_MEASURES = ["total_trips", "total_km", "total_revenue_tl", "avg_trip_km", "created_at"]


class SharedTripIdError(ValueError):
    """One trip id billed on two vehicles in a day: the trips key would repeat."""


def nightly_now(report_date: dt.date | str) -> dt.datetime:
    """The run time of a day's nightly job: 02:00 UTC the next day."""
    d = as_date(report_date) + dt.timedelta(days=1)
    return dt.datetime(d.year, d.month, d.day, 2, tzinfo=dt.timezone.utc)


def assert_no_shared_trip_ids(bills: DataFrame) -> None:
    shared = bills.groupBy("trip_id").agg(F.count_distinct("scooter_id").alias("n")) \
        .filter(F.col("n") > 1)
    sample = shared.select("trip_id").limit(5).collect()
    if sample:
        ids = ", ".join(r.trip_id for r in sample)
        raise SharedTripIdError(f"trip ids billed on more than one vehicle: {ids}")


def _trips_on_touched_days(store: FleetStore, bills: DataFrame) -> DataFrame:
    """Stored trips of all partitions that hold a re-billed trip or take a new one."""
    stored = store.read("trips", with_partition=True)
    touched = (stored.select("trip_id", "start_date").join(bills.select("trip_id"), "trip_id", "left_semi")
               .select("start_date")
               .unionByName(bills.select(utc_date("started_at").alias("start_date")))
               .distinct())
    # ``touched`` holds at most one row per calendar day, a proven small bound.
    # Trips stored without a start have a partition of their own, which no equality finds.
    dated = stored.join(F.broadcast(touched), "start_date", "left_semi")
    undated = stored.filter(F.col("start_date").isNull()).join(
        F.broadcast(touched.select(F.col("start_date").alias("_day"))), F.col("start_date").eqNullSafe(F.col("_day")), "left_semi")
    return dated.unionByName(undated).select(*TRIP_COLUMNS)


def upsert_trips(store: FleetStore, bills: DataFrame, now: dt.datetime | str) -> None:
    """Merge one day's bills into stored trips (vehicle, start, creation kept)."""
    assert_no_shared_trip_ids(bills)
    merged = keyed_merge(_trips_on_touched_days(store, bills), bills.select(*TRIP_COLUMNS[:-1]), ["trip_id"],
                         TRIP_MEASURES, TRIP_COLUMNS, {"created_at": instant(now)})
    store.overwrite_partitions("trips", merged)


def upsert_hotspots(store: FleetStore, cells: DataFrame, report_date: dt.date | str) -> None:
    """Merge one day's cells into its partition; cells the run lacks stay."""
    day = as_date(report_date)
    stored = store.read_partitions("daily_hotspots", F.col("report_month") == F.lit(day.replace(day=1)))
    merged = keyed_merge(stored, cells.select(*HOTSPOT_COLUMNS), HOTSPOT_KEY,
                         HOTSPOT_MEASURES, HOTSPOT_COLUMNS)
    store.overwrite_partitions("daily_hotspots", merged)


def upsert_revenue(store: FleetStore, report_date: dt.date | str, now: dt.datetime | str) -> None:
    """Total the stored trips that started on the day into daily revenue."""
    day = as_date(report_date)
    started = store.read_partitions("trips", F.col("start_date") == F.lit(day))
    totals = rollups.revenue_by_day(started, day).withColumn("created_at", instant(now))
    stored = store.read_partitions("daily_revenue", F.col("report_month") == F.lit(day.replace(day=1)))
    merged = keyed_merge(stored, totals, ["report_date"], REVENUE_MEASURES, REVENUE_COLUMNS)
    store.overwrite_partitions("daily_revenue", merged)


def daily_summary(store: FleetStore, telemetry: DataFrame, report_date: dt.date | str,
                  now: dt.datetime | str | None = None) -> None:
    """Run the nightly job for one report day; ``now`` defaults to 02:00 UTC the next day."""
    day = as_date(report_date)
    now = now or nightly_now(day)
    bills = rollups.trip_summaries(telemetry, day).checkpoint(eager=True)
    upsert_trips(store, bills.select(*TRIP_COLUMNS[:-1]), now)
    upsert_hotspots(store, rollups.hotspot_cells(telemetry, day), day)
    upsert_revenue(store, day, now)


def _run_time(day: str, now: dt.datetime | str | None) -> Column:
    """``now``, or else 02:00 UTC on the day after the one in column ``day``."""
    return instant(now) if now is not None else F.timestamp_seconds((F.unix_date(day) + 1) * 86_400 + 7_200)


def fold_nights(stored: DataFrame, parts: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """What ``stored`` trips become when each night merges its ``parts`` in turn.

    A trip keeps its stored vehicle, start and creation time, or takes them from
    its first part; its measures are those of its last part. ``first_km`` and
    ``first_tl`` are its distance and fare as they stood after the night of its
    start day, which is when revenue counts it. A trip has at most one part a day.
    """
    measures = ["scooter_id", "started_at", *TRIP_MEASURES]
    stored_rows = stored.select("trip_id", F.struct(*TRIP_COLUMNS[1:]).alias("old"))
    part_rows = parts.select("trip_id", F.struct("report_date", *measures).alias("part"))
    trips = (stored_rows.unionByName(part_rows, allowMissingColumns=True).groupBy("trip_id")
             .agg(F.first("old", ignorenulls=True).alias("old"), F.sort_array(F.collect_list("part")).alias("parts"))
             .withColumns({"first": F.get("parts", F.lit(0)), "last": F.get("parts", F.size("parts") - 1)})
             .withColumn("first_day", F.col("first.report_date")))

    def pick(known: str, new: str, column: str, otherwise: str) -> Column:
        return F.when(F.col(known).isNotNull(), F.col(f"{known}.{new}")).otherwise(F.col(f"{otherwise}.{new}")).alias(column)

    created = F.when(F.col("old").isNotNull(), F.col("old.created_at")).otherwise(_run_time("first_day", now))
    trips = trips.select("trip_id", "old", "parts", *(pick("old", c, c, "first") for c in ("scooter_id", "started_at")),
                         *(pick("last", c, c, "old") for c in TRIP_MEASURES), created.alias("created_at"))
    until_start = F.filter("parts", lambda p: p["report_date"] <= utc_date("started_at"))
    return (trips.withColumn("then", F.get(until_start, F.size(until_start) - 1))
            .select(*TRIP_COLUMNS, pick("then", "distance_km", "first_km", "old"), pick("then", "revenue_tl", "first_tl", "old")))


def daily_summary_replay(store: FleetStore, telemetry: DataFrame,
                         first_day: dt.date | str, last_day: dt.date | str,
                         now: dt.datetime | str | None = None, riding_days_only: bool = False) -> list[dt.date]:
    """Bring the rollups to where nightly jobs for ``first_day`` to ``last_day``, in ascending order, would.

    Each night has ``now`` or else the next day 02:00 UTC. ``riding_days_only``
    skips days without trip readings. Returns the days run. All nights merge in
    one pass over each table, so the number of Spark jobs does not grow with them.
    """
    start, end = as_date(first_day), as_date(last_day)
    lo, hi = instant(start), instant(end + dt.timedelta(days=1))
    in_range = telemetry.filter((F.col("ts") >= lo) & (F.col("ts") < hi))
    parts = rollups.trip_day_parts(in_range).checkpoint()
    # Every night's check at once, before the first write: there is one part per trip, vehicle and day.
    shared = (parts.groupBy("report_date", "trip_id").count().filter(F.col("count") > 1)
              .limit(5).collect())
    if shared:
        ids = ", ".join(f"{r.trip_id} ({r.report_date})" for r in shared)
        raise SharedTripIdError(f"trip ids billed on more than one vehicle: {ids}")
    if riding_days_only:
        days = sorted(r.report_date for r in parts.select("report_date").distinct().collect())
    else:
        days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]

    # Revenue also counts stored trips of these days that have no part. One row a day.
    run = store.spark.createDataFrame([(day,) for day in days], "report_date date")
    day_rows = run.select(F.lit(None).cast("string").alias("trip_id"),
                          F.timestamp_seconds(F.unix_date("report_date") * 86_400).alias("started_at"))
    stored = _trips_on_touched_days(store, parts.select("trip_id", "started_at").unionByName(day_rows))
    trips = fold_nights(stored, parts, now).checkpoint()
    store.overwrite_partitions("trips", trips)

    months = F.col("report_month").between(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)))
    cells = rollups.hotspots_range(in_range)
    store.overwrite_partitions("daily_hotspots", keyed_merge(
        store.read_partitions("daily_hotspots", months), cells, HOTSPOT_KEY, HOTSPOT_MEASURES, HOTSPOT_COLUMNS))

    started = trips.select(utc_date("started_at").alias("report_date"), F.col("first_km").alias("distance_km"),
                           F.col("first_tl").alias("revenue_tl")).join(F.broadcast(run), "report_date", "left_semi")
    totals = rollups.revenue_totals(started).withColumn("created_at", _run_time("report_date", now))
    store.overwrite_partitions("daily_revenue", keyed_merge(
        store.read_partitions("daily_revenue", months), totals, ["report_date"], REVENUE_MEASURES, REVENUE_COLUMNS))
    return days


# Reference SQL (DuckDB) of the merges for the nightly run of 2026-03-02
# (hotspots: 2026-03-12; revenue: 2026-02-28), tables as views.
def _merge_pick(new: str, old: str, cols: list[str], replace: list[str], key: str,
                inserted: dict[str, str] | None = None) -> str:
    inserted = inserted or {}
    out = []
    for c in cols:
        if c in replace:
            out.append(f"CASE WHEN {new}.{key} IS NOT NULL THEN {new}.{c} ELSE {old}.{c} END AS {c}")
        else:
            ins = inserted.get(c, f"{new}.{c}")
            out.append(f"CASE WHEN {old}.{key} IS NOT NULL THEN {old}.{c} ELSE {ins} END AS {c}")
    return ",\n       ".join(out)


def _trips_merged_sql(report_sql: str, now: str) -> str:
    return f"""
SELECT coalesce(s.trip_id, n.trip_id) AS trip_id,
       {_merge_pick('n', 's', TRIP_COLUMNS[1:], TRIP_MEASURES, 'trip_id',
                    {'created_at': f"TIMESTAMPTZ '{now}'"})}
FROM trips s FULL JOIN ({report_sql}) n ON s.trip_id = n.trip_id
"""


UPSERT_TRIPS_SQL = _trips_merged_sql(rollups.TRIP_SUMMARIES_SQL, "2026-03-03 02:00:00+00")

UPSERT_HOTSPOTS_SQL = f"""
SELECT coalesce(s.report_date, n.report_date) AS report_date, coalesce(s.grid_lat, n.grid_lat) AS grid_lat,
       coalesce(s.grid_lon, n.grid_lon) AS grid_lon,
       {_merge_pick('n', 's', HOTSPOT_MEASURES, HOTSPOT_MEASURES, 'report_date')}
FROM daily_hotspots s FULL JOIN ({rollups.HOTSPOT_CELLS_SQL}) n
  ON s.report_date = n.report_date AND s.grid_lat = n.grid_lat AND s.grid_lon = n.grid_lon
"""


def _revenue_merged_sql(new_sql: str) -> str:
    return f"""
SELECT coalesce(s.report_date, n.report_date) AS report_date,
       {_merge_pick('n', 's', REVENUE_MEASURES, REVENUE_MEASURES, 'report_date')}
FROM daily_revenue s FULL JOIN ({new_sql}) n ON s.report_date = n.report_date
"""


UPSERT_REVENUE_SQL = _revenue_merged_sql(f"""
SELECT *, TIMESTAMPTZ '2026-03-01 02:00:00+00' AS created_at FROM ({rollups.REVENUE_BY_DAY_SQL}) r""")

DAILY_SUMMARY_SQL = _revenue_merged_sql(f"""
SELECT DATE '2026-03-02' AS report_date, {rollups.SQL_TOTALS},
       TIMESTAMPTZ '2026-03-03 02:00:00+00' AS created_at
FROM ({UPSERT_TRIPS_SQL}) m
WHERE {rollups.sql_day('started_at', '2026-03-02', '2026-03-03')}
HAVING count(*) > 0""")

# Replay of 2026-03-02..2026-03-12 in one statement: a trip counts once, on
# the first day it is billed (unless already stored), with that day's part.
DAILY_SUMMARY_REPLAY_SQL = _revenue_merged_sql(f"""
WITH parts AS (SELECT * FROM ({rollups.TRIP_DAY_PARTS_SQL}) p
               WHERE report_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-12'),
     firsts AS (SELECT p.* FROM parts p
                WHERE p.trip_id NOT IN (SELECT trip_id FROM trips)
                  AND p.report_date = (SELECT min(q.report_date) FROM parts q WHERE q.trip_id = p.trip_id))
SELECT report_date, {rollups.SQL_TOTALS},
       CAST(report_date + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC' AS created_at
FROM firsts GROUP BY report_date""")
