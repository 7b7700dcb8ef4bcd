"""Loading a landed log and rebuilding the nightly rollups that it made stale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.scalar import utc_date
from ridegrid.operators.filters import filter_riding
from ridegrid.plans.ingest import load_lines
from ridegrid.plans.nightly import daily_summary_replay
from ridegrid.schemas import HOTSPOT_COLUMNS
from ridegrid.sources.tables import FleetStore


def load_and_refresh_rollups(store: FleetStore, lines: DataFrame, stage: str, now: dt.datetime | str) -> DataFrame:
    """Load raw lines, re-run the nightly job from the first day with new trip readings, and report each day.

    Days without trip readings are left alone, as is the day of ``now``, which
    is not over. A report row gives the day's new readings, its revenue before
    and after, and how many of its hotspot cells are new or changed.
    """
    now = dt.datetime.fromisoformat(now) if isinstance(now, str) else now
    today = now.astimezone(dt.timezone.utc).date()
    new = load_lines(store.spark, store, lines, stage, now)
    gained = (filter_riding(new).groupBy(utc_date("ts").alias("report_date"))
              .agg(F.count("*").alias("gained_readings")).filter(F.col("report_date") < F.lit(today)).checkpoint())
    first = gained.agg(F.min("report_date")).first()[0]
    # Both tables are small, and the merges below overwrite their files.
    revenue = store.read("daily_revenue").select("report_date", F.col("total_revenue_tl").alias("old_revenue_tl")).checkpoint()
    cells = store.read("daily_hotspots").select(*HOTSPOT_COLUMNS).checkpoint()
    days = [] if first is None else daily_summary_replay(
        store, store.read("telemetry"), first, today - dt.timedelta(days=1), now=now, riding_days_only=True)

    changed = (store.read("daily_hotspots").select(*HOTSPOT_COLUMNS).subtract(cells)
               .groupBy("report_date").agg(F.count("*").alias("changed_cells")))
    totals = store.read("daily_revenue").select("report_date", "total_trips", F.col("total_revenue_tl").alias("new_revenue_tl"))
    report = store.spark.createDataFrame([(day,) for day in days], "report_date date")
    for part in (gained, totals, revenue, changed):
        report = report.join(part, "report_date", "left")
    return report.select("report_date", F.coalesce("gained_readings", F.lit(0)).alias("gained_readings"), "total_trips",
                         "old_revenue_tl", "new_revenue_tl", F.coalesce("changed_cells", F.lit(0)).alias("changed_cells"))
