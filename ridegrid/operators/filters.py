"""Row filters: report day, riding readings and the dashboard's time range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.scalar import day_range, instant, to_utc_micros


def filter_report_day(rows: DataFrame, report_date: dt.date | str, column: str = "ts") -> DataFrame:
    """Rows of one UTC day, ``[00:00, next 00:00)``; the bounds fold to literals
    and reach the Parquet scan as pushed filters."""
    return rows.filter(day_range(column, report_date))


def filter_riding(telemetry: DataFrame, located: bool = False) -> DataFrame:
    """Readings taken during a trip (anomalous ones included); with
    ``located`` also require both coordinates."""
    cond = F.col("trip_id").isNotNull()
    if located:
        cond = cond & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return telemetry.filter(cond)


def filter_recent(alerts: DataFrame, now: dt.datetime | str,
                  lookback: dt.timedelta | int = dt.timedelta(minutes=15),
                  column: str = "timestamp") -> DataFrame:
    """Documents in the trailing range ``[now - lookback, now]`` (both ends in).

    ``lookback`` is a duration or a number of seconds.
    """
    if not isinstance(lookback, dt.timedelta):
        lookback = dt.timedelta(seconds=lookback)
    end = to_utc_micros(now)
    start = end - int(lookback / dt.timedelta(microseconds=1))
    c = F.col(column)
    return alerts.filter((c >= F.timestamp_micros(F.lit(start))) & (c <= instant(now)))
