"""Small hand-built inputs for edge-case tests (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ridegrid.schemas import ALERTS, TELEMETRY



def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(v):
    return None if v is None else Decimal(v)


def reading(event_id, ts, *, scooter="SC0001", trip="T1", odo=None, speed="10.00", lat=41.05,
            lon=29.0, anomaly=None, fault=None, gps=True, battery="50.00", ingested=None):
    return (event_id, scooter, t(ts), lat, lon, dec(speed), dec(battery), dec(odo), trip, gps,
            fault, anomaly, t(ingested) if ingested else t(ts))


def telemetry(spark, rows):
    return spark.createDataFrame(rows, TELEMETRY)


def alert(event_id, ts, anomaly="topple", lat=41.05, lon=29.0):
    loc = {"lat": lat, "lon": lon} if lat is not None and lon is not None else None
    return (event_id, "SC0001", t(ts) if ts else None, loc, lat, lon, 1.0, 50.0, 100.0, "T1",
            True, None, anomaly)


def alerts(spark, rows):
    return spark.createDataFrame(rows, ALERTS)
