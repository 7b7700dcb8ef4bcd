"""A plain-Python reading of the wire-line rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?"
                 r"(Z|[+-]\d{2}(?::?\d{2})?)?$")
NUMBERS = {"lat": None, "lon": None, "speed_kmh": (6, 2), "battery_pct": (5, 2),
           "odometer_km": (10, 3)}


def _no_constants(name):
    raise ValueError(name)


def parse(line: str):
    try:
        obj = json.loads(line, parse_float=Decimal, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def instant(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0),
                        int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        digits = off[1:].replace(":", "")
        hours, minutes = int(digits[:2]), int(digits[2:4] or 0)
        t -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return t


def number(v, spec):
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return None
    if spec is None:
        return float(v)
    p, s = spec
    q = Decimal(v).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    if len(q.as_tuple().digits) > p and abs(q) >= Decimal(10) ** (p - s):
        return None
    return q


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def blank(line: str) -> bool:
    return re.search(r"\S", line) is None


def reason(obj) -> str | None:
    if obj is None:
        return "not_json"
    if any(obj.get(k) is None for k in ("event_id", "scooter_id", "timestamp")):
        return "missing_field"
    if instant(obj["timestamp"]) is None:
        return "bad_time"
    for k, spec in NUMBERS.items():
        if obj.get(k) is not None and number(obj[k], spec) is None:
            return "bad_value"
    if obj.get("gps_valid") is not None and not isinstance(obj["gps_valid"], bool):
        return "bad_value"
    if len(text(obj["scooter_id"])) > 16:
        return "too_long"
    for k in ("fault_code", "anomaly_type"):
        if obj.get(k) is not None and len(text(obj[k])) > 32:
            return "too_long"
    return None


def reading(obj, default_gps_valid=True):
    gps = obj.get("gps_valid")
    if "gps_valid" not in obj:
        gps = True if default_gps_valid else None
    elif not isinstance(gps, bool):
        gps = None
    return (text(obj.get("event_id")), text(obj.get("scooter_id")), instant(obj.get("timestamp")),
            number(obj.get("lat"), None), number(obj.get("lon"), None),
            number(obj.get("speed_kmh"), (6, 2)), number(obj.get("battery_pct"), (5, 2)),
            number(obj.get("odometer_km"), (10, 3)), text(obj.get("trip_id")), gps,
            text(obj.get("fault_code")), text(obj.get("anomaly_type")))


def is_set(v) -> bool:
    return isinstance(v, str) and re.search(r"\S", v) is not None
