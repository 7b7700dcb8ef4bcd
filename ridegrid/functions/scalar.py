"""Scalar column expressions: UTC days, exact rounding, grid cells and fares.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Times are handled as epoch microseconds,
which makes the UTC day of a reading independent of the session time zone.
Rounding is always half away from zero and applied once, to the exact value.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# Fare rule: a fixed unlock fee plus a price per kilometre, in TL.
BASE_FARE_TL = Decimal("5.00")
FARE_PER_KM_TL = Decimal("3.50")

# Hotspot grid: cells of 0.005 degrees, labelled by their centre.
GRID_CELL_DEG = Decimal("0.005")

# Blank text: empty or only white space (space, tab, CR, LF, ...).
_NON_BLANK = r"\S"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time

def to_utc_micros(value: dt.datetime | dt.date | str) -> int:
    """Epoch microseconds of a UTC instant given as datetime, date or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def instant(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for a UTC instant (constant-folded by Catalyst)."""
    return F.timestamp_micros(F.lit(to_utc_micros(value)))


def floor_div(value: Column, step: int) -> Column:
    """Long ``value / step`` rounded down, exactly (a double would lose microseconds)."""
    return F.call_function("div", value - F.pmod(value, F.lit(step)), F.lit(step))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(col_of(ts)), MICROS_PER_DAY).cast("int"))


def day_range(ts: str | Column, report_date: dt.date | str) -> Column:
    """Half-open UTC day: ``report_date 00:00 <= ts < next day 00:00``."""
    start = to_utc_micros(as_date(report_date))
    c = col_of(ts)
    return (c >= instant_micros(start)) & (c < instant_micros(start + MICROS_PER_DAY))


def instant_micros(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


# ---------------------------------------------------------------- exact rounding

def div_round_half_away(num: Column, den: Column | int) -> Column:
    """Long ``num / den`` rounded half away from zero (``den`` > 0), exactly."""
    d = den if isinstance(den, Column) else F.lit(den)
    magnitude = F.call_function("div", (F.abs(num) * 2 + d).cast("long"), (d * 2).cast("long"))
    return F.signum(num).cast("long") * magnitude


def unscaled(c: str | Column, scale: int) -> Column:
    """A decimal column as a long of ``10**-scale`` units (exact)."""
    return (col_of(c) * F.lit(10 ** scale)).cast("long")


def from_unscaled(units: Column, precision: int, scale: int) -> Column:
    """Long units of ``10**-scale`` back to ``decimal(precision, scale)``; null if they don't fit."""
    return (units.cast("decimal(38,0)") / F.lit(10 ** scale)).try_cast(f"decimal({precision},{scale})")


def round_ratio(num_units: Column, den: Column | int, precision: int, scale: int,
                num_scale: int = 0) -> Column:
    """``num / den`` to ``scale`` places, half away from zero, exactly.

    ``num_units`` is a long holding the numerator in units of
    ``10**-num_scale``; the result is ``decimal(precision, scale)``.
    """
    shift = scale - num_scale
    if shift >= 0:
        scaled = num_units * F.lit(10 ** shift)
        d = den if isinstance(den, Column) else F.lit(den)
    else:
        scaled = num_units
        d = (den if isinstance(den, Column) else F.lit(den)) * F.lit(10 ** (-shift))
    return from_unscaled(div_round_half_away(scaled, d), precision, scale)


# ---------------------------------------------------------------- domain helpers

def is_set(c: str | Column) -> Column:
    """True when text has at least one non-white-space character; null is False."""
    return F.coalesce(col_of(c).rlike(_NON_BLANK), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """True for an empty or white-space-only line (never for null)."""
    return ~col_of(c).rlike(_NON_BLANK)


def duration_min(start: str | Column, end: str | Column) -> Column:
    """Elapsed minutes with fractions of a second, as decimal(8,2).

    Null beyond its range, as when a faulty clock puts one reading decades away.
    """
    micros = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return round_ratio(micros, MICROS_PER_MINUTE, 8, 2)


def fare_tl(distance_km: str | Column) -> Column:
    """Fare: 5.00 TL plus 3.50 TL per km (negative distances count as 0).

    A trip without odometer readings pays the base fare.
    """
    km = F.greatest(F.lit(Decimal("0.000")), col_of(distance_km))
    charge = F.round(km * F.lit(FARE_PER_KM_TL) + F.lit(BASE_FARE_TL), 2)
    return F.coalesce(charge, F.lit(BASE_FARE_TL)).try_cast("decimal(8,2)")


def grid_snap(deg: str | Column) -> Column:
    """Nearest multiple of 0.005 degrees, as decimal(8,5); ties go away from zero.

    The double is first read as the exact decimal of its shortest text form,
    so a coordinate such as 29.0175 lands on 29.020 rather than 29.015.
    """
    cells_per_degree = int(Decimal(1) / GRID_CELL_DEG)
    exact = col_of(deg).try_cast("decimal(12,9)")
    return (F.round(exact * F.lit(cells_per_degree), 0) / F.lit(cells_per_degree)) \
        .try_cast("decimal(8,5)")


def speed_km(speed_sum_units: Column) -> Column:
    """Distance from summed speeds, each reading standing for one second.

    ``speed_sum_units`` is the sum of ``speed_kmh`` in hundredths; the result
    is km to 3 places: ``round(sum / 3600, 3)``.
    """
    return round_ratio(speed_sum_units, 3600, 12, 3, num_scale=2)


def report_day(now: dt.datetime | str) -> dt.date:
    """The day a nightly run at ``now`` reports on: the previous UTC day."""
    micros = to_utc_micros(now)
    return dt.date(1970, 1, 1) + dt.timedelta(days=micros // MICROS_PER_DAY - 1)
