"""How likely each vehicle is to report a motor fault on a coming day.

A vehicle's own share of days with a fault is the estimate, drawn towards the
fleet's share. How strongly is learned from how much vehicles differ beyond
chance, so a few faults on a new vehicle don't count as a pattern.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.scalar import as_date, utc_date
from ridegrid.session import checkpoint_root

# Days of fleet average added to a vehicle's own, if vehicles don't differ beyond chance.
ALIKE_DAYS = 1000.0


def _days_seen(day: Column) -> Column:
    return F.date_diff(day, "first_seen")


def _fault_days(day: Column) -> Column:
    return F.size(F.filter("faults", lambda f: f < day))


def forecast_vehicle_faults(telemetry: DataFrame, first_day: dt.date | str, coming_day: dt.date | str) -> DataFrame:
    """Fault probability of each vehicle for each day from ``first_day`` to ``coming_day``.

    A day's estimates use readings of earlier days only, and what is learned
    about the fleet comes from before ``first_day``. ``had_fault`` says what
    happened; it is null for ``coming_day``. Vehicles appear from the day after
    their first reading.
    """
    checkpoint_root(telemetry.sparkSession)
    first, coming = F.lit(as_date(first_day)), F.lit(as_date(coming_day))
    day = utc_date("ts")
    # A set of days per vehicle: no longer than the calendar, however many readings there are.
    vehicles = telemetry.groupBy("scooter_id").agg(
        F.min(day).alias("first_seen"),
        F.collect_set(F.when(F.col("anomaly_type") == "motor_fault", day)).alias("faults")).checkpoint()

    share = _fault_days(first) / _days_seen(first)
    fleet = vehicles.filter(F.col("first_seen") < first).agg(
        F.avg(share).alias("mean"), F.var_samp(share).alias("variance"), F.avg(1 / _days_seen(first)).alias("per_day")).first()
    mean, by_chance = fleet["mean"] or 0.0, 0.0
    if fleet["mean"] is not None:
        by_chance = mean * (1 - mean) * fleet["per_day"]
    beyond = (fleet["variance"] or 0.0) - by_chance
    weight = min(ALIKE_DAYS, max(0.0, mean * (1 - mean) - by_chance) / beyond) if beyond > 0 else ALIKE_DAYS

    fault_day = F.col("fault_day")
    return (vehicles.withColumn("fault_day", F.explode(F.sequence(first, coming))).filter(F.col("first_seen") < fault_day)
            .select("fault_day", "scooter_id",
                    ((_fault_days(fault_day) + F.lit(weight * mean)) / (_days_seen(fault_day) + F.lit(weight))).alias("fault_probability"),
                    F.when(fault_day < coming, F.array_contains("faults", fault_day)).alias("had_fault")))


def forecast_quality(forecast: DataFrame) -> dict[str, float | None]:
    """Mean forecast, share of faults and ranking quality over the days that are known.

    ``ranking`` is the share of pairs of a row with and one without a fault in
    which the former had the higher probability; equal ones count half. It is
    read from counts per probability, of which there are few.
    """
    rows = (forecast.filter(F.col("had_fault").isNotNull()).groupBy("fault_probability")
            .agg(F.count_if("had_fault").alias("faults"), F.count_if(~F.col("had_fault")).alias("others"))
            .orderBy("fault_probability").collect())
    faults, others = sum(r.faults for r in rows), sum(r.others for r in rows)
    won, below = 0.0, 0
    for r in rows:
        won += r.faults * (below + r.others / 2)
        below += r.others
    total = faults + others
    return {"mean_probability": sum(r.fault_probability * (r.faults + r.others) for r in rows) / total if total else None,
            "fault_share": faults / total if total else None,
            "ranking": won / (faults * others) if faults and others else None}
