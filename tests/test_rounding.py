"""Exact rounding and grid cells against Python's Decimal, on random values."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ridegrid.functions.scalar import grid_snap, round_ratio


def test_round_ratio_is_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(2000)]
    pairs += [(5, 10), (-5, 10), (15, 10), (-15, 10), (1, 3), (0, 7)]
    df = spark.createDataFrame(pairs, "num long, den long")
    got = df.select("num", "den", round_ratio(F.col("num"), F.col("den"), 18, 3).alias("r")).collect()
    for r in got:
        want = (Decimal(r.num) / Decimal(r.den)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
        assert r.r == want, (r.num, r.den, r.r, want)


def test_grid_snap_uses_the_shortest_decimal_text(spark):
    rng = random.Random(11)
    values = [round(rng.uniform(-180, 180), rng.randint(0, 6)) for _ in range(2000)]
    values += [29.0175, -29.0175, 41.0025, 0.0, 41.0175]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", grid_snap("x").alias("g")).collect():
        cells = (Decimal(repr(r.x)) * 200).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert r.g == (cells / 200).quantize(Decimal("0.00001")), (r.x, r.g)


def test_fare_and_duration(spark):
    import datetime as dt

    from ridegrid.functions.scalar import duration_min, fare_tl

    rng = random.Random(3)
    rows = []
    for _ in range(1000):
        km = None if rng.random() < 0.05 else Decimal(rng.randint(-500, 900_000)).scaleb(-3)
        start = dt.datetime(2026, 3, 2) + dt.timedelta(microseconds=rng.randint(0, 10**11))
        rows.append((km, start, start + dt.timedelta(microseconds=rng.randint(0, 3 * 10**10))))
    df = spark.createDataFrame(rows, "km decimal(10,3), a timestamp, b timestamp")
    for r in df.select("km", "a", "b", fare_tl("km").alias("fare"),
                       duration_min("a", "b").alias("mins")).collect():
        km = max(Decimal(0), r.km) if r.km is not None else None
        fare = Decimal("5.00") if km is None else \
            (Decimal("5.00") + Decimal("3.50") * km).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.fare == fare, (r.km, r.fare, fare)
        micros = (r.b - r.a) // dt.timedelta(microseconds=1)
        mins = (Decimal(micros) / Decimal(60_000_000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.mins == mins, (micros, r.mins, mins)
