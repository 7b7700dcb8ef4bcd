"""The one-pass replay leaves the same tables as one nightly job after another."""

import datetime as dt
import random

import pytest

from ridegrid.plans import nightly
from ridegrid.session import new_work_dir
from ridegrid.sources.tables import FleetStore
from tests.rows import reading, telemetry

DAYS = [dt.date(2026, 2, 27) + dt.timedelta(days=n) for n in range(5)]
TABLES = ["trips", "daily_hotspots", "daily_revenue"]


def made_up_readings(spark, seed):
    """Trips of up to four days, some without odometer, some on another vehicle the next day."""
    r = random.Random(seed)
    rows = []
    for trip in range(40):
        first, length = r.randrange(5), r.randint(1, 4)
        for day in range(first, min(5, first + length)):
            scooter = f"SC{trip:04}" if r.random() < 0.9 else f"SC9{trip:03}{day}"
            for n in range(r.randint(1, 3)):
                rows.append(reading(f"{trip}-{day}-{n}", f"{DAYS[day]}T{r.randrange(24):02}:{r.randrange(60):02}:00", trip=f"T{trip}",
                                    scooter=scooter, odo=None if trip % 7 == 0 else f"{100 + day * 10 + n}.5"))
    return telemetry(spark, rows)


def contents(store, name):
    return sorted(map(str, store.read(name).collect()))


@pytest.mark.parametrize("now", [None, "2026-03-05T03:00:00+00:00"])
def test_replay_equals_one_night_after_another(spark, now):
    earlier, rows = made_up_readings(spark, 1), made_up_readings(spark, 2)
    nights, replay = (FleetStore(spark, new_work_dir(spark, "replay-test")) for _ in range(2))
    for store in (nights, replay):
        # Trips stored before, some with later parts and some on days that run again.
        for day in (DAYS[0], DAYS[3]):
            nightly.daily_summary(store, earlier, day)
    for day in DAYS[1:]:
        nightly.daily_summary(nights, rows, day, now)
    assert nightly.daily_summary_replay(replay, rows, DAYS[1], DAYS[-1], now) == DAYS[1:]
    for name in TABLES:
        assert contents(replay, name) == contents(nights, name) != []


def test_number_of_jobs_does_not_grow_with_the_nights(spark):
    rows = made_up_readings(spark, 3)

    def jobs(first, last):
        group = f"replay-{first}-{last}"
        spark.sparkContext.setJobGroup(group, group)
        nightly.daily_summary_replay(FleetStore(spark, new_work_dir(spark, "replay-jobs")), rows, first, last)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    one, five = jobs(DAYS[2], DAYS[2]), jobs(DAYS[0], DAYS[-1])
    assert 0 < five <= one + 3


def test_an_impossible_odometer_bills_like_a_missing_one(spark):
    rows = telemetry(spark, [reading("a", "2026-03-01T10:00:00", trip="T1", odo="-5000000"),
                             reading("b", "2026-03-01T10:10:00", trip="T1", odo="5000000"),
                             reading("c", "2026-03-01T10:00:00", trip="T2", odo="10"),
                             reading("d", "2026-03-01T10:10:00", trip="T2", odo="12")])
    store = FleetStore(spark, new_work_dir(spark, "odometer"))
    nightly.daily_summary(store, rows, "2026-03-01")
    got = {r.trip_id: (r.distance_km, str(r.revenue_tl)) for r in store.read("trips").collect()}
    assert got["T1"] == (None, "5.00") and got["T2"][1] == "12.00"
