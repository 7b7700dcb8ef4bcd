"""Live counters over several micro-batches, and replayed batches."""

import uuid

from pyspark.sql import functions as F

from ridegrid.plans import folder_jobs as jobs
from ridegrid.schemas import ALERTS, TELEMETRY
from ridegrid.session import new_work_dir
from ridegrid.sources.tables import FleetStore, read_table
from ridegrid.streaming import counters
from tests.support import assert_same, data_dir, duck, spark_rows

FOLDER = "sf0.01"


def split_into_files(df, parts: int, bucket=None) -> str:
    """Write ``df`` as ``parts`` files in a new folder, in order, one folder
    per part, with modification times ascending in part order.

    ``bucket`` (0 .. parts-1) defaults to a hash of the event id, which mixes
    old and new rows in every part.
    """
    import os
    import time
    spark = df.sparkSession
    out = new_work_dir(spark, "split")
    bucket = bucket if bucket is not None else F.abs(F.xxhash64("event_id")) % parts
    start = time.time() - 100
    for i in range(parts):
        path = f"{out}/part-{i}"
        df.filter(bucket == i).coalesce(1).write.parquet(path)
        for name in os.listdir(path.removeprefix("file:")):
            os.utime(os.path.join(path.removeprefix("file:"), name), (start + i, start + i))
    return out


def stream_of(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(folder))


def new_store(spark):
    return FleetStore(spark, new_work_dir(spark, "counters-" + uuid.uuid4().hex[:6]))


def test_alert_counts_over_several_batches(spark):
    d = data_dir(FOLDER)
    alerts = read_table(spark, d, "alerts")
    # Documents arrive in time order here (within the allowed lateness):
    # the parts are consecutive ranges of days.
    day = F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000))
    first = alerts.agg(F.min(day)).first()[0]
    folder = split_into_files(alerts.filter(F.col("timestamp").isNotNull()), 3,
                              F.least(F.floor((day - F.lit(first)) / 5), F.lit(2)))
    store = new_store(spark)
    query = counters.start_alert_counts(stream_of(spark, folder, ALERTS), store,
                                        new_work_dir(spark, "ck"), available_now=True)
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    sql = """SELECT to_timestamp((epoch_us("timestamp") // 30000000) * 30) AS bucket_start,
                    anomaly_type, count(*)::BIGINT AS alert_count
             FROM alerts WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""
    assert_same(store.read("alert_counts"), duck(d), sql)


def test_hotspot_sketches_over_several_batches_and_replay(spark):
    d = data_dir(FOLDER)
    telemetry = read_table(spark, d, "telemetry")
    folder = split_into_files(telemetry, 3)
    store = new_store(spark)
    query = counters.start_hotspots_approx(stream_of(spark, folder, TELEMETRY), store,
                                           new_work_dir(spark, "ck"), available_now=True)
    query.awaitTermination()
    live = {(r.report_date, r.grid_lat, r.grid_lon): r for r in counters.current_hotspots(store).collect()}
    exact = {(r.report_date, r.grid_lat, r.grid_lon): r for r in jobs.hotspots_range(spark, d).collect()}
    assert set(live) == set(exact)
    assert all(live[k].total_km == exact[k].total_km for k in exact)
    close = sum(abs(live[k].ride_count - exact[k].ride_count) <= 0.05 * exact[k].ride_count
                for k in exact)
    assert close >= 0.95 * len(exact)

    # Re-applying the last batch (as after a failure) changes nothing.
    before = spark_rows(store.read("hotspot_sketches"))
    run, last = max((r.last_run, r.last_batch) for r in store.read("hotspot_sketches").collect())
    delta = counters.hotspot_sketch_delta(spark.read.parquet(f"{folder}/part-2"))
    counters.merge_hotspot_sketches(store, delta, run, last)
    assert spark_rows(store.read("hotspot_sketches")) == before
