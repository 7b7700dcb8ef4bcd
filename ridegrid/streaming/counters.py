"""Live counters kept current while data streams in.

* Alert counts per 30-second bucket and type: a windowed streaming count
  with a watermark (update mode); each batch's updated absolute counts are
  merged into a keyed table, so re-applying a batch changes nothing.
* Daily hotspots with approximate distinct trips: each batch builds a
  HyperLogLog sketch of trip ids per (day, cell) and the exact speed sum,
  and merges them into a keyed table of sketches. Sketches union, so no
  streaming state is needed and a reading arriving days late still updates
  its own day; the row's last merged run and batch make a replay a no-op.
* Readings that missed their day's nightly run, per day, kept the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions.scalar import grid_snap, speed_km, unscaled, utc_date
from ridegrid.operators.filters import filter_riding
from ridegrid.operators.merge import keyed_merge
from ridegrid.operators.quality import arrived_late
from ridegrid.schemas import ALERT_COUNTS, HOTSPOT_SKETCHES, LATE_READINGS
from ridegrid.sources.tables import FleetStore

HLL_LG_K = 12  # 4096 registers: about 1.6% relative standard error


def _touched(store: FleetStore, name: str, batch: DataFrame, date_col: F.Column) -> DataFrame:
    part = {"alert_counts": "bucket_date", "hotspot_sketches": "report_date"}[name]
    # At most one row per calendar day: a proven small broadcast.
    days = batch.select(date_col.alias(part)).distinct()
    stored = store.read(name, with_partition=True)
    return stored.join(F.broadcast(days), part, "left_semi").select(
        *store.read(name).columns)


def start_alert_counts(alerts: DataFrame, store: FleetStore, checkpoint: str,
                       lateness: str = "3 days", interval: str = "30 seconds",
                       available_now: bool = False, processing_time: str = "1 second"
                       ) -> StreamingQuery:
    """Keep per-bucket, per-type alert counts current in ``alert_counts``."""
    counts = (alerts.filter(F.col("timestamp").isNotNull())
              .withWatermark("timestamp", lateness)
              .groupBy(F.window("timestamp", interval), "anomaly_type")
              .agg(F.count(F.lit(1)).alias("alert_count"))
              .select(F.col("window.start").alias("bucket_start"), "anomaly_type", "alert_count"))
    columns = ALERT_COUNTS.fieldNames()

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            stored = _touched(store, "alert_counts", batch, utc_date("bucket_start"))
            merged = keyed_merge(stored, batch, ["bucket_start", "anomaly_type"],
                                 ["alert_count"], columns)
            store.overwrite_partitions("alert_counts", merged)
        batch.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", f"{checkpoint}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def hotspot_sketch_delta(telemetry: DataFrame) -> DataFrame:
    """Per (UTC day, cell) of riding, located readings: trip-id sketch and speed sum."""
    located = filter_riding(telemetry, located=True)
    cells = located.select(utc_date("ts").alias("report_date"),
                           grid_snap("lat").alias("grid_lat"), grid_snap("lon").alias("grid_lon"),
                           "trip_id", unscaled("speed_kmh", 2).alias("cents"))
    return (cells.filter(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull())
            .groupBy("report_date", "grid_lat", "grid_lon")
            .agg(F.hll_sketch_agg("trip_id", HLL_LG_K).alias("trips_sketch"),
                 F.sum("cents").alias("speed_cents")))


def merge_hotspot_sketches(store: FleetStore, delta: DataFrame, run: str, batch_id: int) -> None:
    """Merge one batch's sketches into the stored cells of the days it touches.

    Stored and new rows are tagged, unioned and grouped on (day, cell): one
    shuffle. A cell last merged with this batch of this run (a replayed batch)
    keeps its stored row; a stream begun anew counts its batches from 0 again.
    """
    key = ["report_date", "grid_lat", "grid_lon"]
    stored = _touched(store, "hotspot_sketches", delta, F.col("report_date")).select(
        *key, "trips_sketch", "speed_cents", F.struct("last_run", "last_batch").alias("_last"), F.lit(0).alias("_new"))
    new = delta.select(*key, "trips_sketch", "speed_cents",
                       F.lit(None).cast("struct<last_run: string, last_batch: bigint>").alias("_last"), F.lit(1).alias("_new"))
    grouped = stored.unionByName(new).groupBy(*key).agg(
        F.max("_new").alias("_has_new"),
        F.max("_last").alias("_last"),
        F.hll_union_agg("trips_sketch", True).alias("_all_sketch"),
        F.sum("speed_cents").alias("_all_cents"),
        F.min_by("trips_sketch", F.col("_new")).alias("_stored_sketch"),
        F.min_by("speed_cents", F.col("_new")).alias("_stored_cents"))
    applied = F.coalesce((F.col("_last.last_run") == run) & (F.col("_last.last_batch") == batch_id), F.lit(False))
    fresh = (F.col("_has_new") == 1) & ~applied
    merged = grouped.select(
        *key,
        F.when(fresh, F.col("_all_sketch")).otherwise(F.col("_stored_sketch")).alias("trips_sketch"),
        F.when(fresh, F.col("_all_cents")).otherwise(F.col("_stored_cents")).alias("speed_cents"),
        F.when(fresh, F.lit(run)).otherwise(F.col("_last.last_run")).alias("last_run"),
        F.when(fresh, F.lit(batch_id).cast("long")).otherwise(F.col("_last.last_batch")).alias("last_batch"))
    store.overwrite_partitions("hotspot_sketches", merged.select(*HOTSPOT_SKETCHES.fieldNames()))


def _start_merging(stream: DataFrame, store: FleetStore, checkpoint: str, merge: Callable[[DataFrame, str, int], None],
                   available_now: bool, processing_time: str) -> StreamingQuery:
    """Call ``merge(batch, run, batch_id)`` for every batch; ``run`` names the stream across its restarts."""
    @cache
    def run() -> str:
        """The stream's id, which Spark keeps in its checkpoint across restarts."""
        return store.spark.read.text(f"{checkpoint}/progress/metadata").first()[0]

    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: merge(batch, run(), batch_id))
              .option("checkpointLocation", f"{checkpoint}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def start_hotspots_approx(telemetry: DataFrame, store: FleetStore, checkpoint: str,
                          available_now: bool = False, processing_time: str = "1 second"
                          ) -> StreamingQuery:
    """Keep daily grid hotspots current from streamed readings."""
    def merge(batch: DataFrame, run: str, batch_id: int) -> None:
        delta = hotspot_sketch_delta(batch).persist()
        if not delta.isEmpty():
            merge_hotspot_sketches(store, delta, run, batch_id)
        delta.unpersist()

    return _start_merging(telemetry, store, checkpoint, merge, available_now, processing_time)


def current_hotspots(store: FleetStore) -> DataFrame:
    """The live hotspot table: estimated distinct trips and exact km per cell."""
    return store.read("hotspot_sketches").select(
        "report_date", "grid_lat", "grid_lon",
        F.hll_sketch_estimate("trips_sketch").cast("long").alias("ride_count"),
        speed_km(F.col("speed_cents")).alias("total_km"))


def late_readings(telemetry: DataFrame) -> DataFrame:
    """Readings that missed their UTC day's nightly run, per day, and when the last of them came."""
    return (telemetry.filter(F.col("ts").isNotNull() & arrived_late())
            .groupBy(utc_date("ts").alias("report_date"))
            .agg(F.count("*").alias("late_count"), F.count("trip_id").alias("riding_late_count"),
                 F.max("ingested_at").alias("last_arrival")))


def merge_late_readings(store: FleetStore, delta: DataFrame, run: str, batch_id: int) -> None:
    """Add one batch's counts to the stored days it touches; a replayed batch changes nothing."""
    measures = LATE_READINGS.fieldNames()[1:]
    stored = store.read("late_readings").select("report_date", F.struct(*measures).alias("old"))
    applied = F.coalesce((F.col("old.last_run") == run) & (F.col("old.last_batch") == batch_id), F.lit(False))

    def total(count: str) -> Column:
        old = F.coalesce(F.col(f"old.{count}"), F.lit(0))
        return (old + F.when(applied, 0).otherwise(F.col(count))).alias(count)

    merged = delta.join(stored, "report_date", "left").select(
        "report_date", total("late_count"), total("riding_late_count"),
        F.greatest("old.last_arrival", "last_arrival").alias("last_arrival"),
        F.lit(run).alias("last_run"), F.lit(batch_id).cast("long").alias("last_batch"))
    store.overwrite_partitions("late_readings", merged)


def start_late_readings(telemetry: DataFrame, store: FleetStore, checkpoint: str,
                        available_now: bool = False, processing_time: str = "1 second") -> StreamingQuery:
    """Keep the counts of late readings per day current, however old the readings are."""
    def merge(batch: DataFrame, run: str, batch_id: int) -> None:
        merge_late_readings(store, late_readings(batch), run, batch_id)

    return _start_merging(telemetry, store, checkpoint, merge, available_now, processing_time)


# Reference SQL (DuckDB) of the late readings once all input is read.
LATE_READINGS_SQL = """
WITH r AS (SELECT *, epoch_us(ts) // 86400000000 AS day_no FROM telemetry WHERE ts IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(day_no AS INTEGER) AS report_date, count(*)::BIGINT AS late_count,
       count(trip_id)::BIGINT AS riding_late_count, max(ingested_at) AS last_arrival
FROM r WHERE ingested_at IS NULL OR epoch_us(ingested_at) >= (day_no + 1) * 86400000000 + 7200000000
GROUP BY day_no
"""
