"""Working off a backlog in bounded batches, and merging small files, both also after a failure."""

import pytest
from pyspark.sql import functions as F

from ridegrid.plans import compact
from ridegrid.schemas import WIRE_LINES
from ridegrid.session import new_work_dir
from ridegrid.sources.tables import FleetStore, read_table, table_stream
from tests.rows import alert, alerts, reading, telemetry
from tests.support import data_dir, spark_rows
from tests.test_edge_cases import GOOD


def _waiting(spark):
    """Made-up log lines: events repeated within and across batches of 3 lines, stored ones, bad ones and a copy."""
    bad = GOOD.replace('"e1"', '"e2"').replace("2026-", "x")
    lines = [bad, GOOD, GOOD,
             GOOD.replace('"e1"', '"e2"'), GOOD.replace('"e1"', '"stored"'), "[1]",
             GOOD, GOOD.replace('"e1"', '"e2"'), GOOD.replace('"e1"', '"alerted"')]
    rows = [("a", n, line) for n, line in enumerate(lines, 1)]
    # Line 6 comes twice, where two batches meet.
    return spark.createDataFrame(rows[:6] + rows[5:], WIRE_LINES)


def _store_with_events(spark, purpose):
    store = FleetStore(spark, new_work_dir(spark, purpose))
    store.append("telemetry", telemetry(spark, [reading("stored", "2026-03-01T00:00:00+00:00")]))
    store.append("alerts", alerts(spark, [alert("alerted", "2026-03-01T00:00:00+00:00")]))
    return store


def _keys(store):
    return (sorted(r.event_id for r in store.read("telemetry").collect()), sorted(r.event_id for r in store.read("alerts").collect()),
            sorted(r.line_no for r in store.read("rejects").collect()))


LOADED = (["alerted", "e1", "e2", "stored"], ["alerted", "e1", "e2"], [1, 6])


def test_a_table_streams_in_batches_of_bounded_size(spark):
    folder = new_work_dir(spark, "bounded")
    read_table(spark, data_dir("sf0.001"), "alerts").repartition(4).write.parquet(f"{folder}/alerts.parquet")
    query = (table_stream(spark, folder, "alerts", max_bytes_per_batch=1).writeStream.format("noop")
             .option("checkpointLocation", new_work_dir(spark, "bounded-progress")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 4


def _files(store):
    return {r[0] for r in store.read("telemetry", with_partition=True).select("_metadata.file_path").distinct().collect()}


def test_small_files_are_merged_without_losing_a_reading(spark, monkeypatch):
    telemetry = read_table(spark, data_dir("odd"), "telemetry")
    store = FleetStore(spark, new_work_dir(spark, "compact-test"))
    store.append("telemetry", telemetry.repartition(6))
    before, stage = _files(store), new_work_dir(spark, "compact-stage")

    # The run ends after the check, before the merged files take their place.
    def fail(*_):
        raise OSError("cut short")

    with monkeypatch.context() as broken:
        broken.setattr(FleetStore, "overwrite_partitions", fail)
        with pytest.raises(OSError):
            compact.compact_days(store, "telemetry", stage)
    assert _files(store) == before
    report = compact.compact_days(store, "telemetry", stage).collect()
    assert all(r.files_after == 1 <= r.files_before for r in report) and max(r.files_before for r in report) > 1
    assert spark_rows(store.read("telemetry")) == spark_rows(telemetry)
    merged = _files(store)
    compact.compact_days(store, "telemetry", new_work_dir(spark, "compact-stage"))
    assert _files(store) == merged


def test_large_days_end_in_several_even_files(spark):
    telemetry = read_table(spark, data_dir("sf0.01"), "telemetry")
    store = FleetStore(spark, new_work_dir(spark, "compact-large"))
    store.append("telemetry", telemetry.repartition(40))
    report = compact.compact_days(store, "telemetry", new_work_dir(spark, "compact-stage"), full_bytes=100_000).collect()
    assert all(1 < r.files_after < r.files_before for r in report)
    per_file = store.read("telemetry", with_partition=True).groupBy("event_date", "_metadata.file_path").count()
    spread = per_file.groupBy("event_date").agg((F.min("count") / F.max("count")).alias("evenness")).collect()
    assert min(r.evenness for r in spread) > 0.5 and store.read("telemetry").count() == telemetry.count()
