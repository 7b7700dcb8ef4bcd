"""Streams against their batch equivalents and reference results."""

import duckdb
import pytest

from ridegrid.plans import folder_jobs as jobs
from tests import wire_oracle as W
from tests.support import assert_same, canon_rows, data_dir, duck, spark_rows
from tests.test_wire_lines import _doc, lines

FOLDER = "sf0.01"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dual_write_equals_batch_ingest(spark, folder):
    d = data_dir(folder)
    assert spark_rows(jobs.stream_dual_write(spark, d)) == spark_rows(jobs.ingest_log_files(spark, d))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alert_routing_adds_each_new_labelled_event_once(spark, folder):
    d = data_dir(folder)
    stored = {r[0] for r in duckdb.sql(
        f"SELECT event_id FROM read_parquet('{d}/alerts.parquet')").fetchall()}
    first = {}
    for f, n, line in sorted(lines(folder), key=lambda x: (x[0], x[1])):
        if W.blank(line):
            continue
        obj = W.parse(line)
        if W.reason(obj) is None and W.is_set(obj.get("anomaly_type")):
            eid = W.text(obj["event_id"])
            if eid not in first and eid not in stored:
                first[eid] = _doc(W.reading(obj))
    assert first
    assert spark_rows(jobs.stream_alert_routing(spark, d)) == canon_rows(first.values())


def test_alert_counts(spark):
    d = data_dir(FOLDER)
    sql = """SELECT to_timestamp((epoch_us("timestamp") // 30000000) * 30) AS bucket_start,
                    anomaly_type, count(*)::BIGINT AS alert_count
             FROM alerts WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""
    assert_same(jobs.stream_alert_counts(spark, d), duck(d), sql)


def test_hotspots_approx_within_five_percent(spark):
    d = data_dir(FOLDER)
    exact = {(r.report_date, r.grid_lat, r.grid_lon): r
             for r in jobs.hotspots_range(spark, d).collect()}
    approx = {(r.report_date, r.grid_lat, r.grid_lon): r
              for r in jobs.stream_hotspots_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k].ride_count - exact[k].ride_count) <= 0.05 * exact[k].ride_count
                for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(approx[k].total_km == exact[k].total_km for k in exact)


def test_export_reads_back_as_wire_records(spark):
    d = data_dir(FOLDER)
    assert spark_rows(jobs.export_wire_jsonl(spark, d)) == spark_rows(jobs.row_to_wire(spark, d))


def test_table_stream_reads_a_folder_table(spark):
    from ridegrid.session import new_work_dir
    from ridegrid.sources.tables import read_table, table_stream

    d = data_dir(FOLDER)
    folder = new_work_dir(spark, "folder-table")
    read_table(spark, d, "alerts").repartition(3).write.parquet(f"{folder}/alerts.parquet")
    query = (table_stream(spark, folder, "alerts").writeStream.format("memory")
             .queryName("folder_table_alerts").trigger(availableNow=True)
             .option("checkpointLocation", new_work_dir(spark, "ck")).start())
    query.awaitTermination()
    assert spark.table("folder_table_alerts").count() == read_table(spark, d, "alerts").count()
