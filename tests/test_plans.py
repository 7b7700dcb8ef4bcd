"""Physical plans: no Python UDF or Cartesian product, day filters at the scan,
and results that do not depend on how the input is partitioned."""

import datetime as dt

import pytest

from ridegrid.functions.scalar import report_day
from ridegrid.operators import rollups
from ridegrid.plans import folder_jobs as jobs
from ridegrid.sources.tables import read_table
from tests.support import data_dir, spark_rows

BATCH = ["ingest_stats", "routing_reconciliation", "completeness_check", "consistency_check",
         "geo_validity_check", "late_arrival_report", "reject_summary", "data_quality_report",
         "recent_alerts", "alert_map_points", "alert_histogram", "alert_type_share",
         "alert_dashboard", "enforce_schema", "read_log_lines", "extract_routing_fields",
         "route_alerts", "wire_to_row", "load_by_name", "trip_summaries", "whole_trip_summaries",
         "trip_day_parts", "hotspot_cells", "hotspots_range", "revenue_by_day",
         "revenue_whole_trip", "filter_report_day", "filter_riding", "shared_trip_id_check",
         "alert_documents", "telemetry_index_documents", "row_to_wire", "dedupe_alert_index",
         "revenue_reconciliation", "hotspot_reconciliation"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not [f for f in FORBIDDEN if f in text]


@pytest.mark.parametrize("name", ["trip_summaries", "hotspot_cells", "filter_report_day",
                                  "hotspot_reconciliation"])
def test_day_bounds_reach_the_scan(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts," in text and "LessThan(ts," in text


def test_results_do_not_depend_on_partitioning(spark):
    telemetry = read_table(spark, data_dir("odd"), "telemetry")
    for op in (rollups.whole_trip_summaries, rollups.hotspots_range, rollups.revenue_whole_trip,
               rollups.trip_day_parts):
        one = spark_rows(op(telemetry.coalesce(1)))
        many = spark_rows(op(telemetry.repartition(7, "scooter_id")))
        assert one == many


def test_report_day_is_the_previous_utc_day():
    assert report_day("2026-03-03T02:00:00+00:00") == dt.date(2026, 3, 2)
    assert report_day("2026-03-03T01:00:00+03:00") == dt.date(2026, 3, 1)
