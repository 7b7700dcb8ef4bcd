"""Raw-line jobs against a brute-force Python reading of the same lines."""

import datetime as dt

import duckdb
import numpy as np
import pytest

from ridegrid.plans import folder_jobs as jobs
from tests import wire_oracle as W
from tests.support import canon_rows, data_dir, spark_rows

NOW = dt.datetime(2026, 3, 16, 6, 0)
FOLDERS = ["sf0.01", "odd"]


def lines(folder):
    return duckdb.sql(f"SELECT file_name, line_no, line FROM "
                      f"read_parquet('{data_dir(folder)}/wire_lines.parquet')").fetchall()


def valid(folder):
    out = []
    for f, n, line in lines(folder):
        if W.blank(line):
            continue
        obj = W.parse(line)
        if W.reason(obj) is None:
            out.append((f, n, obj))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_bad_lines(spark, folder):
    want = [(line, W.reason(W.parse(line)), NOW) for _, _, line in lines(folder)
            if not W.blank(line) and W.reason(W.parse(line))]
    assert want, "the data should hold bad lines"
    assert spark_rows(jobs.reject_bad_lines(spark, data_dir(folder))) == canon_rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_summary(spark, folder):
    counts = {}
    for f, _, line in lines(folder):
        if not W.blank(line):
            r = W.reason(W.parse(line))
            if r:
                counts[(f, r)] = counts.get((f, r), 0) + 1
    want = [(f, r, n) for (f, r), n in counts.items()]
    assert spark_rows(jobs.reject_summary(spark, data_dir(folder))) == canon_rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_enforce_schema(spark, folder):
    want = [W.reading(obj) + (NOW,) for _, _, obj in valid(folder)]
    assert spark_rows(jobs.enforce_schema(spark, data_dir(folder))) == canon_rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_by_name_matches_exact_names(spark, folder):
    want = [W.reading(obj) + (NOW,) for _, _, obj in valid(folder)]
    assert spark_rows(jobs.load_by_name(spark, data_dir(folder))) == canon_rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_wire_to_row(spark, folder):
    want = [W.reading(obj, default_gps_valid=False)
            for _, _, line in lines(folder) if (obj := W.parse(line)) is not None]
    assert spark_rows(jobs.wire_to_row(spark, data_dir(folder))) == canon_rows(want)


def _fields(folder):
    out = []
    for _, _, line in lines(folder):
        obj = W.parse(line)
        if obj is not None:
            out.append((line, *[W.text(obj.get(k)) or "" for k in
                                ("event_id", "anomaly_type", "fault_code")]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_and_route(spark, folder):
    fields = _fields(folder)
    d = data_dir(folder)
    assert spark_rows(jobs.extract_routing_fields(spark, d)) == canon_rows(fields)
    routed = [r for r in fields if W.is_set(r[2])]
    assert spark_rows(jobs.route_alerts(spark, d)) == canon_rows(routed)
    two_way = [r + ("alert" if W.is_set(r[2]) or W.is_set(r[3]) else "normal",) for r in fields]
    assert spark_rows(jobs.route_two_way(spark, d)) == canon_rows(two_way)


def f32(v):
    return None if v is None else float(np.float32(float(v)))


def _doc(row):
    eid, sid, ts, lat, lon, sp, bat, odo, trip, gps, fault, anomaly = row[:12]
    loc = {"lat": lat, "lon": lon} if lat is not None and lon is not None else None
    return (eid, sid, ts, loc, lat, lon, f32(sp), f32(bat), f32(odo), trip, gps, fault, anomaly)


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_and_index_documents(spark, folder):
    rows = [W.reading(obj) for _, _, obj in valid(folder)]
    d = data_dir(folder)
    assert spark_rows(jobs.telemetry_index_documents(spark, d)) == canon_rows([_doc(r) for r in rows])
    alerts = [_doc(r) for r in rows if W.is_set(r[11])]
    assert spark_rows(jobs.alert_documents(spark, d)) == canon_rows(alerts)


def _stored_ids(folder):
    return {r[0] for r in duckdb.sql(f"SELECT event_id FROM read_parquet("
                                     f"'{data_dir(folder)}/telemetry.parquet')").fetchall()}


def _new_readings(folder):
    first = {}
    for f, n, obj in sorted(valid(folder), key=lambda x: (x[0], x[1])):
        eid = W.text(obj["event_id"])
        if eid not in first:
            first[eid] = W.reading(obj) + (NOW,)
    stored = _stored_ids(folder)
    return [r for eid, r in first.items() if eid not in stored]


@pytest.mark.parametrize("folder", FOLDERS)
def test_insert_new_readings(spark, folder):
    want = _new_readings(folder)
    assert want, "the log should hold readings not yet stored"
    assert spark_rows(jobs.insert_new_readings(spark, data_dir(folder))) == canon_rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_log_files(spark, folder):
    d = data_dir(folder)
    stored = duckdb.sql(f"SELECT * FROM read_parquet('{d}/telemetry.parquet')").fetchall()
    want = canon_rows(stored) + canon_rows(_new_readings(folder))
    assert spark_rows(jobs.ingest_log_files(spark, d)) == sorted(want, key=repr)
