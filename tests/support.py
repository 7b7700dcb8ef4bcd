"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["telemetry", "wire_lines", "alerts", "trips", "daily_hotspots", "daily_revenue",
          "alert_arrivals"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(dir_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{dir_path}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(Decimal(v)))
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return ("s", tuple((k, _canon(x)) for k, x in v.items()))
    return ("t", str(v))


def canon_rows(rows, columns=None):
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            d = r.asDict(recursive=False)
            vals = [d[c] for c in columns] if columns else list(d.values())
        else:
            vals = list(r)
        out.append(tuple(_canon(v) for v in vals))
    return sorted(out, key=repr)


def spark_rows(df):
    return canon_rows(df.collect(), df.columns)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return canon_rows([tuple(r[i] for i in idx) for r in rel.fetchall()])


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = canon_rows(df.collect(), columns)
    want = duck_rows(con, sql, columns)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} sql={len(want)}\n"
            f"only in sql: {missing}\nonly in spark: {extra}")
