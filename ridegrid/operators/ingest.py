"""Raw log lines -> routed records, typed readings and rejects.

Every function takes a DataFrame of raw lines with columns ``file_name``,
``line_no`` and ``line`` (the landed JSONL files, one row per line) and is a
narrow, per-row plan, except ``earliest_per_event``, which shuffles on
``event_id`` only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions import wire
from ridegrid.functions.scalar import instant, is_blank, is_set
from ridegrid.schemas import TELEMETRY_COLUMNS

REASON = "_reason"
ORDER_COLUMNS = ["file_name", "line_no"]


def read_log_lines(wire_lines: DataFrame) -> DataFrame:
    """Non-blank lines with their file and line number; a trailing CR is removed."""
    return (wire_lines
            .filter(~is_blank("line"))
            .select("file_name", "line_no",
                    F.regexp_replace("line", r"\r$", "").alias("line")))


def parsed_lines(wire_lines: DataFrame) -> DataFrame:
    """Lines that are a single JSON object, with the parsed record ``_rec``."""
    return wire.with_record(wire_lines).filter(F.col(wire.RECORD).isNotNull())


def extract_routing_fields(wire_lines: DataFrame) -> DataFrame:
    """Raw line plus event id, anomaly label and fault code as text.

    JSON null or an absent key gives '' (as the alert router's attributes do).
    """
    return parsed_lines(wire_lines).select(
        F.col("line").alias("raw"),
        *[F.coalesce(wire.text_of(name), F.lit("")).alias(name)
          for name in ("event_id", "anomaly_type", "fault_code")])


def route_alerts(fields: DataFrame) -> DataFrame:
    """Keep records whose anomaly label is set; the fault code is ignored."""
    return fields.filter(is_set("anomaly_type"))


def route_two_way(fields: DataFrame) -> DataFrame:
    """Label each record 'alert' (label or fault code set) or 'normal'."""
    alert = is_set("anomaly_type") | is_set("fault_code")
    return fields.withColumn("route", F.when(alert, "alert").otherwise("normal"))


def wire_to_row(wire_lines: DataFrame) -> DataFrame:
    """Each parseable record's 13 wire fields as the 12 reading columns.

    No validation: unreadable times and bad numbers become null, and an
    absent gps_valid stays null.
    """
    return parsed_lines(wire_lines).select(
        *wire.reading_columns(default_gps_valid=False))


def checked_lines(wire_lines: DataFrame) -> DataFrame:
    """Non-blank lines with the parsed record and the reject reason (null = valid)."""
    return (wire.with_record(wire_lines.filter(~is_blank("line")))
            .withColumn(REASON, wire.reject_reason()))


def rejects_of(checked: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Rejected lines: raw text, reason and the load time."""
    return (checked.filter(F.col(REASON).isNotNull())
            .select(F.col("line").alias("raw"), F.col(REASON).alias("reason"),
                    instant(now).alias("ingested_at")))


def readings_of(checked: DataFrame, now: dt.datetime | str,
                keep_order: bool = False) -> DataFrame:
    """Valid lines typed as stored readings (gps_valid defaults to true)."""
    extra = [F.col(c) for c in ORDER_COLUMNS] if keep_order else []
    return (checked.filter(F.col(REASON).isNull())
            .select(*wire.reading_columns(default_gps_valid=True),
                    instant(now).alias("ingested_at"), *extra))


def reject_bad_lines(wire_lines: DataFrame, now: dt.datetime | str) -> DataFrame:
    return rejects_of(checked_lines(wire_lines), now)


def enforce_schema(wire_lines: DataFrame, now: dt.datetime | str) -> DataFrame:
    return readings_of(checked_lines(wire_lines), now)


def _normalised(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "_", ""))


def load_by_name(wire_lines: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Valid lines loaded by normalised field name (case and '_' ignored).

    Key ``timestamp`` feeds ``ts``; unknown keys are skipped; a column with
    no key is null, except gps_valid (true) and ingested_at (now).
    """
    columns = TELEMETRY_COLUMNS
    checked = checked_lines(wire_lines).filter(F.col(REASON).isNull())
    entries = F.map_entries(F.try_variant_get(F.col(wire.RECORD), "$", "map<string,variant>"))

    def value_for(column: str) -> Column:
        names = {column.replace("_", "").lower()}
        if column == "ts":
            names.add("timestamp")
        hits = F.filter(entries, lambda e: _normalised(e["key"]).isin(*sorted(names)))
        return F.try_element_at(hits, F.lit(1))["value"]

    cols = []
    for column in columns:
        v = value_for(column)
        if column == "ingested_at":
            typed = F.when(v.isNull(), instant(now)).otherwise(wire.value_instant(v))
        elif column == "ts":
            typed = wire.value_instant(v)
        elif column in wire.NUMBER_FIELDS:
            typed = wire.value_number(v, wire.NUMBER_FIELDS[column])
        elif column == "gps_valid":
            typed = F.when(v.isNull(), F.lit(True)).otherwise(wire.value_boolean(v))
        else:
            typed = wire.value_text(v)
        cols.append(typed.alias(column))
    return checked.select(*cols)


def earliest_per_event(readings: DataFrame) -> DataFrame:
    """One reading per event_id, with its ``file_name``: the earliest line (file name, then line number).

    A partial aggregate (``min_by``) rather than a sort, so an event repeated
    many times is combined map-side before the shuffle on event_id.
    """
    row = F.struct(*TELEMETRY_COLUMNS, "file_name")
    order = F.struct(*ORDER_COLUMNS)
    return (readings.groupBy("event_id")
            .agg(F.min_by(row, order).alias("_first"))
            .select("_first.*"))


# Reference SQL (DuckDB) of the line reader.
READ_LOG_LINES_SQL = r"""
SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line
FROM wire_lines WHERE regexp_matches(line, '\S')
"""
