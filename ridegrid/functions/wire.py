"""Parsing and validation of raw wire lines (one JSON reading per line).

Each line is parsed once into a Spark ``VARIANT``, which keeps JSON types,
so that a number can be told from a string holding a number, and an absent
key from an explicit ``null``. All checks are built-in expressions; no
Python runs per row.

Validation gives each rejected line exactly one reason, the first that
applies, in this order:

``not_json``       the line is not a single JSON object
``missing_field``  event_id, scooter_id or timestamp absent or null
``bad_time``       timestamp is not an ISO-8601 date-time
``bad_value``      a position or measure is not a number (or null), does not
                   fit its decimal after rounding, or gps_valid is not a boolean
``too_long``       scooter_id over 16 characters, fault_code or anomaly_type over 32
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.scalar import col_of
from ridegrid.schemas import MAX_CODE, MAX_SCOOTER_ID

REASON_NOT_JSON = "not_json"
REASON_MISSING_FIELD = "missing_field"
REASON_BAD_TIME = "bad_time"
REASON_BAD_VALUE = "bad_value"
REASON_TOO_LONG = "too_long"
REASONS = [REASON_NOT_JSON, REASON_MISSING_FIELD, REASON_BAD_TIME,
           REASON_BAD_VALUE, REASON_TOO_LONG]

STRING_FIELDS = ["event_id", "scooter_id", "trip_id", "fault_code", "anomaly_type"]
# Wire numbers and the stored type each one is cast to.
NUMBER_FIELDS = {
    "lat": "double",
    "lon": "double",
    "speed_kmh": "decimal(6,2)",
    "battery_pct": "decimal(5,2)",
    "odometer_km": "decimal(10,3)",
}
REQUIRED_FIELDS = ["event_id", "scooter_id", "timestamp"]

# ISO-8601 date-time: date, 'T' (or a space), hours and minutes, optional
# seconds and fraction, optional 'Z' or numeric offset (no offset means UTC).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

RECORD = "_rec"
FIELDS = "_f"
TYPES = "_t_"
VALUES = "_v_"
WIRE_KEYS = ["event_id", "scooter_id", "timestamp", "lat", "lon", "speed_kmh",
             "battery_pct", "odometer_km", "trip_id", "gps_valid", "fault_code", "anomaly_type"]
_FIELD_STRUCT = "struct<" + ", ".join(f"{k}: variant" for k in WIRE_KEYS) + ">"


def single_object(line: str | Column) -> Column:
    """The line parsed as a VARIANT when it is exactly one JSON object, else null.

    Spark's JSON parsers stop after the first complete value and ignore the
    rest of the text, so the line is parsed inside two different wrappers:
    ``[line]`` must give exactly one element, an object, and
    ``{"k": line}`` must parse too. Text after the object survives the array
    wrapper only if it starts with ``]``, which breaks the object wrapper.
    """
    text = col_of(line)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.variant_get(wrapped, "$[0]", "variant")
    alone = F.variant_get(wrapped, "$[1]", "variant").isNull()
    # Only text with an object's end before a "]" can hide more behind the array's end.
    in_object = (~text.rlike(r"\}\s*\]")
                 | F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull())
    looks_like_object = text.rlike(r"^\s*\{")
    return F.when(looks_like_object & alone & in_object, first)


def event_id_of(line: str | Column) -> Column:
    """The event id that a valid line has, without validating it; other lines may give one too."""
    return value_text(F.try_variant_get(F.try_parse_json(col_of(line)), "$.event_id", "variant"))


def with_record(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line once and type every known key once.

    Adds, as separate projections that later steps only reference:

    * ``_rec``: the record as a VARIANT (null when not a single object);
    * ``_f``: its known keys as a struct of VARIANTs (absent key -> null);
    * ``_t<key>``: the JSON type name of each key (VOID for an explicit null);
    * ``_v<key>``: each key typed as its stored column (null when the JSON
      type is wrong or the number does not fit).

    The reject reason and the typed reading are then cheap comparisons.
    Types and values are plain columns, not structs: the optimizer would
    inline a struct into every field access and repeat its work.
    """
    parsed = lines.withColumn(RECORD, single_object(line_col))
    fields = parsed.withColumn(FIELDS, F.try_variant_get(F.col(RECORD), "$", _FIELD_STRUCT))
    f = F.col(FIELDS)
    types = fields.select("*", *[F.schema_of_variant(f[k]).alias(TYPES + k) for k in WIRE_KEYS])
    typed = []
    for k in WIRE_KEYS:
        t = F.col(TYPES + k)
        if k == "timestamp":
            v = value_instant(f[k], t)
        elif k in NUMBER_FIELDS:
            v = value_number(f[k], NUMBER_FIELDS[k], t)
        elif k == "gps_valid":
            v = value_boolean(f[k], t)
        else:
            v = value_text(f[k])
        typed.append(v.alias(VALUES + k))
    return computed_once(types.select("*", *typed))


def computed_once(df: DataFrame) -> DataFrame:
    """Pass the rows through a generator so later filters stay above it.

    The optimizer pushes a filter down through projections by substituting
    their expressions into it, which would parse and type every line once
    for the filter and again for the output. Filters on generated columns
    are not pushed below the generator, so everything here runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def field(name: str) -> Column:
    """The VARIANT at a top-level key; SQL null when the key is absent."""
    return F.col(FIELDS)[name]


def type_of(name: str) -> Column:
    """Spark's name for the JSON type at a key (STRING, BIGINT, VOID, ...)."""
    return F.col(TYPES + name)


def is_present(name: str) -> Column:
    """Key present with a non-null value."""
    return F.coalesce(type_of(name) != "VOID", F.lit(False))


def _is_number_type(type_name: Column) -> Column:
    return F.coalesce(type_name.rlike(_NUMBER_TYPE), F.lit(False))


def value_text(v: Column) -> Column:
    """A VARIANT value as text (strings unchanged, JSON null -> null)."""
    return F.try_variant_get(v, "$", "string")


def parse_instant(text: Column) -> Column:
    """Instant of an ISO-8601 date-time; an offset is honoured, none means UTC."""
    iso = F.coalesce(text.rlike(ISO_DATE_TIME), F.lit(False))
    zoned = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(iso, zoned.try_cast("timestamp"))


def value_instant(v: Column, type_name: Column | None = None) -> Column:
    t = type_name if type_name is not None else F.schema_of_variant(v)
    return F.when(F.coalesce(t == "STRING", F.lit(False)), parse_instant(value_text(v)))


def value_number(v: Column, spark_type: str, type_name: Column | None = None) -> Column:
    """A JSON number cast to ``spark_type`` (half away from zero); else null."""
    t = type_name if type_name is not None else F.schema_of_variant(v)
    return F.when(_is_number_type(t), F.try_variant_get(v, "$", spark_type))


def value_boolean(v: Column, type_name: Column | None = None) -> Column:
    t = type_name if type_name is not None else F.schema_of_variant(v)
    return F.when(F.coalesce(t == "BOOLEAN", F.lit(False)), F.try_variant_get(v, "$", "boolean"))


def typed(name: str) -> Column:
    """The key typed as its stored column (see ``with_record``)."""
    return F.col(VALUES + name)


def text_of(name: str) -> Column:
    """The value at a key as text (strings unchanged, JSON null -> null)."""
    return typed(name)


def timestamp_of(name: str = "timestamp") -> Column:
    return typed(name)


def number_of(name: str, spark_type: str | None = None) -> Column:
    """A JSON number cast to its stored type, rounding half away from zero.

    Anything that is not a JSON number, or does not fit, gives null.
    """
    return typed(name)


def boolean_of(name: str) -> Column:
    return typed(name)


def reject_reason() -> Column:
    """The first rejection reason of a parsed line, or null when it is valid."""
    missing = ~(is_present("event_id") & is_present("scooter_id") & is_present("timestamp"))
    bad_time = timestamp_of("timestamp").isNull()
    bad_value = F.lit(False)
    for name in NUMBER_FIELDS:
        bad_value = bad_value | (is_present(name) & number_of(name).isNull())
    bad_value = bad_value | (is_present("gps_valid") & boolean_of("gps_valid").isNull())
    too_long = (
        F.coalesce(F.char_length(text_of("scooter_id")) > MAX_SCOOTER_ID, F.lit(False))
        | F.coalesce(F.char_length(text_of("fault_code")) > MAX_CODE, F.lit(False))
        | F.coalesce(F.char_length(text_of("anomaly_type")) > MAX_CODE, F.lit(False)))
    return (F.when(F.col(RECORD).isNull(), F.lit(REASON_NOT_JSON))
            .when(missing, F.lit(REASON_MISSING_FIELD))
            .when(bad_time, F.lit(REASON_BAD_TIME))
            .when(bad_value, F.lit(REASON_BAD_VALUE))
            .when(too_long, F.lit(REASON_TOO_LONG)))


def reading_columns(default_gps_valid: bool = True) -> list[Column]:
    """The 12 stored reading columns typed from a parsed wire record.

    ``default_gps_valid`` fills an absent ``gps_valid`` key with true (the
    stored column's default); without it an absent key gives null.
    """
    gps = boolean_of("gps_valid")
    if default_gps_valid:
        gps = F.when(field("gps_valid").isNull(), F.lit(True)).otherwise(gps)
    return [
        text_of("event_id").alias("event_id"),
        text_of("scooter_id").alias("scooter_id"),
        timestamp_of("timestamp").alias("ts"),
        number_of("lat").alias("lat"),
        number_of("lon").alias("lon"),
        number_of("speed_kmh").alias("speed_kmh"),
        number_of("battery_pct").alias("battery_pct"),
        number_of("odometer_km").alias("odometer_km"),
        text_of("trip_id").alias("trip_id"),
        gps.alias("gps_valid"),
        text_of("fault_code").alias("fault_code"),
        text_of("anomaly_type").alias("anomaly_type"),
    ]
