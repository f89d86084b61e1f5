"""Parse raw JSON and CSV telemetry messages with strict validation.

Spark's casts are lenient: they trim spaces and accept "99d" as a number and a date as a timestamp.
Each string is therefore validated against the exact format of its type before it is cast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import is_finite
from emberline.sources.tables import EVENT_COLUMNS
from emberline.sources.telemetry import is_event, rejection_reason

OK = "ok"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"

_NUMBER_PATTERNS = {
    "bigint": r"[-+]?\d+",
    "double": r"[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?",
}

# An ISO 8601 calendar date and time of day with a zone, in the extended or the basic format.
_TIMESTAMP_PATTERN = (
    r"\A(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)T(?<hour>\d\d)"
    r"(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?<zone>Z|[-+]\d\d(?::?\d\d)?)\z"
)
_TIMESTAMP_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${zone}"
)

# The JSON parser ignores trailing content, so each body is wrapped in an envelope that must parse
# to its last field. Content that injects envelope fields is caught by also parsing the body as a
# single-element array. The parser coerces any value to STRING, whereas VARIANT preserves its type.
_ENVELOPE_SCHEMA = """
    message STRUCT<seq: BIGINT, rack_id: BIGINT, ts: STRING, kind: VARIANT,
                   temperature: DOUBLE, voltage: DOUBLE>,
    closed BOOLEAN, corrupt STRING
"""
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_messages(lines: DataFrame) -> DataFrame:
    """Add `status`, `reason` (null for valid rows) and event columns (null for invalid rows)."""
    is_json, is_csv = (
        F.col("line_format").eqNullSafe(name) for name in ("json", "csv")
    )
    envelope = F.concat(F.lit('{"message":'), "body", F.lit(',"closed":true}'))
    csv_fields = F.transform(
        F.split("body", ","), lambda field: F.nullif(field, F.lit(""))
    )
    parsed = lines.withColumns(
        {
            "_json": F.when(
                is_json, F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
            ),
            "_cells": F.when(is_csv, csv_fields),
        }
    )
    message = F.col("_json.message")
    is_object = (
        F.col("_json.closed") & F.col("_json.corrupt").isNull() & message.isNotNull()
    )
    is_object &= F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    is_parseable = F.coalesce(
        F.array_size("_cells") == len(EVENT_COLUMNS), is_object, F.lit(False)
    )

    parse_error = F.when(~is_json & ~is_csv, "unknown format")
    parse_error = parse_error.when(~is_parseable, "unreadable or mistyped body")
    for name in EVENT_COLUMNS:
        json_field = message[name].cast("string") if name == "kind" else message[name]
        is_present = json_field.isNotNull() | _get_csv_field(name).isNotNull()
        parse_error = parse_error.when(
            F.col(name).isNull() & is_present, f"invalid {name}"
        )
    validated = parsed.withColumns(_extract_typed_fields(message)).withColumn(
        "_flaw", parse_error
    )

    is_ok = F.col("_flaw").isNull() & is_event()
    status = (
        F.when(is_ok, OK).when(F.col("_flaw").isNull(), INCOMPLETE).otherwise(MALFORMED)
    )
    return validated.select(
        *lines.columns,
        status.alias("status"),
        F.coalesce("_flaw", rejection_reason()).alias("reason"),
        *[F.when(is_ok, F.col(name)).alias(name) for name in EVENT_COLUMNS],
    )


def _extract_typed_fields(message: Column) -> dict[str, Column]:
    """Extract each field from the JSON or CSV body. Missing or mistyped values become null."""

    def parse_integer(name: str) -> Column:
        return F.coalesce(message[name], _parse_number(_get_csv_field(name), "bigint"))

    def parse_measure(name: str) -> Column:
        number = F.coalesce(
            message[name], _parse_number(_get_csv_field(name), "double")
        )
        return F.when(is_finite(number), number)

    kind = F.when(
        F.schema_of_variant(message["kind"]) == "STRING", message["kind"].cast("string")
    )
    return {
        "seq": parse_integer("seq"),
        "rack_id": parse_integer("rack_id"),
        "ts": _parse_timestamp(F.coalesce(message["ts"], _get_csv_field("ts"))),
        "kind": F.coalesce(kind, _get_csv_field("kind")),
        "temperature": parse_measure("temperature"),
        "voltage": parse_measure("voltage"),
    }


def _get_csv_field(name: str) -> Column:
    return F.get("_cells", EVENT_COLUMNS.index(name))


def _parse_number(text: Column, data_type: str) -> Column:
    return F.when(
        text.rlike(rf"\A(?:{_NUMBER_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )


def _parse_timestamp(text: Column) -> Column:
    """Normalize ISO 8601 text to a format Spark accepts and cast it. Other text becomes null."""
    normalized = F.regexp_replace(
        text, f"{_TIMESTAMP_PATTERN}|(?s).+", _TIMESTAMP_REPLACEMENT
    )
    with_minutes = F.replace(normalized, F.lit("::"), F.lit(":00:"))
    return F.replace(with_minutes, F.lit(":."), F.lit(":00.")).try_cast("timestamp")
