"""Format events as console lines, and parse captured lines back into events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import POWER, TEMPERATURE, measure_for_kind
from emberline.functions.printing import POWER_EVENT, TEMPERATURE_EVENT, format_event
from emberline.sources.telemetry import nullify_mismatched_measures

# Matches a full line: an optional worker prefix like "7> ", the event name, rack ID and measure.
_CONSOLE_EVENT_PATTERN = (
    rf"\A *(?:[0-9]+> )?({TEMPERATURE_EVENT}|{POWER_EVENT})"
    r"\((-?[0-9]+), (NaN|-?[0-9]+(?:\.[0-9]+)?(?:E[-+]?[0-9]+)?)\) *\z"
)


def format_console_lines(telemetry: DataFrame) -> DataFrame:
    """Return `seq` and a formatted `line` per distinct row with a rack and its kind's measure."""
    printable = telemetry.where(
        F.col("rack_id").isNotNull() & measure_for_kind().isNotNull()
    )
    return printable.dropDuplicates(["seq", "kind"]).select(
        "seq", format_event().alias("line")
    )


def parse_console_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a telemetry row, keeping `body`. `rack_id` is null for non-event lines.

    Printed events have no timestamp, so `logged_at` and `line_id` are used as `ts` and `seq`.
    """
    event_name, rack_id, measure = (
        F.regexp_extract("body", _CONSOLE_EVENT_PATTERN, group) for group in (1, 2, 3)
    )
    kind = F.when(event_name == TEMPERATURE_EVENT, TEMPERATURE).when(
        event_name == POWER_EVENT, POWER
    )
    parsed = lines.select(
        F.col("line_id").alias("seq"),
        rack_id.try_cast("long").alias("rack_id"),
        F.col("logged_at").alias("ts"),
        kind.alias("kind"),
        measure.try_cast("double").alias("temperature"),
        measure.try_cast("double").alias("voltage"),
        "body",
    )
    return nullify_mismatched_measures(parsed)
