"""The printed form of events, warnings and alerts, such as `TemperatureWarning(3, 105.0)`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.conditions import (
    POWER,
    TEMPERATURE,
    is_finite,
    is_kind,
    measure_for_kind,
)

# Record type names used in formatted output.
TEMPERATURE_EVENT = "TemperatureEvent"
POWER_EVENT = "PowerEvent"
TEMPERATURE_WARNING = "TemperatureWarning"
TEMPERATURE_ALERT = "TemperatureAlert"


def format_number(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip, such as 100.0, 5.0E-4 or 1.0E7.

    A string cast does this, except that Java before version 19 adds redundant digits to some
    numbers in scientific notation. For those, shorter representations are tried first.
    """
    cast_string = value.cast("string")
    is_scientific = is_finite(value) & (value != 0) & ~F.abs(value).between(1e-3, 1e7)
    return F.when(
        is_scientific, F.coalesce(_format_shortest(value), cast_string)
    ).otherwise(cast_string)


def _format_shortest(value: Column) -> Column:
    def format_scientific(precision: Column) -> Column:
        return F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("E")), value
        )

    candidates = F.transform(F.sequence(F.lit(1), F.lit(16)), format_scientific)
    shortest = F.get(
        F.filter(candidates, lambda text: text.try_cast("double") == value), 0
    )
    return F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")


def format_event() -> Column:
    """Format a temperature or power event, returning null if its rack ID or measure is missing."""
    record_type = F.when(is_kind(TEMPERATURE), TEMPERATURE_EVENT).when(
        is_kind(POWER), POWER_EVENT
    )
    return _format_record(record_type, measure_for_kind())


def format_warning() -> Column:
    """Format a warning as a string."""
    return _format_record(F.lit(TEMPERATURE_WARNING), F.col("average_temperature"))


def format_alert() -> Column:
    """Format an alert as a string."""
    return _format_record(F.lit(TEMPERATURE_ALERT))


def _format_record(record_type: Column, measure: Column | None = None) -> Column:
    measure_parts = [] if measure is None else [F.lit(", "), format_number(measure)]
    return F.concat(
        record_type,
        F.lit("("),
        F.col("rack_id").cast("string"),
        *measure_parts,
        F.lit(")")
    )
