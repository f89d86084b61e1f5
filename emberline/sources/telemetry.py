"""Convert raw telemetry rows into per-rack events and readings.

Rows with the same `seq` are duplicates of one event. An event requires a rack ID and a timestamp.
Its kind and measures are unconstrained, because even an unreadable event makes the events on
either side of it non-consecutive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import POWER, TEMPERATURE, is_finite, is_kind
from emberline.operators.timeline import Timeline

RACK = ("rack_id",)
EVENT_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("arrived_at", "seq")


def is_event() -> Column:
    """Check whether a row has the `rack_id`, `ts` and `seq` needed to order it in a timeline."""
    return (
        F.col("rack_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("seq").isNotNull()
    )


def is_reading() -> Column:
    """Check whether a row is a temperature event with a finite temperature."""
    return is_event() & is_kind(TEMPERATURE) & is_finite("temperature")


def is_heartbeat() -> Column:
    """Check whether a row is a heartbeat, meaning all rows before its `arrived_at` were sent."""
    return F.col("seq").isNull() & F.col("rack_id").isNull()


def rejection_reason() -> Column:
    """Return the reason a row is not a valid event, or null if it is valid."""
    required_columns = [*RACK, *EVENT_ORDER]
    return F.coalesce(
        *[F.when(F.col(name).isNull(), f"missing {name}") for name in required_columns]
    )


def get_rejected_rows(telemetry: DataFrame) -> DataFrame:
    """Return rows that are neither events nor heartbeats, with their rejection `reason`."""
    return telemetry.where(~is_event() & ~is_heartbeat()).withColumn(
        "reason", rejection_reason()
    )


def deduplicate_events(telemetry: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `seq` and `columns` once per event, deduplicating map-side before the shuffle."""
    return telemetry.where(is_event()).select("seq", *columns).distinct()


def event_timeline(telemetry: DataFrame, *payload: Column | str) -> Timeline:
    """Build a per-rack timeline of all events by event time, breaking ties by arrival order."""
    events = telemetry.where(is_event()).select(*RACK, *EVENT_ORDER, *payload)
    return Timeline.of(events, RACK, EVENT_ORDER, has_copies=True)


def reading_timeline(telemetry: DataFrame) -> Timeline:
    """Build a per-rack timeline of finite temperature readings, ignoring all other events."""
    return event_timeline(telemetry.where(is_reading()), "temperature")


def fill_arrival_from_file_time(telemetry: DataFrame) -> DataFrame:
    """Fill null `arrived_at` values with the source file's modification time."""
    modified_at = telemetry.metadataColumn("_metadata")["file_modification_time"]
    return telemetry.withColumn("arrived_at", F.coalesce("arrived_at", modified_at))


def use_arrival_as_event_time(telemetry: DataFrame) -> DataFrame:
    """Replace the event time reported by the rack with the row's arrival time."""
    return telemetry.withColumn("ts", F.col("arrived_at"))


def nullify_mismatched_measures(telemetry: DataFrame) -> DataFrame:
    """Set measures that do not match the event's kind to null."""
    return telemetry.withColumns(
        {
            "temperature": F.when(is_kind(TEMPERATURE), F.col("temperature")),
            "voltage": F.when(is_kind(POWER), F.col("voltage")),
        }
    )
