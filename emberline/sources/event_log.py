"""Map a log of user actions to the telemetry schema so that the monitor can run on it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import POWER, TEMPERATURE
from emberline.monitor import Rules
from emberline.operators.timeline import Timeline
from emberline.sources.telemetry import (
    EVENT_ORDER,
    RACK,
    is_event,
    nullify_mismatched_measures,
)

# Event types whose value is treated as a temperature.
TEMPERATURE_ACTIONS = ("click", "view", "error")

# Tuned for a few events per user per day, with values around 50.
EVENT_LOG_RULES = Rules(25.0, timedelta(hours=10), timedelta(hours=20))


def event_log_timeline(event_log: DataFrame) -> Timeline:
    """Build a timeline of user actions, treating each user as a rack.

    Event IDs are not unique, so `event_type` and `value` are additional tie-breakers.
    """
    kind = F.when(
        F.col("event_type").isin(*TEMPERATURE_ACTIONS), TEMPERATURE
    ).otherwise(POWER)
    telemetry = event_log.select(
        F.col("event_id").alias("seq"),
        F.col("user_id").alias("rack_id"),
        "ts",
        kind.alias("kind"),
        F.col("value").alias("temperature"),
        F.col("value").alias("voltage"),
        "event_type",
        "value",
    )
    events = nullify_mismatched_measures(telemetry).where(is_event())
    return Timeline.of(
        events, RACK, (*EVENT_ORDER, "event_type", "value"), has_copies=True
    )
