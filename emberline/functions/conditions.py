"""Row-level predicates and measures for telemetry events.

Spark orders NaN above every number, so each comparison excludes it explicitly. The predicates
never return null and can be negated safely.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.times import gap_us, to_micros

TEMPERATURE = "temperature"
POWER = "power"

# Inclusive thresholds for hot readings and voltage surges.
HOT_TEMPERATURE = 100.0
SURGE_VOLTAGE = 115.0

# Maximum delay between event time and gateway arrival for an event to count as on time.
ALLOWED_DELAY = timedelta(seconds=5)


def is_kind(kind: str) -> Column:
    """Return whether the event's kind exactly matches `kind`."""
    return F.col("kind").eqNullSafe(kind)


def is_finite(value: Column | str) -> Column:
    """Return whether `value` is finite (not null, NaN or infinite)."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def at_least(value: Column, bound: Column | float) -> Column:
    """Return `value >= bound`, or false if either is null or NaN."""
    return F.coalesce((value >= bound) & ~F.isnan(value), F.lit(False))


def below(value: Column, bound: Column | float) -> Column:
    """Return `value < bound`, or false if either is null or NaN."""
    return F.coalesce((value < bound) & ~F.isnan(F.lit(bound)), F.lit(False))


def is_hot(threshold: Column | float = HOT_TEMPERATURE) -> Column:
    """Return whether the event is a temperature reading at or above `threshold`."""
    return is_kind(TEMPERATURE) & at_least(F.col("temperature"), threshold)


def is_surge(threshold: float = SURGE_VOLTAGE) -> Column:
    """Return whether the event is a power reading with a voltage at or above `threshold`."""
    return is_kind(POWER) & at_least(F.col("voltage"), threshold)


def is_late(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Return whether the gateway arrival time is more than `allowed_delay` after the event time."""
    return F.coalesce(
        gap_us("ts", "arrived_at") > to_micros(allowed_delay), F.lit(False)
    )


def is_thermal() -> Column:
    """Return whether a shutdown was caused by overheating."""
    return F.col("cause").eqNullSafe("thermal")


def finite_temperature() -> Column:
    """Return the temperature of a temperature event if it is finite, otherwise null."""
    return F.when(is_kind(TEMPERATURE) & is_finite("temperature"), F.col("temperature"))


def finite_voltage() -> Column:
    """Return the voltage of a power event if it is finite, otherwise null."""
    return F.when(is_kind(POWER) & is_finite("voltage"), F.col("voltage"))


def measure_for_kind() -> Column:
    """Select temperature or voltage based on the event's kind, or null for unknown kinds."""
    return F.when(is_kind(TEMPERATURE), F.col("temperature")).when(
        is_kind(POWER), F.col("voltage")
    )


def pair_average(first: Column, second: Column) -> Column:
    """Return the unrounded mean of two readings."""
    return (first + second) / 2
