"""Time arithmetic in integer epoch microseconds, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import batched, pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Sentinel later than any valid date (year 11103), with headroom to add durations without overflow.
MAX_TIMESTAMP_US = 2**58


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def to_epoch_micros(dt: datetime) -> int:
    """Convert `dt` to epoch microseconds, treating naive datetimes as UTC."""
    return to_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - EPOCH)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for watermarks and time windows."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(value: datetime | int) -> Column:
    """Build a timestamp literal from a datetime or epoch microseconds."""
    return F.timestamp_micros(
        F.lit(value if isinstance(value, int) else to_epoch_micros(value))
    )


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def gap_us(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the microseconds elapsed from `start_ts` to `end_ts`."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def is_gap_below(
    start_ts: Column | str, end_ts: Column | str, bound: timedelta
) -> Column:
    """Return `end_ts - start_ts < bound`, or false if either timestamp is null."""
    return F.coalesce(gap_us(start_ts, end_ts) < to_micros(bound), F.lit(False))


def offset_us(ts: Column | str, period: timedelta) -> Column:
    """Return the microseconds elapsed since the start of the period containing `ts`."""
    return F.pmod(F.unix_micros(ts), F.lit(to_micros(period)))


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Truncate `ts` to the start of its epoch-aligned period."""
    return F.timestamp_micros(F.unix_micros(ts) - offset_us(ts, period))


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing `ts`, negative before the epoch."""
    return F.call_function(
        "div", F.unix_micros(ts) - offset_us(ts, period), F.lit(to_micros(period))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date of `ts` in UTC."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour_label(ts: Column | str) -> Column:
    """Format the UTC hour of `ts` as a partition label, such as `2025-06-14_23`."""
    hour = F.pmod(period_index(ts, HOUR), F.lit(24)).cast("string")
    return F.concat(utc_date(ts).cast("string"), F.lit("_"), F.lpad(hour, 2, "0"))


def list_hour_labels(start: datetime, end: datetime) -> list[str]:
    """List the partition labels of the UTC hours that overlap `[start, end)`."""
    first_hour = to_epoch_micros(start) // to_micros(HOUR)
    last_hour = (to_epoch_micros(end) - 1) // to_micros(HOUR)
    hour_starts = (EPOCH + hour * HOUR for hour in range(first_hour, last_hour + 1))
    return [f"{dt.date()}_{dt.hour:02d}" for dt in hour_starts]


def build_hour_range_filter(
    ts: str, hour_indices: Iterable[int], max_ranges: int = 32
) -> Column:
    """Build a pushdown predicate covering `hour_indices` so Parquet can skip row groups.

    The predicate uses at most `max_ranges` time ranges, excluding the largest gaps between hours.
    """
    hours = sorted(hour_indices)
    gaps = [
        (prev_hour + 1, next_hour)
        for prev_hour, next_hour in pairwise(hours)
        if next_hour > prev_hour + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    boundaries = sorted(
        [*hours[:1], *sum(largest_gaps, ()), *(hour + 1 for hour in hours[-1:])]
    )
    timestamps = [
        timestamp_literal(boundary * to_micros(HOUR)) for boundary in boundaries
    ]
    range_filters = [
        (F.col(ts) >= start) & (F.col(ts) < end)
        for start, end in batched(timestamps, 2)
    ]
    return reduce(or_, range_filters, F.lit(False))
