"""Incrementally update stored results for late-arriving and corrected events.

Adding or removing an event only affects results for the same rack within `rules.reach`. Time is
therefore split into per-rack buckets (cells), and only the cells a change can affect are
recomputed. A time range whose events are all new, such as the hour being loaded, skips the cell
lookup and is computed for all racks at once.
"""

import uuid
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    SECOND,
    build_hour_range_filter,
    to_epoch_micros,
    list_hour_labels,
    timestamp_literal,
    to_micros,
    period_index,
    shift_timestamp,
    utc_hour_label,
)
from emberline.jobs.fixes import apply_fixes, get_latest_fixes
from emberline.jobs.monitoring import build_result_records
from emberline.monitor import ALERT, ALERT_COLUMNS, DEFAULT_RULES, Rules
from emberline.sinks.results import DELETE, INSERT, ResultStore
from emberline.sinks.writing import add_to_folders, write_if_absent, write_unless_empty
from emberline.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA
from emberline.sources.telemetry import is_event, get_rejected_rows
from emberline.workspace import materialized, read_existing, scratch

# Wider cells mean fewer affected cells to track, but more recomputation around each change.
MIN_CELL = timedelta(minutes=5)

# Broadcast up to this many affected cells to avoid shuffling the stored events.
MAX_BROADCAST_CELLS = 500_000

_LOAD_PREFIX = "load-"

# Half-open interval [start, end).
TimeRange = tuple[datetime, datetime]

# Takes a mapping of hour index to partition label and returns at least those hours' events.
HourReader = Callable[[dict[int, str]], DataFrame]


def recompute_affected_results(
    store: ResultStore,
    name: str,
    changed_events: DataFrame,
    read_hours: HourReader,
    rules: Rules,
    changed_range: TimeRange | None = None,
) -> None:
    """Recompute the results that events at the (rack_id, ts) keys of `changed_events` can affect.

    All events within `changed_range` are treated as changed, for every rack, without being listed.
    `read_hours` returns the current events and is called only for the required hours.
    """
    width = max(rules.reach, MIN_CELL)
    join_keys = ["rack_id", "cell"]
    cell_indices = F.array(
        period_index("ts", width),
        period_index(shift_timestamp("ts", rules.reach), width),
    )
    affected_cells = materialized(
        changed_events.select(
            "rack_id", F.explode(cell_indices).alias("cell")
        ).distinct()
    )
    # The results in a cell also depend on events at the end of the previous cell.
    input_cells = affected_cells.withColumn(
        "cell", F.explode(F.array(F.col("cell") - 1, "cell"))
    )
    hours = _get_overlapping_hours(input_cells, width)
    cell_flags = affected_cells.withColumn("touched", F.lit(True))
    if affected_cells.count() <= MAX_BROADCAST_CELLS:
        input_cells, cell_flags = F.broadcast(input_cells), F.broadcast(cell_flags)

    in_input_range = in_result_range = F.lit(False)
    if changed_range:
        start = changed_range[0]
        end = changed_range[1] + rules.reach
        in_input_range, in_result_range = _in_time_range(
            start - rules.reach, end
        ), _in_time_range(start, end)
        first_hour = to_epoch_micros(start - rules.reach) // to_micros(HOUR)
        hours.update(enumerate(list_hour_labels(start - rules.reach, end), first_hour))

    def with_cell(df: DataFrame) -> DataFrame:
        return df.withColumn("cell", period_index("ts", width))

    def with_superseded_flag(records: DataFrame) -> DataFrame:
        is_superseded = in_result_range | F.col("touched")
        return (
            with_cell(records)
            .join(cell_flags, join_keys, "left")
            .withColumn("superseded", is_superseded)
        )

    events = read_hours(hours)
    cell_events = with_cell(events.where(~in_input_range)).join(
        input_cells, join_keys, "left_semi"
    )
    input_events = materialized(cell_events.drop("cell")).unionByName(
        events.where(in_input_range)
    )
    recomputed = with_superseded_flag(build_result_records(input_events, rules)).where(
        "superseded"
    )
    store.revise(name, with_superseded_flag(store.read(hours.values())), recomputed)


def load_hour(
    telemetry: DataFrame, output: str, run_end: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Ingest the rows that arrived in the hour before `run_end`, unless that run has completed.

    Events are appended to `events` under `output`, where later runs read their lookback data.
    """
    spark = telemetry.sparkSession
    store = ResultStore(spark, output)
    store.recover()
    name = _format_load_name(run_end)
    if name in store.revisions():
        return
    arrived_at = F.col("arrived_at")
    batch = telemetry.where(
        (arrived_at >= timestamp_literal(run_end - HOUR))
        & (arrived_at < timestamp_literal(run_end))
    )
    events = batch.where(is_event()).select(*EVENT_COLUMNS)
    write_if_absent(
        get_rejected_rows(batch).distinct(), f"{output}/quarantine/run={name}"
    )
    # Events from the current hour all go to one partition, so only the others need a shuffle.
    start = EPOCH + to_epoch_micros(run_end - HOUR) // to_micros(HOUR) * HOUR
    is_current = _in_time_range(start, start + HOUR)
    current_dir = f"hour={list_hour_labels(start, start + HOUR)[0]}/run={name}"
    write_unless_empty(events.where(is_current), f"{output}/events/{current_dir}")
    other_events = events.where(~is_current).withColumn("hour", utc_hour_label("ts"))
    appended_dirs = add_to_folders(
        other_events, "hour", f"{output}/events", f"run={name}"
    )

    def read_events(subdirs: list[str]) -> DataFrame:
        return read_existing(
            spark, EVENT_SCHEMA, *(f"{output}/events/{subdir}" for subdir in subdirs)
        )

    def read_hours(hours: dict[int, str]) -> DataFrame:
        return read_events([f"hour={label}" for label in hours.values()])

    with scratch(spark):
        recompute_affected_results(
            store,
            name,
            read_events(appended_dirs),
            read_hours,
            rules,
            _get_time_range(read_events([current_dir])),
        )


def catch_up(
    telemetry: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
    until: datetime | None = None,
) -> DataFrame:
    """Load each hour with arrivals after the last completed run, in chronological order.

    Hours that end after `until` are deferred, as their data may be incomplete.
    Returns the changes made by every completed run.
    """
    store = ResultStore(telemetry.sparkSession, output)
    store.recover()
    completed_loads = _list_completed_loads(store)
    pending = telemetry
    if completed_loads:
        pending = telemetry.where(
            F.col("arrived_at")
            >= timestamp_literal(max(map(_parse_run_end, completed_loads)))
        )
    hours = (
        pending.select(period_index("arrived_at", HOUR)).dropna().distinct().collect()
    )
    for run_end in sorted(EPOCH + (hour + 1) * HOUR for (hour,) in hours):
        if until is None or run_end <= until:
            load_hour(telemetry, output, run_end, rules)

    run_end = F.timestamp_seconds(
        F.replace("revision", F.lit(_LOAD_PREFIX)).cast("long")
    )
    return store.changes(*_list_completed_loads(store)).select(
        run_end.alias("run_end"), "record_type", "seq", "rack_id", "ts", "change_type"
    )


def restate(
    telemetry: DataFrame, fixes: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update the results stored under `output` to reflect the corrected telemetry.

    Returns the alerts `withdrawn` or `raised` by this restatement; a rerun returns no rows.
    """
    store = ResultStore(telemetry.sparkSession, output)
    store.recover()
    name = f"restatement-{uuid.uuid4().hex}"
    with scratch(telemetry.sparkSession):
        latest_fixes = materialized(get_latest_fixes(fixes))
        # Include the keys of superseded fixes, since an earlier restatement may have applied them.
        original_events = telemetry.join(latest_fixes, "seq", "left_semi")
        changed_keys = (
            original_events.select("rack_id", "ts")
            .union(fixes.select("rack_id", "ts"))
            .dropna()
        )

        def read_hours(hours: dict[int, str]) -> DataFrame:
            return apply_fixes(telemetry, latest_fixes).where(
                build_hour_range_filter("ts", hours)
            )

        recompute_affected_results(store, name, changed_keys, read_hours, rules)
    change_type = F.col("change_type")
    outcome = F.when(change_type == DELETE, "withdrawn").when(
        change_type == INSERT, "raised"
    )
    alerts = store.changes(name).where(
        (F.col("record_type") == ALERT) & outcome.isNotNull()
    )
    return alerts.select(*ALERT_COLUMNS, outcome.alias("change_type"))


def _in_time_range(start: datetime, end: datetime) -> Column:
    return (F.col("ts") >= timestamp_literal(start)) & (
        F.col("ts") < timestamp_literal(end)
    )


def _get_time_range(events: DataFrame) -> TimeRange | None:
    """Return the smallest time range covering all events, or None if there are none."""
    first_us, last_us = events.agg(
        F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
    ).first()
    if first_us is None:
        return None
    return EPOCH + first_us * MICROSECOND, EPOCH + (last_us + 1) * MICROSECOND


def _get_overlapping_hours(cells: DataFrame, width: timedelta) -> dict[int, str]:
    """Return a mapping of hour index to label for every hour that the cells overlap."""
    first_us = F.col("cell") * to_micros(width)
    last_us = (F.col("cell") + 1) * to_micros(width) - 1
    samples_us = F.array_append(
        F.sequence(first_us, last_us, F.lit(to_micros(HOUR))), last_us
    )
    samples = (
        cells.select("cell").distinct().select(F.explode(samples_us).alias("at_us"))
    )
    sample_ts = F.timestamp_micros("at_us")
    hours = samples.select(period_index(sample_ts, HOUR), utc_hour_label(sample_ts))
    return dict(hours.distinct().collect())


def _list_completed_loads(store: ResultStore) -> list[str]:
    return [name for name in store.revisions() if name.startswith(_LOAD_PREFIX)]


def _format_load_name(run_end: datetime) -> str:
    return f"{_LOAD_PREFIX}{to_epoch_micros(run_end) // to_micros(SECOND)}"


def _parse_run_end(load_name: str) -> datetime:
    return EPOCH + int(load_name.removeprefix(_LOAD_PREFIX)) * SECOND
