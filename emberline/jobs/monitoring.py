"""Run the monitor over stored telemetry, in full or for a time range."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import (
    to_epoch_micros,
    list_hour_labels,
    timestamp_literal,
)
from emberline.monitor import DEFAULT_RULES, Rules, to_records, monitor
from emberline.sinks.results import ResultStore
from emberline.sources.console import parse_console_lines
from emberline.sources.telemetry import is_event, get_rejected_rows
from emberline.workspace import materialized, scratch


def build_result_records(telemetry: DataFrame, rules: Rules) -> DataFrame:
    """Return the warnings and alerts for `telemetry` in the result store's schema."""
    records = to_records(monitor(telemetry, rules))
    return records.withColumn("threshold", F.lit(float(rules.threshold)))


def run_monitor(
    telemetry: DataFrame, output_path: str, rules: Rules = DEFAULT_RULES
) -> ResultStore:
    """Overwrite the `warnings`, `alerts` and `quarantine` tables under `output_path`."""
    _write_quarantine(get_rejected_rows(telemetry), output_path)
    return _write_results(telemetry, output_path, rules)


def replay_console(
    lines: DataFrame, output_path: str, rules: Rules = DEFAULT_RULES
) -> ResultStore:
    """Like `run_monitor`, for captured console lines. Non-event lines do not interrupt matches."""
    with scratch(lines.sparkSession):
        parsed = materialized(parse_console_lines(lines))
        rejected = parsed.where(~is_event()).select(
            F.col("seq").alias("line_id"),
            F.col("ts").alias("logged_at"),
            "body",
            F.lit("not a printed event").alias("reason"),
        )
        _write_quarantine(rejected, output_path)
        return _write_results(parsed, output_path, rules)


def backfill(
    telemetry: DataFrame, output_path: str, start: datetime, end: datetime, rules: Rules
) -> ResultStore:
    """Recompute the stored results in [`start`, `end`) under new rules.

    Telemetry is read with a lookback to include matches that begin before `start`. Partitions for
    other hours are left untouched, and none are rewritten if the results are unchanged.
    """
    if to_epoch_micros(end) <= to_epoch_micros(start):
        raise ValueError("the range must end after it starts")
    store = ResultStore(telemetry.sparkSession, output_path)
    store.recover()
    ts = F.col("ts")
    in_range = (ts >= timestamp_literal(start)) & (ts < timestamp_literal(end))
    input_events = telemetry.where(
        (ts > timestamp_literal(start - rules.reach)) & (ts < timestamp_literal(end))
    )
    with scratch(telemetry.sparkSession):
        stored = store.read(list_hour_labels(start, end)).withColumn(
            "superseded", in_range
        )
        recomputed = build_result_records(input_events, rules).where(in_range)
        store.revise(f"backfill-{uuid.uuid4().hex}", stored, recomputed)
    return store


def _write_quarantine(rejected: DataFrame, output_path: str) -> None:
    rejected.distinct().write.mode("overwrite").parquet(f"{output_path}/quarantine")


def _write_results(telemetry: DataFrame, output_path: str, rules: Rules) -> ResultStore:
    store = ResultStore(telemetry.sparkSession, output_path)
    store.recover()
    with scratch(telemetry.sparkSession):
        store.overwrite(materialized(build_result_records(telemetry, rules)))
    return store
