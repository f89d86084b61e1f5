"""Batch monitoring queries over stored telemetry, and the jobs that update their results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from emberline.analysis import limits
from emberline.functions.printing import format_alert, format_warning
from emberline.functions.times import HOUR
from emberline.jobs.limits import merge_limit_changes
from emberline.jobs.monitoring import backfill, replay_console, run_monitor
from emberline.jobs.revisions import catch_up, restate
from emberline.monitor import (
    ALERT_COLUMNS,
    DEFAULT_RULES,
    Rules,
    find_warnings,
    flag_alerts,
    monitor,
    build_monitor_timeline,
)
from emberline.plans import sql_parts as sql
from emberline.sinks.writing import write_lines
from emberline.sources.event_log import EVENT_LOG_RULES, event_log_timeline
from emberline.sources.tables import load
from emberline.workspace import new_scratch_path


def temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shared event log as telemetry and find alerts using `EVENT_LOG_RULES`."""
    events = event_log_timeline(load(spark, data_dir, "events"))
    warnings = find_warnings(events, EVENT_LOG_RULES)
    return (
        flag_alerts(warnings, EVENT_LOG_RULES).where("is_alert").frame(*ALERT_COLUMNS)
    )


TEMPERATURE_ALERTS_SQL = f"""
WITH rack_events AS (
    SELECT DISTINCT user_id AS rack_id, ts, epoch_us(ts) AS us, event_id AS seq, event_type,
           CASE WHEN event_type IN ('click', 'view', 'error') THEN 'temperature' END AS kind,
           value AS temperature
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), {sql.warnings_cte(
    threshold="25",
    order="us, seq, event_type NULLS FIRST, temperature NULLS FIRST",
    bound_us="36000000000",
)}
SELECT rack_id, ts, seq FROM warnings WHERE is_alert
"""


def temperature_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of consecutive hot readings within ten seconds, with their average temperature."""
    events = build_monitor_timeline(load(spark, data_dir, "telemetry"))
    return find_warnings(events, DEFAULT_RULES).frame()


TEMPERATURE_WARNINGS_SQL = f"""
WITH {sql.WARNINGS} SELECT rack_id, ts, seq, average_temperature FROM warnings
"""


def warning_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warnings to text files and read the lines back."""
    output_dir = new_scratch_path(spark, "warning-lines")
    lines_path = write_lines(
        temperature_warnings(spark, data_dir), format_warning(), output_dir
    )
    return spark.read.text(lines_path).toDF("line")


WARNING_SINK_SQL = f"""
WITH {sql.WARNINGS}
SELECT 'TemperatureWarning(' || rack_id || ', ' || {sql.format_double("average_temperature")} || ')'
       AS line
FROM warnings
"""


def alert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts to text files and read the lines back."""
    alerts = monitor(load(spark, data_dir, "telemetry")).where("is_alert")
    lines_path = write_lines(
        alerts, format_alert(), new_scratch_path(spark, "alert-lines")
    )
    return spark.read.text(lines_path).toDF("line")


ALERT_SINK_SQL = f"""
WITH {sql.WARNINGS}
SELECT 'TemperatureAlert(' || rack_id || ')' AS line FROM warnings WHERE is_alert
"""


def monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor over stored telemetry and return the persisted warnings and alerts."""
    store = run_monitor(
        load(spark, data_dir, "telemetry"), new_scratch_path(spark, "monitor")
    )
    return store.read().drop("threshold")


MONITORING_JOB_SQL = f"WITH {sql.WARNINGS} {sql.select_records()}"


def console_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over captured console lines and return the persisted warnings and alerts."""
    store = replay_console(
        load(spark, data_dir, "console_lines"), new_scratch_path(spark, "console")
    )
    return store.read().drop("threshold")


CONSOLE_REPLAY_JOB_SQL = f"""
WITH {sql.CONSOLE_EVENTS}, {sql.warnings_cte(source="console_events")} {sql.select_records()}
"""


def monitoring_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 6, 15, tzinfo=UTC),
    threshold: float = 95.0,
) -> DataFrame:
    """Write results with the default rules, then backfill the hour from `start` using `threshold`."""
    telemetry = load(spark, data_dir, "telemetry")
    output_dir = new_scratch_path(spark, "backfill")
    run_monitor(telemetry, output_dir)
    return backfill(telemetry, output_dir, start, start + HOUR, Rules(threshold)).read()


MONITORING_BACKFILL_SQL = f"""
WITH {sql.WARNINGS}, {sql.warnings_cte("lowered", threshold="95")}, kept AS (
    SELECT *, 100.0::DOUBLE AS threshold FROM warnings
    WHERE date_trunc('hour', ts) <> TIMESTAMP '2025-06-15 00:00:00'
    UNION ALL
    SELECT *, 95.0 FROM lowered WHERE date_trunc('hour', ts) = TIMESTAMP '2025-06-15 00:00:00'
) {sql.select_records("kept", "threshold")}
"""


def incremental_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process telemetry incrementally by arrival hour and return the changes from each run."""
    return catch_up(
        load(spark, data_dir, "telemetry"), new_scratch_path(spark, "incremental")
    )


INCREMENTAL_MONITORING_JOB_SQL = f"""
WITH {sql.EVENTS}, runs AS (
    SELECT run_end, row_number() OVER (ORDER BY run_end) AS run FROM (
        SELECT DISTINCT date_trunc('hour', {sql.to_utc("arrived_at")}) + INTERVAL 1 HOUR AS run_end
        FROM telemetry)
), seen AS (
    SELECT run, e.* FROM runs JOIN rack_events e ON arrived_us < epoch_us(run_end)
), {sql.warnings_cte(source="seen", keys="run, rack_id")}, held AS ({sql.select_records("warnings", "run")}),
changes AS (
    SELECT run, record_type, seq, rack_id, ts,
           CASE WHEN old.seq IS NULL THEN 'insert' WHEN new.seq IS NULL THEN 'delete'
                WHEN old.average_temperature <> new.average_temperature THEN 'update'
           END AS change_type
    FROM held new FULL JOIN (SELECT * REPLACE (run + 1 AS run) FROM held) old
    USING (run, record_type, seq, rack_id, ts)
)
SELECT run_end, record_type, seq, rack_id, ts, change_type
FROM changes JOIN runs USING (run) WHERE change_type IS NOT NULL
"""


def alert_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write baseline results, apply the fixes, and return the withdrawn and newly raised alerts."""
    telemetry = load(spark, data_dir, "telemetry")
    output_dir = new_scratch_path(spark, "restatement")
    run_monitor(telemetry, output_dir)
    return restate(telemetry, load(spark, data_dir, "telemetry_fixes"), output_dir)


ALERT_RESTATEMENT_SQL = f"""
WITH {sql.WARNINGS}, {sql.CORRECTED}, {sql.events("fixed_events", "corrected")},
{sql.warnings_cte("restated", "fixed_events")},
old AS (SELECT rack_id, ts, seq FROM warnings WHERE is_alert),
new AS (SELECT rack_id, ts, seq FROM restated WHERE is_alert)
SELECT *, 'withdrawn' AS change_type FROM (FROM old EXCEPT FROM new)
UNION ALL SELECT *, 'raised' FROM (FROM new EXCEPT FROM old)
"""


def rack_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the threshold change log into an SCD Type 2 history table and return its rows."""
    return merge_limit_changes(
        load(spark, data_dir, "rack_limits"), new_scratch_path(spark, "limits")
    )


RACK_LIMIT_HISTORY_SQL = f"""
WITH counting AS (
    SELECT rack_id, {sql.to_utc("valid_from")} AS valid_from, change_id,
           CASE WHEN NOT isnan(threshold) THEN threshold ELSE 100 END AS threshold
    FROM rack_limits l
    QUALIFY row_number() OVER (PARTITION BY rack_id, l.valid_from ORDER BY change_id DESC) = 1
), remaining AS (
    FROM counting WINDOW w AS (PARTITION BY rack_id ORDER BY valid_from)
    QUALIFY threshold IS DISTINCT FROM lag(threshold) OVER w
)
SELECT rack_id, valid_from,
       lead(valid_from) OVER (PARTITION BY rack_id ORDER BY valid_from) AS valid_to,
       threshold, change_id
FROM remaining
"""


def rack_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings and flag alerts using each rack's threshold as of the event time."""
    telemetry = load(spark, data_dir, "telemetry")
    limit_changes = load(spark, data_dir, "rack_limits")
    return flag_alerts(
        limits.find_limit_warnings(telemetry, limit_changes), DEFAULT_RULES
    ).frame()


RACK_LIMIT_ALERTS_SQL = f"""
WITH {sql.EVENTS}, {sql.LIMIT_WARNINGS}
SELECT rack_id, ts, seq, average_temperature, threshold, is_alert FROM warnings
"""
