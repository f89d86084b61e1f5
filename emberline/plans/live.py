"""Queries that run the streaming jobs by replaying stored tables in arrival order."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline.analysis import climbs
from emberline.analysis.catalog import MATCH_SCHEMA
from emberline.functions.times import SECOND, timestamp_literal
from emberline.monitor import ALERT, ALERT_SCHEMA, WARNING, WARNING_SCHEMA
from emberline.plans import sql_parts as sql
from emberline.session import EARLY_SESSION_MERGE, configured
from emberline.sinks.batch_log import BatchLog
from emberline.sinks.writing import append_stream_writer
from emberline.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA, load, table_path
from emberline.sources.telemetry import (
    ARRIVAL_ORDER,
    RACK,
    is_heartbeat,
    use_arrival_as_event_time,
)
from emberline.streaming import (
    feed,
    matcher,
    monitors,
    shutdowns,
    subscribers,
    watchers,
)
from emberline.streaming.replay import Replay
from emberline.streaming.turns import (
    LATE,
    arrival_feed,
    ordered_feed,
    get_published_log,
    telemetry_feed,
)
from emberline.workspace import new_scratch_path


def _replay_through_job(
    job: Callable[[DataFrame, str], DataStreamWriter],
    spark: SparkSession,
    data_dir: str,
) -> str:
    """Replay telemetry through `job` and return its output directory."""
    replay = Replay(spark)
    output_dir = new_scratch_path(spark, "live")
    replay.run(job(replay.stream(load(spark, data_dir, "telemetry")), output_dir))
    return output_dir


def _collect_stream_output(
    replay: Replay, stream: DataFrame, *upstream_writers: DataStreamWriter
) -> DataFrame:
    """Run the replay to completion and return all rows appended by `stream`."""
    spark = stream.sparkSession
    output_dir = new_scratch_path(spark, "live")
    replay.run(*upstream_writers, append_stream_writer(stream, output_dir, "rows"))
    return spark.read.schema(stream.schema).parquet(f"{output_dir}/rows")


def _replay_with_subscriber(
    subscriber: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay telemetry through the event-time monitor and apply `subscriber` to its warnings."""
    replay = Replay(spark)
    output_dir = new_scratch_path(spark, "live")
    monitor = monitors.event_time_monitor(
        replay.stream(load(spark, data_dir, "telemetry")), output_dir
    )
    return _collect_stream_output(
        replay, subscriber(subscribers.read_warning_feed(spark, output_dir)), monitor
    )


def ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use arrival time as the event time for every telemetry row, including rows with no rack ID."""
    replay = Replay(spark)
    events = use_arrival_as_event_time(
        replay.stream(load(spark, data_dir, "telemetry"))
    )
    return _collect_stream_output(
        replay, events.where(~is_heartbeat()).select(*EVENT_COLUMNS)
    )


INGESTION_TIME_SQL = f"""
SELECT seq, rack_id, {sql.to_utc("arrived_at")} AS ts, kind, temperature, voltage FROM telemetry
"""


def stream_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings in out-of-order telemetry using the generic stream matcher."""
    output_dir = _replay_through_job(
        lambda telemetry, output_dir: matcher.warning_stream(
            telemetry_feed(telemetry), output_dir
        ),
        spark,
        data_dir,
    )
    return (
        get_published_log(output_dir).read(spark, WARNING_SCHEMA).dropna(subset="seq")
    )


STREAM_WARNINGS_SQL = f"""
WITH {sql.ON_TIME_WARNINGS} SELECT rack_id, ts, seq, average_temperature FROM warnings
"""


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts by chaining a second stream matcher to the warning matcher's output."""
    replay = Replay(spark)
    warnings_dir = new_scratch_path(spark, "live")
    alerts_dir = new_scratch_path(spark, "live")
    events = telemetry_feed(replay.stream(load(spark, data_dir, "telemetry")))
    warnings = ordered_feed(
        get_published_log(warnings_dir).follow(spark, WARNING_SCHEMA)
    )
    replay.run(
        matcher.warning_stream(events, warnings_dir),
        matcher.alert_stream(warnings, alerts_dir),
    )
    return get_published_log(alerts_dir).read(spark, ALERT_SCHEMA).dropna(subset="seq")


STREAM_ALERTS_SQL = f"""
WITH {sql.ON_TIME_WARNINGS} SELECT rack_id, ts, seq FROM warnings WHERE is_alert
"""


def live_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live monitor on ingestion time and return its console output."""
    output_dir = _replay_through_job(monitors.live_monitor, spark, data_dir)
    return BatchLog(f"{output_dir}/printed").read(spark, monitors.CONSOLE_OUTPUT_SCHEMA)


LIVE_MONITORING_JOB_SQL = f"""
WITH {sql.STAMPED_WARNINGS}
SELECT record_type, rack_id, ts, seq,
       if(record_type = 'alert', 'TemperatureAlert(' || rack_id,
          'TemperatureWarning(' || rack_id || ', ' || {sql.format_double("average_temperature")})
       || ')' AS line
FROM ({sql.select_records()})
"""


def live_callback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature rises and threshold crossings using Python callbacks.

    The input stream contains no heartbeats.
    """
    replay = Replay(spark, silence=SECOND)
    output_dir = new_scratch_path(spark, "live")
    events = arrival_feed(replay.stream(load(spark, data_dir, "telemetry")))
    query = matcher.match_stream(
        events,
        climbs.CLIMB_PATTERN,
        climbs.climb_records,
        output_dir,
        RACK,
        ARRIVAL_ORDER,
        idle_after=SECOND,
        capture=climbs.CAPTURED_COLUMNS,
    )
    replay.run(query)
    return (
        get_published_log(output_dir)
        .read(spark, climbs.RECORD_SCHEMA)
        .dropna(subset="seq")
    )


LIVE_CALLBACK_JOB_SQL = f"""
WITH {sql.events(ts="arrived_at")}, measured AS (
    SELECT *, if({sql.IS_READING}, temperature, NULL) AS heat FROM rack_events
), climbs AS (
    SELECT rack_id, ts AS arrived_at, seq, lag(heat, 2) OVER w AS low, heat
    FROM measured {sql.RACK_WINDOW}
    QUALIFY low < lag(heat) OVER w AND lag(heat) OVER w < heat AND us - lag(us, 2) OVER w < 10000000
)
SELECT if(level IS NULL, 'climb', 'crossing') AS record_type, rack_id, arrived_at, seq, level,
       heat - low AS rise
FROM climbs JOIN (VALUES (NULL), (90), (100), (110)) levels(level)
  ON level IS NULL OR low < level AND level <= heat
"""


def event_time_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event-time monitor and return its warnings, alerts and late rows."""
    output_dir = _replay_through_job(monitors.event_time_monitor, spark, data_dir)
    warnings, alerts, late_rows = (
        BatchLog(f"{output_dir}/{table}")
        .read(spark, WARNING_SCHEMA)
        .select(F.lit(record_type).alias("record_type"), "*")
        for table, record_type in (
            ("warnings", WARNING),
            ("alerts", ALERT),
            ("late", LATE),
        )
    )
    return warnings.union(alerts).union(late_rows)


EVENT_TIME_MONITORING_JOB_SQL = f"""
WITH {sql.ON_TIME_WARNINGS}, {sql.events("all_events")} {sql.select_records()}
UNION ALL SELECT 'late', rack_id, ts, seq, NULL FROM all_events WHERE arrived_us - us > 5000000
"""


def stream_history_handover(
    spark: SparkSession,
    data_dir: str,
    switch: datetime = datetime(2025, 6, 15, tzinfo=UTC),
) -> DataFrame:
    """Find warnings, processing arrivals before `switch` as a batch and the rest as a stream."""
    telemetry = load(spark, data_dir, "telemetry")
    is_history = F.col("arrived_at") < timestamp_literal(switch)
    replay = Replay(spark, deliveries=1)
    output_dir = new_scratch_path(spark, "live")
    live_stream = replay.stream(telemetry.where(~is_history))
    replay.run(
        monitors.event_time_monitor(
            live_stream, output_dir, history=telemetry.where(is_history)
        )
    )
    return BatchLog(f"{output_dir}/warnings").read(
        spark, monitors.FLAGGED_WARNING_SCHEMA
    )


STREAM_HISTORY_HANDOVER_SQL = f"""
WITH {sql.ON_TIME_WARNINGS} SELECT rack_id, ts, seq, average_temperature, is_alert FROM warnings
"""


def stream_limit_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings in streaming telemetry using per-rack thresholds updated by a second stream."""
    replay = Replay(spark)
    output_dir = new_scratch_path(spark, "live")
    telemetry = replay.stream(load(spark, data_dir, "telemetry"))
    limit_changes = replay.stream(load(spark, data_dir, "rack_limits"), "valid_from")
    replay.run(monitors.limit_monitor(telemetry, limit_changes, output_dir))
    return BatchLog(f"{output_dir}/warnings").read(
        spark, f"{WARNING_SCHEMA}, threshold DOUBLE"
    )


STREAM_LIMIT_WARNINGS_SQL = f"""
WITH {sql.ON_TIME_EVENTS}, {sql.LIMIT_WARNINGS}
SELECT rack_id, ts, seq, average_temperature, threshold FROM warnings
"""


def stream_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the rule catalog against the telemetry stream."""
    rules_path = table_path(data_dir, "pattern_rules")
    output_dir = _replay_through_job(
        lambda telemetry, output_dir: monitors.catalog_monitor(
            telemetry, rules_path, output_dir
        ),
        spark,
        data_dir,
    )
    return BatchLog(f"{output_dir}/matches").read(spark, MATCH_SCHEMA)


STREAM_RULE_MATCHES_SQL = f"WITH {sql.ON_TIME_EVENTS}, {sql.CATALOG_MATCHES}"


def stream_match_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each partial match in the stream: matched, broken or expired."""
    output_dir = _replay_through_job(watchers.partial_match_tracker, spark, data_dir)
    return BatchLog(f"{output_dir}/outcomes").read(spark, watchers.OUTCOME_SCHEMA)


STREAM_MATCH_EXPIRY_SQL = f"""
WITH {sql.ON_TIME_EVENTS}, flagged AS (SELECT *, {sql.IS_HOT} AS hot FROM rack_events)
SELECT rack_id, ts, seq,
       if(lead(us) OVER w - us < 10000000, if(lead(hot) OVER w, 'matched', 'broken'), 'expired')
       AS outcome,
       least(lead(ts) OVER w, ts + INTERVAL 10 SECOND) AS closed_at
FROM flagged {sql.RACK_WINDOW} QUALIFY hot
"""


def stream_alert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that paged the operator, rate-limited to one per minute per rack."""
    output_dir = _replay_through_job(watchers.pager, spark, data_dir)
    return BatchLog(f"{output_dir}/outbox").read(spark, WARNING_SCHEMA)


STREAM_ALERT_PAGES_SQL = f"""
WITH RECURSIVE {sql.ON_TIME_WARNINGS}, alerts AS (FROM warnings WHERE is_alert), paged AS (
    SELECT rack_id, min(us) AS us, arg_min(seq, (us, seq)) AS seq FROM alerts GROUP BY rack_id
    UNION ALL
    SELECT a.rack_id, min(a.us), arg_min(a.seq, (a.us, a.seq))
    FROM paged p JOIN alerts a ON a.rack_id = p.rack_id AND a.us >= p.us + 60000000
    GROUP BY a.rack_id
)
SELECT rack_id, ts, seq, average_temperature FROM alerts SEMI JOIN paged USING (seq)
"""


def stream_alarm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on/off alarm state transitions for each rack."""
    output_dir = _replay_through_job(watchers.alarm_switcher, spark, data_dir)
    return BatchLog(f"{output_dir}/switches").read(
        spark, watchers.ALARM_TRANSITION_SCHEMA
    )


STREAM_ALARM_STATES_SQL = f"""
WITH {sql.ON_TIME_WARNINGS}, requests AS (
    SELECT rack_id, ts, us, seq, temperature, true AS alarm_on FROM warnings
    UNION ALL
    SELECT rack_id, ts, us, seq, temperature, false FROM rack_events
    WHERE {sql.IS_READING} AND temperature < 90
)
SELECT * EXCLUDE (us) FROM requests {sql.RACK_WINDOW} QUALIFY alarm_on <> lag(alarm_on, 1, false) OVER w
"""


def stream_silent_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rack's telemetry gaps of at least five minutes and when reporting resumed."""
    output_dir = _replay_through_job(watchers.silence_detector, spark, data_dir)
    return watchers.silence_table(spark, output_dir).read()


STREAM_SILENT_RACKS_SQL = f"""
WITH {sql.ON_TIME_EVENTS}
SELECT rack_id, seq AS last_seq, ts AS last_seen, lead(ts) OVER w AS resumed_at
FROM rack_events {sql.RACK_WINDOW} QUALIFY coalesce(lead(us) OVER w, max(us) OVER ()) - us >= 300000000
"""


def stream_shutdown_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed thermal shutdown to its rack's hot readings from the preceding minute."""
    replay = Replay(spark)
    output_dir = new_scratch_path(spark, "live")
    telemetry = replay.stream(load(spark, data_dir, "telemetry"))
    shutdown_events = replay.stream(load(spark, data_dir, "shutdowns"), "tripped_at")
    replay.run(shutdowns.shutdown_context(telemetry, shutdown_events, output_dir))
    return BatchLog(f"{output_dir}/context").read(spark, shutdowns.CONTEXT_SCHEMA)


STREAM_SHUTDOWN_CONTEXT_SQL = f"""
WITH {sql.ON_TIME_EVENTS}
SELECT shutdown_id, s.rack_id, {sql.to_utc("s.tripped_at")} AS tripped_at, seq, ts, temperature
FROM (SELECT DISTINCT * FROM shutdowns WHERE cause = 'thermal') s
LEFT JOIN (FROM rack_events WHERE {sql.IS_HOT}) e
  ON e.rack_id = s.rack_id
 AND us BETWEEN epoch_us(s.tripped_at) - 60000000 AND epoch_us(s.tripped_at)
"""


def stream_site_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming warnings and alerts per site over five-minute sliding windows."""
    racks = load(spark, data_dir, "racks")
    return _replay_with_subscriber(
        lambda warnings: subscribers.site_windows(warnings, racks), spark, data_dir
    )


STREAM_SITE_WINDOWS_SQL = f"""
WITH {sql.ON_TIME_WARNINGS}, windowed AS (
    SELECT *, {sql.period_start("1 minute")} - to_minutes(unnest(range(5))) AS window_start FROM warnings
)
SELECT site, window_start, count(*) AS warnings, count(*) FILTER (is_alert) AS alerts,
       max(average_temperature) AS peak_average
FROM windowed LEFT JOIN racks USING (rack_id) GROUP BY ALL
"""


def stream_warning_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each rack's streaming warnings with a one-minute inactivity gap."""
    with configured(spark, EARLY_SESSION_MERGE):
        return _replay_with_subscriber(subscribers.warning_episodes, spark, data_dir)


STREAM_WARNING_EPISODES_SQL = f"""
WITH {sql.ON_TIME_WARNINGS}, numbered AS (
    SELECT *, count(*) FILTER (since_previous_us >= 60000000) OVER w AS episode
    FROM warnings {sql.RACK_WINDOW}
)
SELECT rack_id, arg_min(seq, (us, seq)) AS first_seq, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS warnings, count(*) FILTER (is_alert) AS alerts
FROM numbered GROUP BY rack_id, episode
"""


def telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the deduplicated telemetry stream and return the archived events."""
    output_dir = _replay_through_job(feed.archiver, spark, data_dir)
    archive = spark.read.schema(f"{EVENT_SCHEMA}, event_date DATE").parquet(
        f"{output_dir}/archive"
    )
    return archive.drop("batch")


TELEMETRY_STREAM_SQL = f"""
WITH {sql.EVENTS}
SELECT seq, rack_id, ts, kind, if(kind = 'temperature', temperature, NULL) AS temperature,
       if(kind = 'power', voltage, NULL) AS voltage, ts::DATE AS event_date
FROM rack_events
"""


def stream_rack_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rack's latest temperature and voltage from the streaming status table."""
    return feed.read_rack_status(
        spark, _replay_through_job(feed.status_keeper, spark, data_dir)
    )


STREAM_RACK_STATUS_SQL = f"""
WITH {sql.EVENTS}, latest AS (
    SELECT rack_id, max(ts) AS last_seen,
           arg_max(e, (us, seq)) FILTER ({sql.IS_READING}) AS heat,
           arg_max(e, (us, seq)) FILTER ({sql.IS_VOLTAGE}) AS supply
    FROM rack_events e GROUP BY rack_id
)
SELECT rack_id, last_seen, heat.temperature, heat.ts AS temperature_ts, supply.voltage,
       supply.ts AS voltage_ts, coalesce(heat.temperature >= 100, false) AS is_hot
FROM latest
"""


def stream_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay quantiles per site and 15-minute window."""
    replay = Replay(spark)
    output_dir = new_scratch_path(spark, "live")
    telemetry = replay.stream(load(spark, data_dir, "telemetry"))
    publisher = feed.delay_publisher(
        telemetry, load(spark, data_dir, "racks"), output_dir
    )
    return _collect_stream_output(
        replay, feed.delay_quantiles(spark, output_dir), publisher
    )
