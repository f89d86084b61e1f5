"""Batch queries that apply each pattern-matching primitive to a full table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.analysis import alerts, catalog, series, voltage
from emberline.functions import conditions
from emberline.functions.conditions import POWER, TEMPERATURE, is_hot, is_kind
from emberline.functions.times import DAY, gap_us
from emberline.monitor import DEFAULT_RULES
from emberline.operators import patterns
from emberline.operators.patterns import Pattern
from emberline.plans import sql_parts as sql
from emberline.sources.tables import load
from emberline.sources.telemetry import (
    EVENT_ORDER,
    RACK,
    deduplicate_events,
    is_event,
    is_reading,
)


def _match_rack_pattern(
    spark: SparkSession, data_dir: str, pattern: Pattern, *capture: str
) -> DataFrame:
    events = load(spark, data_dir, "telemetry").where(is_event())
    return patterns.match_pattern(events, pattern, RACK, EVENT_ORDER, capture)


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number events within each rack and link each one to the previous event."""
    return series.number_events(load(spark, data_dir, "telemetry"))


KEY_BY_SQL = f"""
WITH {sql.EVENTS}
SELECT seq, rack_id, ts, row_number() OVER w AS event_no, lag(seq) OVER w AS previous_seq,
       us - lag(us) OVER w AS gap_us
FROM rack_events {sql.RACK_WINDOW}
"""


def subtype_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on event kind only: a power event immediately followed by a temperature event."""
    pattern = Pattern({"supply": is_kind(POWER), "heat": is_kind(TEMPERATURE)})
    power_seq = F.col("supply.seq").alias("power_seq")
    return _match_rack_pattern(
        spark, data_dir, pattern, "temperature", "voltage"
    ).select(*RACK, *EVENT_ORDER, power_seq, "supply.voltage", "heat.temperature")


SUBTYPE_CONDITION_SQL = f"""
WITH {sql.EVENTS}
SELECT rack_id, ts, seq, lag(seq) OVER w AS power_seq, lag(voltage) OVER w AS voltage, temperature
FROM rack_events {sql.RACK_WINDOW} QUALIFY kind = 'temperature' AND lag(kind) OVER w = 'power'
"""


def threshold_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings that meet the monitor's temperature threshold."""
    hot_readings = load(spark, data_dir, "telemetry").where(is_hot())
    return deduplicate_events(hot_readings, "rack_id", "ts", "temperature")


THRESHOLD_CONDITION_SQL = f"""
WITH {sql.EVENTS} SELECT seq, rack_id, ts, temperature FROM rack_events WHERE {sql.IS_HOT}
"""


def sequence_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on a time bound only: any three consecutive events from a rack within ten seconds."""
    pattern = Pattern(
        {"first": None, "second": None, "third": None}, timedelta(seconds=10)
    )
    return _match_rack_pattern(spark, data_dir, pattern).select(
        *RACK,
        *EVENT_ORDER,
        F.col("first.seq").alias("first_seq"),
        gap_us("first.ts", "ts").alias("span_us"),
    )


SEQUENCE_WITHIN_SQL = f"""
WITH {sql.EVENTS}
SELECT rack_id, ts, seq, lag(seq, 2) OVER w AS first_seq, us - lag(us, 2) OVER w AS span_us
FROM rack_events {sql.RACK_WINDOW} QUALIFY span_us < 10000000
"""


def match_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per warning pattern match, with both temperature readings."""
    return _match_rack_pattern(
        spark, data_dir, DEFAULT_RULES.warning_pattern, "temperature"
    ).select(
        *RACK,
        *EVENT_ORDER,
        F.col("first.seq").alias("first_seq"),
        F.col("first.temperature").alias("first_temperature"),
        F.col("second.temperature").alias("second_temperature"),
    )


MATCH_SELECT_SQL = f"""
WITH {sql.WARNINGS}
SELECT rack_id, ts, seq, first_seq, first_temperature, temperature AS second_temperature
FROM warnings
"""


def pair_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each pair of consecutive readings within the warning time bound, at any temperature."""
    reading_condition = is_reading()
    pattern = Pattern(
        {"first": reading_condition, "second": reading_condition},
        DEFAULT_RULES.warning_within,
    )
    mean = conditions.pair_average(
        F.col("first.temperature"), F.col("second.temperature")
    )
    return _match_rack_pattern(spark, data_dir, pattern, "temperature").select(
        *RACK, *EVENT_ORDER, mean.alias("average_temperature")
    )


PAIR_AVERAGE_SQL = f"""
WITH {sql.EVENTS}
SELECT rack_id, ts, seq, (lag(temperature) OVER w + temperature) / 2 AS average_temperature
FROM rack_events {sql.RACK_WINDOW}
QUALIFY {sql.IS_READING} AND lag({sql.IS_READING}) OVER w AND us - lag(us) OVER w < 10000000
"""


def strict_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voltage surges immediately followed by two hot readings."""
    return voltage.find_surges_before_overheating(load(spark, data_dir, "telemetry"))


STRICT_SEQUENCE_SQL = f"""
WITH {sql.EVENTS}, flagged AS (SELECT *, {sql.IS_HOT} AS hot, {sql.IS_SURGE} AS surge FROM rack_events)
SELECT rack_id, ts, seq, lag(seq, 2) OVER w AS surge_seq, lag(ts, 2) OVER w AS surge_ts,
       lag(voltage, 2) OVER w AS voltage, lag(temperature) OVER w AS first_temperature,
       temperature AS second_temperature
FROM flagged {sql.RACK_WINDOW}
QUALIFY hot AND lag(hot) OVER w AND lag(surge, 2) OVER w AND us - lag(us, 2) OVER w < 10000000
"""


def match_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a user's consecutive view, click and purchase events within one day.

    Demonstrates the matcher on a non-telemetry schema.
    """
    order_by = ["ts", "event_id", "event_type"]
    events = load(spark, data_dir, "events").dropna(subset=["user_id", "ts"])
    steps = {
        action: F.col("event_type") == action
        for action in ("view", "click", "purchase")
    }
    return patterns.match_pattern(
        events, Pattern(steps, DAY), ["user_id"], order_by, capture=[]
    ).select(
        "user_id",
        *[F.col(f"{action}.event_id").alias(f"{action}_id") for action in steps],
        F.col("view.ts").alias("started_at"),
        "ts",
    )


MATCH_PATTERN_SQL = """
WITH actions AS (
    SELECT DISTINCT user_id, ts, event_id, event_type FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, lag(event_id, 2) OVER w AS view_id, lag(event_id) OVER w AS click_id,
       event_id AS purchase_id, lag(ts, 2) OVER w AS started_at, ts
FROM actions WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
QUALIFY event_type = 'purchase' AND lag(event_type) OVER w = 'click'
    AND lag(event_type, 2) OVER w = 'view' AND ts < started_at + INTERVAL 24 HOUR
"""


def match_flat_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each alert into one row per reading that triggered it."""
    return alerts.get_alert_readings(load(spark, data_dir, "telemetry"))


MATCH_FLAT_SELECT_SQL = f"""
WITH {sql.WARNINGS}, evidence AS (
    SELECT DISTINCT a.seq AS alert_seq, unnest([p.first_seq, p.seq, a.first_seq, a.seq]) AS seq
    FROM warnings a JOIN warnings p ON a.previous_seq = p.seq WHERE a.is_alert
)
SELECT alert_seq, (row_number() OVER (PARTITION BY alert_seq ORDER BY us, seq))::INT AS reading_no,
       rack_id, seq, ts, temperature
FROM evidence JOIN rack_events USING (seq)
"""


def callback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and classify unstable voltage using Python callbacks."""
    return voltage.find_unstable_voltage(load(spark, data_dir, "telemetry"))


CALLBACK_MATCH_SQL = f"""
WITH {sql.EVENTS}, flagged AS (
    SELECT *, {sql.IS_VOLTAGE} AND voltage NOT BETWEEN 90 AND 110 AS unstable FROM rack_events
), pairs AS (
    SELECT *, lag(voltage) OVER w AS first_voltage FROM flagged {sql.RACK_WINDOW}
    QUALIFY unstable AND lag(unstable) OVER w AND us - lag(us) OVER w < 10000000
), findings AS (
    SELECT rack_id, ts, seq,
           unnest([if(least(first_voltage, voltage) < 80, 'sag', NULL),
                   if(greatest(first_voltage, voltage) > 120, 'spike', NULL),
                   if((first_voltage < 90) <> (voltage < 90), 'flip', NULL)]) AS finding,
           voltage - first_voltage AS swing
    FROM pairs
)
SELECT * FROM findings WHERE finding IS NOT NULL
"""


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for every enabled rule in the catalog."""
    rules = load(spark, data_dir, "pattern_rules")
    return catalog.find_catalog_matches(load(spark, data_dir, "telemetry"), rules)


RULE_MATCHES_SQL = f"WITH {sql.EVENTS}, {sql.CATALOG_MATCHES}"
