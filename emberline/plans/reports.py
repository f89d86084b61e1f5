"""Queries for fleet reports, backtests and monitor tuning."""

from pyspark.sql import DataFrame, SparkSession

from emberline.analysis import backtests, reports, tuning
from emberline.jobs import extracts
from emberline.monitor import monitor
from emberline.plans import sql_parts as sql
from emberline.plans.monitoring import temperature_warnings
from emberline.sources.tables import load
from emberline.workspace import new_scratch_path


def rack_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-rack funnel of event, hot reading, warning and alert counts."""
    return reports.build_rack_funnel(
        load(spark, data_dir, "telemetry"), load(spark, data_dir, "racks")
    )


RACK_FUNNEL_SQL = f"""
WITH {sql.WARNINGS}, staged AS (
    SELECT e.*, is_alert
    FROM (SELECT *, {sql.IS_HOT} AS hot FROM rack_events) e LEFT JOIN warnings USING (seq)
)
SELECT rack_id, count(racks.rack_id) > 0 AS listed, count(seq) AS event_count,
       count(*) FILTER (hot) AS hot_events, count(is_alert) AS warnings,
       count(*) FILTER (is_alert) AS alerts, max(ts) FILTER (is_alert) AS last_alert_at
FROM staged FULL JOIN racks USING (rack_id) GROUP BY 1
"""


def site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly warnings and alerts at the aisle, site and fleet levels."""
    warnings = monitor(load(spark, data_dir, "telemetry"))
    return reports.build_site_rollup(warnings, load(spark, data_dir, "racks"))


SITE_ROLLUP_SQL = f"""
WITH {sql.WARNINGS}
SELECT ['aisle', 'site', 'fleet'][1 + grouping(site) + grouping(aisle_id)] AS scope,
       {sql.period_start("1 hour")} AS hour_start, site, aisle_id, count(*) AS warnings,
       count(*) FILTER (is_alert) AS alerts,
       count(DISTINCT rack_id) FILTER (is_alert) AS alerted_racks,
       max(average_temperature) AS peak_average
FROM warnings LEFT JOIN racks USING (rack_id) GROUP BY hour_start, ROLLUP (site, aisle_id)
"""


def worst_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten racks by alert count per site and day."""
    warnings = monitor(load(spark, data_dir, "telemetry"))
    return reports.rank_racks_by_alerts(warnings, load(spark, data_dir, "racks"))


WORST_RACKS_SQL = f"""
WITH {sql.WARNINGS}, counted AS (
    SELECT site, ts::DATE AS event_date, rack_id, count(*) AS alerts,
           max(average_temperature) AS peak_average
    FROM warnings LEFT JOIN racks USING (rack_id) WHERE is_alert GROUP BY ALL
)
SELECT site, event_date, (row_number() OVER w)::INT AS place, rack_id, alerts, peak_average
FROM counted WINDOW w AS (PARTITION BY site, event_date ORDER BY alerts DESC, rack_id)
QUALIFY place <= 10
"""


def shutdown_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warnings and alerts before each shutdown and compute the alert lead time."""
    warnings = monitor(load(spark, data_dir, "telemetry"))
    return backtests.backtest_shutdowns(warnings, load(spark, data_dir, "shutdowns"))


SHUTDOWN_BACKTEST_SQL = f"""
WITH {sql.WARNINGS}
SELECT shutdown_id, s.rack_id, cause, count(seq) AS warnings, count(*) FILTER (is_alert) AS alerts,
       max(epoch_us(tripped_at) - us) FILTER (is_alert) AS lead_us
FROM (SELECT DISTINCT * FROM shutdowns) s LEFT JOIN warnings w
  ON w.rack_id = s.rack_id AND epoch_us(tripped_at) - us BETWEEN 1 AND 120000000
GROUP BY ALL
"""


def alert_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of warnings and alerts followed by a thermal shutdown, per rack model."""
    shutdowns = load(spark, data_dir, "shutdowns")
    racks = load(spark, data_dir, "racks")
    return backtests.compute_hit_rates(
        monitor(load(spark, data_dir, "telemetry")), shutdowns, racks
    )


ALERT_HIT_RATES_SQL = f"""
WITH {sql.WARNINGS}, labelled AS (SELECT *, {sql.TRIPPED} AS tripped FROM warnings)
SELECT model, count(*) AS warnings, avg(tripped::INT) AS warning_hit_rate,
       count(*) FILTER (is_alert) AS alerts, avg(tripped::INT) FILTER (is_alert) AS alert_hit_rate
FROM labelled LEFT JOIN racks USING (rack_id) GROUP BY model
"""


def aisle_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot racks per five-minute window and flag aisle-wide overheating."""
    telemetry = load(spark, data_dir, "telemetry")
    racks = load(spark, data_dir, "racks")
    return reports.find_aisle_hot_spots(telemetry, racks)


AISLE_HOT_SPOTS_SQL = f"""
WITH {sql.READINGS}, peaks AS (
    SELECT rack_id, {sql.period_start("5 minutes")} AS window_start, aisle_id,
           max(temperature) AS peak_temperature
    FROM readings JOIN racks USING (rack_id) WHERE aisle_id IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER w AS reporting_racks,
       list_sort(list(peak_temperature) OVER w)[(reporting_racks + 1) // 2] AS aisle_median,
       aisle_median >= 100 AS aisle_wide
FROM peaks WINDOW w AS (PARTITION BY aisle_id, window_start)
QUALIFY peak_temperature >= 100 AND reporting_racks >= 3
"""


def distinct_warned_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of warned racks per site and hour, then estimate rolled-up distinct counts."""
    path = new_scratch_path(spark, "rack-sketches")
    warnings = temperature_warnings(spark, data_dir)
    extracts.write_rack_sketches(warnings, load(spark, data_dir, "racks"), path)
    return extracts.estimate_warned_racks(spark, path)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warnings and alerts over a grid of temperature thresholds and time bounds."""
    return tuning.threshold_sweep(load(spark, data_dir, "telemetry"))


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.EVENTS}, settings AS (
    SELECT threshold, unnest([5, 10, 20]) AS bound_s
    FROM unnest([90, 95, 100, 105, 110]) t(threshold)
), tried AS (
    SELECT *, unnest((SELECT list(settings) FROM settings), recursive := true) FROM rack_events
), {sql.warnings_cte(
    source="tried",
    threshold="threshold",
    keys="threshold, bound_s, rack_id",
    bound_us="bound_s * 1000000",
)}
SELECT threshold, bound_s, count(seq) AS warnings, count(*) FILTER (is_alert) AS alerts,
       count(DISTINCT rack_id) FILTER (is_alert) AS alerted_racks
FROM settings LEFT JOIN warnings USING (threshold, bound_s) GROUP BY ALL
"""


def lateness_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed and false warnings and alerts from dropping late events, per allowed delay."""
    return tuning.lateness_impact(load(spark, data_dir, "telemetry"))


LATENESS_IMPACT_SQL = f"""
WITH {sql.WARNINGS}, delays AS (SELECT unnest([1, 5, 30, 300, 3600]) AS delay_s), tried AS (
    SELECT *, arrived_us - us > delay_s::BIGINT * 1000000 AS dropped
    FROM (SELECT *, unnest((SELECT list(delay_s) FROM delays)) AS delay_s FROM rack_events)
), {sql.warnings_cte("thinned", "(FROM tried WHERE NOT dropped)", keys="delay_s, rack_id")}
SELECT delay_s, count(*) FILTER (tried.dropped) AS dropped_events,
       count(*) FILTER (t.is_alert IS NOT NULL AND w.is_alert IS NULL) AS false_warnings,
       count(*) FILTER (w.is_alert IS NOT NULL AND t.is_alert IS NULL) AS missed_warnings,
       count(*) FILTER (t.is_alert AND w.is_alert IS NOT TRUE) AS false_alerts,
       count(*) FILTER (w.is_alert AND t.is_alert IS NOT TRUE) AS missed_alerts
FROM delays LEFT JOIN tried USING (delay_s) LEFT JOIN thinned t USING (delay_s, seq)
LEFT JOIN warnings w USING (seq) GROUP BY delay_s
"""
