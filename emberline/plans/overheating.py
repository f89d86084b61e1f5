"""Queries for variants of the monitor's overheating patterns and for alert analysis."""

from pyspark.sql import DataFrame, SparkSession

from emberline.analysis import alerts, overheating, voltage
from emberline.plans import sql_parts as sql
from emberline.sources.tables import load

_HOT_RUNS = f"""{sql.WARNINGS}, hot_runs AS (
    SELECT e.*, first_seq, average_temperature,
           count_if(first_seq IS NULL) OVER (PARTITION BY e.rack_id ORDER BY e.us, seq) AS run
    FROM (FROM rack_events WHERE {sql.IS_HOT}) e LEFT JOIN warnings USING (seq)
)"""


def relaxed_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings with relaxed contiguity, skipping power events between readings."""
    return overheating.find_relaxed_warnings(load(spark, data_dir, "telemetry"))


RELAXED_WARNINGS_SQL = f"""
WITH {sql.EVENTS}, numbered AS (SELECT *, row_number() OVER w AS n FROM rack_events {sql.RACK_WINDOW}),
unpowered AS (
    SELECT *, n - lag(n) OVER w - 1 AS skipped FROM numbered
    WHERE kind IS DISTINCT FROM 'power' {sql.RACK_WINDOW}
), {sql.warnings_cte(source="unpowered")}
SELECT rack_id, ts, seq, first_seq, average_temperature, skipped FROM warnings
"""


def disjoint_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-overlapping warnings, using each reading at most once."""
    return overheating.find_disjoint_warnings(load(spark, data_dir, "telemetry"))


DISJOINT_WARNINGS_SQL = f"""
WITH {_HOT_RUNS}
SELECT rack_id, ts, seq, first_seq, average_temperature FROM hot_runs
QUALIFY row_number() OVER (PARTITION BY rack_id, run ORDER BY us, seq) % 2 = 0
"""


def hot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run of consecutive hot readings."""
    return overheating.find_hot_runs(load(spark, data_dir, "telemetry"))


HOT_RUNS_SQL = f"""
WITH {_HOT_RUNS}
SELECT rack_id, first(seq ORDER BY us, seq) AS first_seq,
       min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS readings, max(temperature) AS peak_temperature,
       avg(temperature) AS mean_temperature
FROM hot_runs GROUP BY rack_id, run HAVING readings >= 2
"""


def hot_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hot reading, count the rack's hot readings in the preceding ten seconds."""
    return overheating.count_hot_pairs(load(spark, data_dir, "telemetry"))


HOT_PAIR_COUNTS_SQL = f"""
WITH {sql.events("hot_events", where=sql.IS_HOT)}, ranged AS (
    SELECT *, row_number() OVER w AS n, min({{'us': us, 'seq': seq}}) OVER recent AS earliest
    FROM hot_events {sql.RACK_WINDOW},
         recent AS (PARTITION BY rack_id ORDER BY us RANGE 9999999 PRECEDING)
)
SELECT e.rack_id, e.ts, e.seq, e.n - p.n AS partners, p.seq AS first_partner_seq
FROM ranged e JOIN ranged p ON p.seq = e.earliest.seq WHERE partners > 0
"""


def heat_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rise-then-fall temperature patterns that peak at or above the threshold."""
    return overheating.heat_peaks(load(spark, data_dir, "telemetry"))


HEAT_PEAKS_SQL = f"""
WITH {sql.READINGS}, stepped AS (
    SELECT *, row_number() OVER w AS n,
           us - lag(us) OVER w < 20000000 AND temperature > lag(temperature) OVER w AS rose,
           lead(us) OVER w - us < 20000000 AND lead(temperature) OVER w < temperature AS will_fall
    FROM readings {sql.RACK_WINDOW}
)
SELECT rack_id, ts, seq, temperature,
       n - max(if(rose, NULL, n)) OVER behind AS rises,
       min(if(will_fall, NULL, n)) OVER ahead - n AS falls,
       max(if(rose, NULL, ts)) OVER behind AS started_at,
       min(if(will_fall, NULL, ts)) OVER ahead AS ended_at
FROM stepped
WINDOW behind AS (PARTITION BY rack_id ORDER BY n), ahead AS (PARTITION BY rack_id ORDER BY n DESC)
QUALIFY temperature >= 100 AND rises >= 2 AND falls >= 2
"""


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings well above the rack's minimum temperature over the preceding minute."""
    return overheating.temperature_jumps(load(spark, data_dir, "telemetry"))


TEMPERATURE_JUMPS_SQL = f"""
WITH {sql.READINGS}
SELECT rack_id, ts, seq, temperature, min(temperature) OVER w AS baseline,
       temperature - baseline AS rise, count(*) OVER w AS compared
FROM readings
WINDOW w AS (PARTITION BY rack_id ORDER BY us RANGE BETWEEN 59999999 PRECEDING AND 1 PRECEDING)
QUALIFY rise >= 25
"""


def surge_then_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each voltage surge to the rack's next warning within 30 seconds."""
    return voltage.find_warnings_after_surges(load(spark, data_dir, "telemetry"))


SURGE_THEN_WARNING_SQL = f"""
WITH {sql.WARNINGS}
SELECT s.rack_id, s.seq AS surge_seq, s.ts AS surge_ts, s.voltage, w.seq AS warning_seq,
       w.average_temperature, w.us - s.us AS lag_us
FROM (FROM rack_events WHERE {sql.IS_SURGE}) s JOIN warnings w
  ON w.rack_id = s.rack_id AND w.us BETWEEN s.us AND s.us + 29999999
 AND (w.us, w.seq) > (s.us, s.seq)
QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY w.us, w.seq) = 1
"""


def warning_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each warning with the rack's previous warning and label the temperature trend."""
    return alerts.pair_consecutive_warnings(load(spark, data_dir, "telemetry"))


WARNING_PAIRS_SQL = f"""
WITH {sql.WARNINGS}
SELECT w.rack_id, w.ts, w.seq, p.ts AS first_ts, p.seq AS first_seq,
       p.average_temperature AS first_average, w.average_temperature AS second_average,
       CASE WHEN second_average > first_average THEN 'rising'
            WHEN second_average < first_average THEN 'falling' ELSE 'level' END AS trend
FROM warnings w JOIN warnings p ON w.previous_seq = p.seq WHERE w.since_previous_us < 20000000
"""


def alert_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long the rack took to cool below the threshold after each alert."""
    return alerts.find_alert_recoveries(load(spark, data_dir, "telemetry"))


ALERT_RECOVERY_SQL = f"""
WITH {sql.WARNINGS}, ahead AS (
    SELECT seq, min(if({sql.IS_READING} AND temperature < 100, {{'us': us, 'seq': seq}}, NULL))
                OVER (PARTITION BY rack_id ORDER BY us DESC, seq DESC) AS cool
    FROM rack_events
)
SELECT rack_id, ts, seq, cool.seq AS recovery_seq, cool.us - us AS recovery_us,
       coalesce(recovery_us >= 60000000, true) AS overdue
FROM warnings JOIN ahead USING (seq) WHERE is_alert
"""


def alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of three alerts on the same rack within a minute."""
    return alerts.find_alert_escalations(load(spark, data_dir, "telemetry"))


ALERT_ESCALATIONS_SQL = f"""
WITH {sql.WARNINGS}
SELECT rack_id, ts, seq, lag(seq, 2) OVER w AS first_seq,
       average_temperature - lag(average_temperature, 2) OVER w AS rise
FROM warnings WHERE is_alert {sql.RACK_WINDOW} QUALIFY us - lag(us, 2) OVER w < 60000000
"""


def aisle_alert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive alerts on different racks in the same aisle within a minute."""
    telemetry = load(spark, data_dir, "telemetry")
    racks = load(spark, data_dir, "racks")
    return alerts.find_aisle_alert_pairs(telemetry, racks)


AISLE_ALERT_PAIRS_SQL = f"""
WITH {sql.WARNINGS}
SELECT aisle_id, rack_id, ts, seq,
       lag(rack_id) OVER w AS first_rack_id, lag(seq) OVER w AS first_seq
FROM warnings JOIN racks USING (rack_id) WHERE is_alert AND aisle_id IS NOT NULL
WINDOW w AS (PARTITION BY aisle_id ORDER BY us, seq)
QUALIFY first_rack_id <> rack_id AND us - lag(us) OVER w < 60000000
"""


def maintenance_muting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts, flagging those within a maintenance window as muted."""
    maintenance = load(spark, data_dir, "maintenance_windows")
    return alerts.flag_muted_alerts(load(spark, data_dir, "telemetry"), maintenance)


MAINTENANCE_MUTING_SQL = f"""
WITH {sql.WARNINGS}
SELECT a.rack_id, ts, seq, count(window_id) > 0 AS muted, min(window_id) AS window_id
FROM (FROM warnings WHERE is_alert) a LEFT JOIN maintenance_windows m
  ON m.rack_id = a.rack_id AND epoch_us(starts_at) <= us
 AND (ends_at IS NULL OR epoch_us(ends_at) > us)
GROUP BY a.rack_id, ts, seq
"""
