"""Queries for telemetry data quality, regular time series and sampling."""

from pyspark.sql import DataFrame, SparkSession

from emberline.analysis import feed_health, series
from emberline.jobs import extracts
from emberline.plans import sql_parts as sql
from emberline.sources.tables import load
from emberline.workspace import new_scratch_path


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rack's data quality issues that can cause missed or false warnings."""
    return feed_health.build_quality_report(load(spark, data_dir, "telemetry"))


TELEMETRY_QUALITY_REPORT_SQL = """
WITH once AS (
    SELECT *, coalesce(kind IN ('temperature', 'power'), false) AS known,
           if(kind = 'power', voltage, temperature) AS own,
           if(kind = 'power', temperature, voltage) AS other
    FROM (SELECT *, count(*) AS copies FROM telemetry GROUP BY ALL)
)
SELECT rack_id, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (ts IS NULL) AS missing_ts, count(*) FILTER (NOT known) AS unknown_kind,
       count(*) FILTER (known AND isfinite(own) IS NOT TRUE) AS bad_measure,
       count(other) FILTER (known) AS stray_measure,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(ts) > 5000000) AS late_rows,
       count(*) FILTER (ts > arrived_at) AS clock_ahead
FROM once GROUP BY rack_id
"""


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events that a global five-second watermark would drop."""
    return feed_health.find_events_behind_watermark(load(spark, data_dir, "telemetry"))


EVENT_TIME_WATERMARK_SQL = f"""
WITH {sql.EVENTS}
SELECT seq, rack_id, ts, max(ts) OVER w - INTERVAL 5 SECOND AS watermark_ts,
       epoch_us(watermark_ts) - us AS behind_us
FROM rack_events
WINDOW w AS (ORDER BY arrived_us, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_us >= 0
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report the same value at least eight times in a row."""
    return feed_health.find_stuck_sensors(load(spark, data_dir, "telemetry"))


STUCK_SENSORS_SQL = f"""
WITH {sql.READINGS}, compared AS (
    SELECT *, temperature IS DISTINCT FROM lag(temperature) OVER w AS changed
    FROM readings {sql.RACK_WINDOW}
), runs AS (SELECT *, count_if(changed) OVER w AS run FROM compared {sql.RACK_WINDOW})
SELECT rack_id, first(seq ORDER BY us, seq) AS first_seq,
       min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS readings, max(temperature) AS temperature
FROM runs GROUP BY rack_id, run HAVING count(*) >= 8
"""


def heavy_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: racks that account for at least 1% of an hour's rows."""
    return feed_health.heavy_racks(load(spark, data_dir, "telemetry"))


HEAVY_RACKS_SQL = f"""
SELECT {sql.period_start("1 hour", sql.to_utc("arrived_at"))} AS hour_start, rack_id,
       (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS total_rows,
       count(*) AS rows_estimate
FROM telemetry WHERE rack_id IS NOT NULL GROUP BY hour_start, rack_id
QUALIFY rows_estimate * 100 >= total_rows
"""


def rack_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summary statistics per rack and minute, then read the table back."""
    output_path = new_scratch_path(spark, "minutes")
    return extracts.write_minute_stats(load(spark, data_dir, "telemetry"), output_path)


RACK_MINUTE_STATS_SQL = f"""
WITH {sql.EVENTS}, measured AS (
    SELECT *, if({sql.IS_READING}, temperature, NULL) AS reading FROM rack_events
)
SELECT rack_id, {sql.period_start("1 minute")} AS minute_start, count(*) AS event_count,
       count(reading) AS readings, count(*) FILTER (reading >= 100) AS hot_readings,
       min(reading) AS min_temperature, max(reading) AS max_temperature,
       avg(reading) AS mean_temperature, arg_max(reading, (us, seq)) AS last_temperature,
       avg(voltage) FILTER ({sql.IS_VOLTAGE}) AS mean_voltage
FROM measured GROUP BY ALL
"""


def telemetry_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each rack's temperature and voltage to a common ten-second grid."""
    return series.resample_to_grid(load(spark, data_dir, "telemetry"))


TELEMETRY_GRID_SQL = f"""
WITH {sql.EVENTS}, offered AS (
    SELECT *, {sql.period_start("10 seconds")} + to_seconds(unnest([0, 10, 20, 30])) AS grid_ts
    FROM rack_events WHERE {sql.IS_READING} OR {sql.IS_VOLTAGE}
)
SELECT rack_id, grid_ts,
       arg_max(temperature, (us, seq)) FILTER (kind = 'temperature') AS temperature,
       arg_max(voltage, (us, seq)) FILTER (kind = 'power') AS voltage
FROM offered WHERE epoch_us(grid_ts) - us BETWEEN 0 AND 29999999 GROUP BY rack_id, grid_ts
"""


def time_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and degree-seconds above the threshold per rack and hour."""
    return series.time_above_threshold(load(spark, data_dir, "telemetry"))


TIME_ABOVE_THRESHOLD_SQL = f"""
WITH {sql.READINGS}, held AS (
    SELECT *, least(lead(us) OVER w, us + 60000000) AS until_us,
           {sql.period_start("1 hour")} + to_hours(unnest([0, 1])) AS hour_start
    FROM readings {sql.RACK_WINDOW}
), pieces AS (
    SELECT *, least(until_us, epoch_us(hour_start) + 3600000000)
              - greatest(us, epoch_us(hour_start)) AS held_us
    FROM held
)
SELECT rack_id, hour_start, sum(held_us)::BIGINT AS covered_us,
       sum(if(temperature >= 100, held_us, 0))::BIGINT AS hot_us,
       sum(greatest(temperature - 100, 0) * held_us / 1e6) AS degree_seconds
FROM pieces WHERE held_us > 0 GROUP BY ALL
"""


def temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature percentiles per rack model and hour."""
    racks = load(spark, data_dir, "racks")
    return series.compute_temperature_quantiles(
        load(spark, data_dir, "telemetry"), racks
    )


def rack_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of each site's racks, write their full histories and return the sampled racks."""
    telemetry = load(spark, data_dir, "telemetry")
    racks = load(spark, data_dir, "racks")
    return extracts.sample_racks(
        telemetry, racks, new_scratch_path(spark, "rack-sample")
    )
