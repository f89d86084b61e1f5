"""Queries that analyze heat propagation over the rack airflow graph."""

from pyspark.sql import DataFrame, SparkSession

from emberline.analysis import airflow
from emberline.monitor import monitor
from emberline.plans import sql_parts as sql
from emberline.sources.tables import load


def heat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerting racks into connected components of the airflow graph per 15-minute window."""
    warnings = monitor(load(spark, data_dir, "telemetry"))
    return airflow.find_heat_clusters(warnings, load(spark, data_dir, "airflow_links"))


HEAT_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.WARNINGS}, alerted AS (
    SELECT DISTINCT {sql.period_start("15 minutes")} AS window_start, rack_id FROM warnings WHERE is_alert
), neighbours AS (
    SELECT unnest([from_rack_id, to_rack_id]) AS member, unnest([to_rack_id, from_rack_id]) AS other
    FROM airflow_links
), connected AS (
    SELECT window_start, rack_id, rack_id AS member FROM alerted
    UNION
    SELECT c.window_start, c.rack_id, other FROM connected c JOIN neighbours USING (member)
    JOIN alerted a ON a.window_start = c.window_start AND a.rack_id = other
)
SELECT window_start, rack_id, min(member) AS cluster_rack_id, count(*) AS cluster_size
FROM connected GROUP BY ALL
"""


def heat_spread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each warning onset upstream to the rack where the heat originated."""
    links = load(spark, data_dir, "airflow_links")
    return airflow.trace_heat_origins(load(spark, data_dir, "telemetry"), links)


HEAT_SPREAD_ROOTS_SQL = f"""
WITH RECURSIVE {sql.WARNINGS}, onsets AS (
    FROM warnings WHERE coalesce(since_previous_us >= 120000000, true)
), parents AS (
    SELECT o.seq, arg_max(p.seq, (p.us, p.seq)) AS parent_seq
    FROM onsets o JOIN airflow_links ON to_rack_id = o.rack_id AND from_rack_id <> to_rack_id
    JOIN onsets p ON p.rack_id = from_rack_id AND o.us - p.us BETWEEN 1 AND 119999999
    GROUP BY o.seq
), children AS (
    SELECT rack_id, ts, seq, parent_seq FROM onsets LEFT JOIN parents USING (seq)
), traced AS (
    SELECT *, seq AS root_seq, rack_id AS root_rack_id, 0 AS depth
    FROM children WHERE parent_seq IS NULL
    UNION ALL
    SELECT c.*, root_seq, root_rack_id, depth + 1
    FROM children c JOIN traced t ON c.parent_seq = t.seq
)
SELECT * FROM traced
"""


def heat_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest airflow travel time from a thermal shutdown to each downstream rack."""
    links = load(spark, data_dir, "airflow_links")
    return airflow.compute_propagation_times(load(spark, data_dir, "shutdowns"), links)


HEAT_TRAVEL_TIMES_SQL = """
WITH RECURSIVE routes(rack_id, best) USING KEY (rack_id) AS (
    SELECT DISTINCT rack_id, [0, rack_id] FROM shutdowns WHERE cause = 'thermal'
    UNION ALL
    SELECT to_rack_id, min([r.best[1] + travel_s, r.best[2]])
    FROM routes r JOIN airflow_links ON from_rack_id = r.rack_id AND travel_s > 0
    LEFT JOIN recurring.routes known ON known.rack_id = to_rack_id
    WHERE known.best IS NULL OR [r.best[1] + travel_s, r.best[2]] < known.best
    GROUP BY to_rack_id
)
SELECT rack_id, best[1] AS total_s, best[2] AS source_rack_id FROM routes
"""


def steady_heat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rack's steady-state heat load: its own load plus heat from incoming airflow."""
    links = load(spark, data_dir, "airflow_links")
    return airflow.compute_heat_load(load(spark, data_dir, "telemetry"), links)


STEADY_HEAT_LOAD_SQL = f"""
WITH RECURSIVE {sql.EVENTS}, usable AS (
    SELECT *, air_share / sum(air_share) OVER (PARTITION BY from_rack_id) / 2 AS weight
    FROM airflow_links WHERE from_rack_id <> to_rack_id AND isfinite(air_share) AND air_share > 0
), own AS (
    SELECT rack_id, 1 + count(*) FILTER (hot) AS own_load FROM (
        SELECT rack_id, {sql.IS_HOT} AS hot FROM rack_events
        UNION ALL SELECT unnest([from_rack_id, to_rack_id]), false FROM usable)
    GROUP BY rack_id
), passed AS (
    SELECT rack_id, own_load::DOUBLE AS amount, 0 AS hops FROM own
    UNION ALL
    SELECT to_rack_id, sum(amount * weight), hops + 1
    FROM passed JOIN usable ON from_rack_id = rack_id WHERE hops < 80 GROUP BY to_rack_id, hops
)
SELECT rack_id, own_load, sum(amount) AS total_load
FROM own JOIN passed USING (rack_id) GROUP BY ALL
"""
