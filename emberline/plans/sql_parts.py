"""Shared CTEs and SQL fragments for building the DuckDB reference queries.

The queries define the expected results and favor clarity over scalability. Timestamps are
timezone-naive UTC, and `us` is `ts` in epoch microseconds.
"""


def to_utc(column: str) -> str:
    """Return SQL that converts a stored timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def period_start(interval: str, column: str = "ts") -> str:
    """Return SQL for the start of the epoch-aligned time bucket containing a timestamp."""
    return f"time_bucket(INTERVAL '{interval}', {column}, TIMESTAMP '1970-01-01')"


def is_hot(threshold: str = "100") -> str:
    """Return a SQL predicate matching temperature events at or above `threshold`."""
    condition = f"kind = 'temperature' AND temperature >= {threshold} AND NOT isnan(temperature)"
    return f"coalesce({condition}, false)"


def format_double(value: str) -> str:
    """Return SQL that formats a double as a string, based on DuckDB's shortest representation."""
    digits = f"trim(regexp_replace(split_part({value}::VARCHAR, 'e', 1), '[-.]', '', 'g'), '0')"
    exponent = (
        f"split_part(printf('%.*e', len({digits})::INT - 1, {value}), 'e', 2)::INT"
    )
    return f"""CASE
    WHEN isnan({value}) THEN 'NaN'
    WHEN isinf({value}) THEN if({value} < 0, '-Infinity', 'Infinity')
    WHEN {value} = 0 OR abs({value}) >= 1e-3 AND abs({value}) < 1e7 THEN {value}::VARCHAR
    ELSE if({value} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
         || 'E' || {exponent} END"""


def events(
    name: str = "rack_events",
    source: str = "telemetry",
    ts: str = "ts",
    where: str = "true",
) -> str:
    """Build a CTE of deduplicated events from `source`, using column `ts` as the event time."""
    return f"""{name} AS (
    SELECT DISTINCT seq, rack_id, {to_utc(f"t.{ts}")} AS ts, epoch_us(t.{ts}) AS us,
           kind, temperature, voltage, epoch_us(arrived_at) AS arrived_us
    FROM {source} t WHERE rack_id IS NOT NULL AND t.{ts} IS NOT NULL AND {where}
)"""


def warnings_cte(
    name: str = "warnings",
    source: str = "rack_events",
    threshold: str = "100",
    keys: str = "rack_id",
    order: str = "us, seq",
    bound_us: str = "10000000",
) -> str:
    """Build CTEs for the warnings in `source`, with `is_alert`. Alerts use twice `bound_us`."""
    window = f"WINDOW w AS (PARTITION BY {keys} ORDER BY {order})"
    return f"""{name}_only AS (
    SELECT *, lag(seq) OVER w AS first_seq, lag(ts) OVER w AS first_ts,
           lag(temperature) OVER w AS first_temperature,
           (lag(temperature) OVER w + temperature) / 2 AS average_temperature
    FROM {source} {window}
    QUALIFY {is_hot(threshold)} AND lag({is_hot(threshold)}) OVER w AND us - lag(us) OVER w < {bound_us}
), {name} AS (
    SELECT *, lag(seq) OVER w AS previous_seq, us - lag(us) OVER w AS since_previous_us,
           coalesce(us - lag(us) OVER w < 2 * {bound_us}
                    AND lag(average_temperature) OVER w < average_temperature, false) AS is_alert
    FROM {name}_only {window}
)"""


def select_records(source: str = "warnings", *extra_columns: str) -> str:
    """Build a query returning one row per warning in `source` and an additional row per alert."""
    extra_sql = "".join(f", {column}" for column in extra_columns)
    return f"""
SELECT 'warning' AS record_type, rack_id, ts, seq, average_temperature{extra_sql} FROM {source}
UNION ALL SELECT 'alert', rack_id, ts, seq, NULL{extra_sql} FROM {source} WHERE is_alert
"""


RACK_WINDOW = "WINDOW w AS (PARTITION BY rack_id ORDER BY us, seq)"
IS_HOT = is_hot()
IS_SURGE = "coalesce(kind = 'power' AND voltage >= 115 AND NOT isnan(voltage), false)"
IS_READING = "coalesce(kind = 'temperature' AND isfinite(temperature), false)"
IS_VOLTAGE = "coalesce(kind = 'power' AND isfinite(voltage), false)"
TRIPPED = """EXISTS (
    FROM shutdowns s WHERE s.rack_id = warnings.rack_id AND cause = 'thermal'
    AND epoch_us(tripped_at) - us BETWEEN 1 AND 120000000)"""

EVENTS = events()
READINGS = events("readings", where=IS_READING)
ON_TIME_EVENTS = events(where="epoch_us(arrived_at) - epoch_us(t.ts) <= 5000000")
WARNINGS = f"{EVENTS}, {warnings_cte()}"
ON_TIME_WARNINGS = f"{ON_TIME_EVENTS}, {warnings_cte()}"
STAMPED_WARNINGS = f"{events(ts='arrived_at')}, {warnings_cte()}"

# Requires a preceding CTE named rack_events.
LIMIT_WARNINGS = f"""limits AS (
    SELECT rack_id, epoch_us(valid_from) AS from_us,
           CASE WHEN NOT isnan(threshold) THEN threshold ELSE 100 END AS threshold
    FROM rack_limits
    QUALIFY row_number() OVER (PARTITION BY rack_id, valid_from ORDER BY change_id DESC) = 1
), judged AS (
    SELECT e.*, coalesce(l.threshold, 100) AS threshold
    FROM rack_events e ASOF LEFT JOIN limits l ON e.rack_id = l.rack_id AND e.us >= l.from_us
), {warnings_cte(source="judged", threshold="threshold")}"""

# Requires a preceding CTE named rack_events and includes the final SELECT.
CATALOG_MATCHES = f"""numbered AS (
    SELECT *, row_number() OVER w AS n,
           CASE kind WHEN 'temperature' THEN temperature WHEN 'power' THEN voltage END AS measure
    FROM rack_events {RACK_WINDOW}
), rule_steps AS (
    SELECT rule_id, within_ms, len(steps) AS length, unnest(steps) AS step,
           generate_subscripts(steps, 1) AS place
    FROM pattern_rules WHERE enabled
)
SELECT rule_id, rack_id, max(ts) AS ts, arg_max(seq, n) AS seq, arg_min(seq, n) AS first_seq
FROM numbered JOIN rule_steps
  ON (step.kind IS NULL OR kind = step.kind)
 AND (step.low IS NULL OR measure >= step.low AND NOT isnan(measure))
 AND (step.high IS NULL OR measure < step.high AND NOT isnan(step.high))
GROUP BY rule_id, rack_id, n - place, length, within_ms
HAVING count(*) = length AND max(us) - min(us) < within_ms::BIGINT * 1000"""

CONSOLE_EVENTS = rf"""printed AS (
    SELECT DISTINCT line_id, logged_at, regexp_extract(
        trim(body, ' '),
        '^(?:\d+> )?(Temperature|Power)Event\((-?\d+), (NaN|-?\d+(?:\.\d+)?(?:E[-+]?\d+)?)\)$',
        ['kind', 'rack', 'measure']) AS part
    FROM console_lines
), console_events AS (
    SELECT line_id AS seq, try_cast(part.rack AS BIGINT) AS rack_id, {to_utc("logged_at")} AS ts,
           epoch_us(logged_at) AS us, lower(part.kind) AS kind,
           try_cast(part.measure AS DOUBLE) AS temperature
    FROM printed WHERE rack_id IS NOT NULL
)"""

CORRECTED = f"""applied AS (
    SELECT * FROM telemetry_fixes WHERE fix_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY issued_at DESC, fix_id DESC) = 1
), corrected AS (
    SELECT DISTINCT seq, rack_id, {to_utc("ts")} AS ts, kind, temperature, voltage, arrived_at,
           NULL::BIGINT AS fix_id
    FROM telemetry WHERE seq NOT IN (SELECT seq FROM applied)
    UNION ALL
    SELECT seq, rack_id, {to_utc("ts")}, kind, temperature, voltage, issued_at, fix_id
    FROM applied WHERE fix_type = 'upsert'
)"""
