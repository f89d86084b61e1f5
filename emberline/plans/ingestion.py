"""Telemetry ingestion and export queries: raw messages, probe uploads, fixes and console lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.jobs.fixes import TelemetryTable
from emberline.jobs.ingestion import read_line_outcomes, load_messages
from emberline.jobs.retention import EventArchive
from emberline.monitor import DEFAULT_RULES, find_warnings, flag_alerts
from emberline.plans import sql_parts as sql
from emberline.sinks.writing import write_lines
from emberline.sources.collectors import collector_timeline
from emberline.sources.console import format_console_lines
from emberline.sources.probes import explode_probe_uploads
from emberline.sources.tables import load
from emberline.workspace import new_scratch_path


def telemetry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw JSON and CSV messages and return the parse result for each line."""
    output_dir = new_scratch_path(spark, "messages")
    load_messages(load(spark, data_dir, "feed_lines"), output_dir)
    return read_line_outcomes(spark, output_dir)


TELEMETRY_SCAN_SQL = r"""
WITH split AS (
    SELECT line_id, ['$.seq', '$.rack_id', '$.ts', '$.kind', '$.temperature', '$.voltage'] AS paths,
           CASE WHEN line_format = 'json' AND json_valid(body) THEN body END AS document,
           CASE WHEN json_type(document) = 'OBJECT'
                THEN [json_extract_string(document, path) FOR path IN paths]
                WHEN line_format = 'csv' THEN [nullif(cell, '') FOR cell IN string_split(body, ',')]
           END AS cells,
           [nullif(json_type(document, path), 'NULL') = 'VARCHAR' FOR path IN paths] AS quoted
    FROM feed_lines
), typed AS (
    SELECT line_id, cells, quoted,
           [if(cell ~ '[-+]?\d+', try_cast(cell AS BIGINT), NULL) FOR cell IN cells] AS integers,
           [if(cell ~ '[-+.\deE]+' AND isfinite(try_cast(cell AS DOUBLE)),
               try_cast(cell AS DOUBLE), NULL) FOR cell IN cells] AS numbers,
           regexp_extract(cells[3], '^(\d{4})-?(\d\d)-?(\d\d)T([01]\d|2[0-3])(?::?(\d\d)'
                                    || '(?::?(\d\d(?:[.,]\d+)?))?)?(Z|[-+][:\d]+)$',
                          ['y', 'mo', 'd', 'h', 'mi', 's', 'z']) AS t,
           make_timestamp(epoch_us(try_cast(format(
               '{}-{}-{}T{}:{:0>2}:{:0>2}{}',
               t['y'], t['mo'], t['d'], t['h'], t['mi'], replace(t['s'], ',', '.'), t['z']
           ) AS TIMESTAMPTZ))) AS instant
    FROM split
), judged AS (
    SELECT line_id,
           {'seq': integers[1], 'rack_id': integers[2], 'ts': instant, 'kind': cells[4],
            'temperature': numbers[5], 'voltage': numbers[6]} AS event,
           CASE WHEN len(cells) IS DISTINCT FROM 6
                  OR quoted[1] OR quoted[2] OR quoted[5] OR quoted[6]
                  OR NOT quoted[3] OR NOT quoted[4]
                  OR list_count(cells) > list_count(integers[1:2]) + list_count([instant])
                                         + list_count([cells[4]]) + list_count(numbers[5:6])
                THEN 'malformed'
                WHEN list_count(cells[1:3]) < 3 THEN 'incomplete' ELSE 'ok' END AS status
    FROM typed
)
SELECT line_id, status, unnest(if(status = 'ok', event, NULL)) FROM judged
"""


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode probe uploads into one row per temperature or power event."""
    return explode_probe_uploads(load(spark, data_dir, "probe_uploads"))


TYPED_EVENTS_SQL = f"""
WITH uploads AS (SELECT DISTINCT * FROM probe_uploads WHERE rack_id IS NOT NULL), entries AS (
    SELECT upload_id, 'temperature' AS kind, entry_no, rack_id, received_at, entry.ts,
           entry.temperature, NULL AS voltage
    FROM uploads, unnest(temperatures) WITH ORDINALITY t(entry, entry_no) WHERE entry IS NOT NULL
    UNION ALL
    SELECT upload_id, 'power', entry_no, rack_id, received_at, entry.ts, NULL, entry.voltage
    FROM uploads, unnest(voltages) WITH ORDINALITY t(entry, entry_no) WHERE entry IS NOT NULL
)
SELECT upload_id, kind, entry_no::INT AS entry_no, rack_id,
       {sql.to_utc("coalesce(e.ts, received_at)")} AS ts, e.ts IS NULL AS stamped, temperature, voltage
FROM entries e
"""


def all_collector_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings after merging events from all four collectors into one timeline per rack."""
    source_tables = ("telemetry", "feed_lines", "console_lines", "probe_uploads")
    events = collector_timeline(
        *(load(spark, data_dir, table) for table in source_tables)
    )
    first_collector = F.col("first.collector").alias("first_collector")
    return flag_alerts(
        find_warnings(events, DEFAULT_RULES, first_collector), DEFAULT_RULES
    ).frame(
        "rack_id",
        "ts",
        "collector",
        "seq",
        "first_collector",
        "average_temperature",
        "is_alert",
    )


ALL_COLLECTOR_WARNINGS_SQL = f"""
WITH {sql.EVENTS}, {sql.CONSOLE_EVENTS}, collected AS (
    SELECT *, 'gateway' AS collector FROM rack_events
    UNION ALL BY NAME SELECT *, 'console' AS collector FROM console_events
    UNION ALL BY NAME SELECT *, 'messages' AS collector FROM ({TELEMETRY_SCAN_SQL})
    UNION ALL BY NAME SELECT *, upload_id AS seq, 'probes' AS collector FROM ({TYPED_EVENTS_SQL})
), once AS (
    SELECT DISTINCT rack_id, ts, epoch_us(ts) AS us, collector, seq, entry_no, kind,
           CASE kind WHEN 'temperature' THEN temperature WHEN 'power' THEN voltage END AS measure
    FROM collected WHERE rack_id IS NOT NULL
), merged AS (
    SELECT *, measure AS temperature, row_number() OVER w AS n,
           lag(collector) OVER w AS first_collector
    FROM once WINDOW w AS (PARTITION BY rack_id ORDER BY us, collector, seq, entry_no,
                           kind NULLS FIRST, measure NULLS FIRST)
), {sql.warnings_cte(source="merged", order="n")}
SELECT rack_id, ts, collector, seq, first_collector, average_temperature, is_alert FROM warnings
"""


def telemetry_fix_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the telemetry table, merge the fixes into it, and return the corrected rows."""
    table = TelemetryTable(spark, new_scratch_path(spark, "corrected"))
    table.create(load(spark, data_dir, "telemetry"))
    table.merge(load(spark, data_dir, "telemetry_fixes"))
    return table.read()


TELEMETRY_FIX_MERGE_SQL = (
    f"WITH {sql.CORRECTED} SELECT * EXCLUDE (arrived_at) FROM corrected"
)


def archive_retention_job(
    spark: SparkSession, data_dir: str, before: date = date(2025, 6, 15)
) -> DataFrame:
    """Return the archive with dates earlier than `before` pruned to the events the monitor needs."""
    archive = EventArchive(spark, new_scratch_path(spark, "archive"))
    archive.create(load(spark, data_dir, "telemetry"))
    archive.thin(before)
    return archive.read()


ARCHIVE_RETENTION_JOB_SQL = f"""
WITH {sql.EVENTS}, flagged AS (SELECT *, {sql.IS_HOT} AS hot FROM rack_events)
SELECT seq, rack_id, ts, kind, temperature, voltage, ts::DATE AS event_date
FROM flagged {sql.RACK_WINDOW} QUALIFY hot OR lag(hot) OVER w OR event_date >= DATE '2025-06-15'
"""


def render_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each distinct event with a non-null rack ID and measurement as a line of text."""
    console_lines = format_console_lines(load(spark, data_dir, "telemetry"))
    write_lines(
        console_lines, F.col("line"), folder or new_scratch_path(spark, "event-lines")
    )
    return console_lines


RENDER_RECORDS_SQL = f"""
WITH measured AS (
    SELECT DISTINCT seq, rack_id, if(kind = 'power', 'PowerEvent', 'TemperatureEvent') AS name,
           CASE kind WHEN 'temperature' THEN temperature WHEN 'power' THEN voltage END AS measure
    FROM telemetry WHERE rack_id IS NOT NULL AND measure IS NOT NULL
)
SELECT seq, name || '(' || rack_id || ', ' || {sql.format_double("measure")} || ')' AS line
FROM measured
"""
