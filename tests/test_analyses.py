"""Boundary tests for the analysis queries, with hand-computed expected results."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.plans.index import QUERIES
from emberline.sources.tables import SCHEMAS, table_path
from tests.notation import at, parse, values


@pytest.fixture
def result_of(spark, tmp_path) -> Callable[..., list]:
    """Return a function that runs a query and collects its sorted rows. Omitted tables are empty."""

    def run_query(query_name: str, events: str, **tables: list[dict]) -> list:
        tables["telemetry"] = parse(events)
        for name, schema in SCHEMAS.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
            pq.write_table(arrow_table, table_path(str(tmp_path), name))
        result_df = QUERIES[query_name](spark, str(tmp_path))
        return values(result_df, *result_df.columns)

    return run_query


def test_peak_requires_two_strict_rises_and_falls_with_gaps_under_twenty_seconds(
    result_of,
):
    peak = "T70@0 T80@1 P@1.5 T90@2 T100@21.999 T99@22 T98@23 T98@24"
    plateau = "T80@0/2 T90@1/2 T110@2/2 T110@3/2 T90@4/2 T80@5/2"
    slow_rise = "T80@0/3 T90@20/3 T110@21/3 T90@22/3 T80@23/3"
    below_threshold = "T80@0/4 T90@1/4 T99.9@2/4 T90@3/4 T80@4/4"
    actual = result_of("heat_peaks", f"{peak} {plateau} {slow_rise} {below_threshold}")
    assert actual == [(1, 21.999, 5, 100, 3, 2, 0, 23)]


def test_grid_forward_fills_for_under_thirty_seconds_without_lookahead(result_of):
    assert result_of("telemetry_grid", "T1@10 T2@10 TNaN@15 P7@20.001") == [
        (1, 10, 2, None),
        (1, 20, 2, None),
        (1, 30, 2, 7),
        (1, 40, None, 7),
        (1, 50, None, 7),
    ]


def test_reading_duration_is_capped_at_one_minute_and_split_at_hour_boundary(result_of):
    actual = result_of(
        "time_above_threshold", "T100@0 T99@10 T150@3590 T110@3590 P@3595"
    )
    assert actual == [(1, 0, 80e6, 20e6, 100), (1, 3600, 50e6, 50e6, 500)]


def test_dropping_late_events_causes_false_positives_and_false_negatives(result_of):
    false_positive_events = "T100@0 T100@1 P@2+5 T120@3"
    false_negative_events = "T100@0/2 T100@1/2 T120@2+30.001/2"
    assert result_of(
        "lateness_impact", f"{false_positive_events} {false_negative_events}"
    ) == [
        (1, 2, 1, 1, 1, 1),
        (5, 1, 0, 1, 0, 1),
        (30, 1, 0, 1, 0, 1),
        (300, 0, 0, 0, 0, 0),
        (3600, 0, 0, 0, 0, 0),
    ]


def test_site_windows_count_each_warning_in_five_windows_and_drop_late_rows(result_of):
    events = "T100@298 T100@299 T120@300 T100@0/2 T100@1+5.001/2 T100@0/3 T104@1+5/3"
    assert result_of(
        "stream_site_windows", events, racks=[{"rack_id": 1, "site": "north"}]
    ) == [
        *[(None, 60 * minute, 1, 0, 102) for minute in range(-4, 1)],
        ("north", 0, 1, 0, 100),
        *[("north", 60 * minute, 2, 1, 110) for minute in range(1, 5)],
        ("north", 300, 1, 1, 110),
    ]


def test_events_complete_and_break_matches_across_collectors(result_of):
    body = "7,1,2025-06-15T00:00:01Z,temperature,110,"
    actual = result_of(
        "all_collector_warnings",
        "T100@0 T130@4",
        feed_lines=[{"line_id": 1, "line_format": "csv", "body": body}],
        console_lines=[
            {"line_id": 8, "logged_at": at(2), "body": "TemperatureEvent(1, 120.0)"}
        ],
        probe_uploads=[{"upload_id": 9, "rack_id": 1, "voltages": [(at(3), 100.0)]}],
    )
    assert actual == [
        (1, 1, "messages", 7, "gateway", 105, False),
        (1, 2, "console", 8, "messages", 115, True),
    ]


def test_hit_requires_strictly_later_thermal_shutdown_within_two_minutes(result_of):
    shutdowns = [(1, 122, "thermal"), (2, 1, "thermal"), (2, 5, "power")]
    actual = result_of(
        "alert_hit_rates",
        "T100@0 T100@1 T110@2 T100@0/2 T100@1/2",
        racks=[{"rack_id": 1, "model": "tall"}],
        shutdowns=[
            {
                "shutdown_id": second,
                "rack_id": rack,
                "tripped_at": at(second),
                "cause": cause,
            }
            for rack, second, cause in shutdowns
        ],
    )
    assert actual == [(None, 1, 0, 0, None), ("tall", 2, 0.5, 1, 1)]
