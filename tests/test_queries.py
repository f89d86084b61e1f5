"""Test that each built-in query returns the same result as its reference SQL."""

import pytest

from emberline.plans.index import QUERIES, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# All matcher and monitor variants that order events within a key.
CORE_QUERIES = (
    "key_by subtype_condition sequence_within strict_sequence match_pattern match_select"
    " match_flat_select pair_average temperature_warnings warning_pairs temperature_alerts"
    " warning_sink alert_sink monitoring_job event_time_watermark stream_warnings stream_alerts"
    " stream_match_expiry"
).split()


def mark_thorough_except(*always_run: str) -> list:
    marks = {
        name: [] if name in always_run else [pytest.mark.thorough]
        for name in QUERIES_WITH_SQL
    }
    return [pytest.param(name, marks=marks[name]) for name in QUERIES_WITH_SQL]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert (
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    mark_thorough_except(
        *CORE_QUERIES,
        "temperature_jumps",
        "rack_limit_alerts",
        "threshold_sweep",
        "stream_history_handover",
    ),
)
def test_matches_sql_on_sliced_edge_case_tables(spark, sliced, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    mark_thorough_except(
        "temperature_alerts",
        "monitoring_job",
        "telemetry_scan",
        "console_replay_job",
        "rule_matches",
    ),
)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)
