"""Tests that approximate aggregations stay within their stated error bounds."""

import numpy as np

from emberline.plans import live, reports, series
from emberline.plans import sql_parts as sql
from tests.comparing import connect_duckdb, collect_naive_utc_rows


def assert_quantiles(
    observed: list[float], estimates: list[float], probabilities: list[float]
) -> None:
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert np.mean(np.array(observed) < estimate) <= probability + 0.005
        assert np.mean(np.array(observed) <= estimate) >= probability - 0.005


def query_as_dict(data_dir: str, query: str) -> dict[tuple, object]:
    """Run `query` in DuckDB and return its last column, keyed by a tuple of the other columns."""
    return {
        tuple(key): value
        for *key, value in connect_duckdb(data_dir).sql(query).fetchall()
    }


def test_temperature_quantiles(spark, sample_dir):
    groups = query_as_dict(
        sample_dir,
        f"""WITH {sql.READINGS} SELECT model, {sql.period_start("1 hour")}, list(temperature)
            FROM readings LEFT JOIN racks USING (rack_id) GROUP BY ALL""",
    )
    quantiles_df = series.temperature_quantiles(spark, sample_dir)
    for model, hour, reading_count, *estimates in collect_naive_utc_rows(quantiles_df):
        observed = groups.pop((model, hour))
        assert reading_count == len(observed)
        assert_quantiles(observed, estimates, [0.5, 0.9, 0.99])
    assert not groups


def test_live_delay_quantiles(spark, odd_dir):
    groups = query_as_dict(
        odd_dir,
        f"""WITH {sql.EVENTS}
            SELECT site, {sql.period_start("15 minutes", "make_timestamp(arrived_us)")},
                   list(arrived_us - us)
            FROM rack_events LEFT JOIN racks USING (rack_id) GROUP BY ALL""",
    )
    quantiles_df = live.stream_delay_quantiles(spark, odd_dir)
    for (
        site,
        window_start,
        event_count,
        *estimates,
        max_delay,
    ) in collect_naive_utc_rows(quantiles_df):
        observed = groups.pop((site, window_start))
        assert (event_count, max_delay) == (len(observed), max(observed))
        assert_quantiles(observed, estimates, [0.5, 0.95, 0.99])
    assert not groups


def test_distinct_warned_racks(spark, sample_dir):
    groups = query_as_dict(
        sample_dir,
        f"""WITH {sql.WARNINGS}
            SELECT ['site_hour', 'site', 'fleet'][1 + grouping(site) + grouping(hour)], site, hour,
                   [count(*), count(DISTINCT rack_id)]
            FROM (SELECT *, {sql.period_start("1 hour")} AS hour FROM warnings)
            LEFT JOIN racks USING (rack_id) GROUP BY ROLLUP (site, hour)""",
    )
    for *key, warning_count, estimate in collect_naive_utc_rows(
        reports.distinct_warned_racks(spark, sample_dir)
    ):
        exact_warning_count, exact_rack_count = groups.pop(tuple(key))
        assert warning_count == exact_warning_count
        assert abs(estimate - exact_rack_count) <= max(2, 0.05 * exact_rack_count)
    assert not groups
