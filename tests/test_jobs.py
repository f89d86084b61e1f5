"""Tests for batch job output, idempotency and recovery from interrupted runs."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from emberline.analysis import catalog
from emberline.functions.times import (
    HOUR,
    build_hour_range_filter,
    to_epoch_micros,
    to_micros,
)
from emberline.jobs import revisions
from emberline.jobs.extracts import sample_racks
from emberline.jobs.fixes import TelemetryTable
from emberline.jobs.ingestion import read_line_outcomes, load_messages
from emberline.jobs.limits import merge_limit_changes
from emberline.jobs.monitoring import backfill, run_monitor
from emberline.jobs.retention import EventArchive
from emberline.jobs.revisions import catch_up, load_hour, restate
from emberline.monitor import Rules, monitor
from emberline.plans.ingestion import TELEMETRY_SCAN_SQL, render_records
from emberline.plans.matching import RULE_MATCHES_SQL, rule_matches
from emberline.sinks.results import ResultStore
from emberline.sinks.writing import get_latest_version_path
from emberline.sources.tables import SCHEMAS, load
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.failures import stopped_before_publishing
from tests.notation import at, frame, values


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def read_stored_records(store: ResultStore) -> list[tuple]:
    return values(store.read(), "ts", "record_type", "average_temperature")


def make_fixes(spark, *fixes: tuple):
    """Build rack 1 fixes from (fix_id, seq, issued_second, fix_type, event_second, temperature) tuples."""
    rows = [
        (
            fix_id,
            seq,
            at(issued_second),
            fix_type,
            1,
            at(event_second),
            "temperature",
            temperature,
            None,
        )
        for fix_id, seq, issued_second, fix_type, event_second, temperature in fixes
    ]
    return spark.createDataFrame(rows, SCHEMAS["telemetry_fixes"])


def test_monitor_quarantines_with_reason_and_overwrites_results_on_rerun(
    spark, tmp_path
):
    run_monitor(frame(spark, "T100@3600 T100@3601 P@0/null"), str(tmp_path))
    store = run_monitor(frame(spark, "T100@0 T110@1 T120@2 P@0/null"), str(tmp_path))
    assert read_stored_records(store) == [
        (1, "warning", 105),
        (2, "alert", None),
        (2, "warning", 115),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert values(quarantine_df, "seq", "reason") == [(4, "missing rack_id")]


def test_backfill_overwrites_only_requested_range(spark, tmp_path):
    events = "T100@10 T100@11 T95@3573 T95@3582 T96@3599 T97@3600 T100@7200 T100@7201"
    telemetry_df = frame(spark, events)
    run_monitor(telemetry_df, str(tmp_path))
    files_before = list_data_files(tmp_path / "warnings")
    out_of_range = [(11, "warning", 100), (7201, "warning", 100)]

    store = backfill(telemetry_df, str(tmp_path), at(3600), at(7200), Rules(95))
    assert read_stored_records(store) == sorted(
        [*out_of_range, (3600, "alert", None), (3600, "warning", 96.5)]
    )
    files_after = list_data_files(tmp_path / "warnings")
    assert files_before < files_after

    backfill(telemetry_df, str(tmp_path), at(3600), at(7200), Rules(95))
    assert list_data_files(tmp_path / "warnings") == files_after

    assert (
        read_stored_records(
            backfill(telemetry_df, str(tmp_path), at(3000), at(7200), Rules(200))
        )
        == out_of_range
    )


def test_hourly_loads_revise_results_and_resume_after_failure(spark, tmp_path):
    telemetry_df = frame(
        spark, "T100@0 T110@2 T120@4 P@1+3600 T130@3+3600 T100@3599/2 T100@3600/2"
    )
    output_dir = str(tmp_path)
    with stopped_before_publishing(f"revisions/load-{at(7200).timestamp():.0f}"):
        catch_up(telemetry_df, output_dir)

    assert values(
        catch_up(telemetry_df, output_dir),
        "run_end",
        "ts",
        "record_type",
        "change_type",
    ) == [
        (3600, 2, "warning", "insert"),
        (3600, 4, "alert", "insert"),
        (3600, 4, "warning", "insert"),
        (7200, 2, "warning", "delete"),
        (7200, 3, "warning", "insert"),
        (7200, 4, "warning", "update"),
        (7200, 3600, "warning", "insert"),
    ]
    assert read_stored_records(ResultStore(spark, output_dir)) == [
        (3, "warning", 120),
        (4, "alert", None),
        (4, "warning", 125),
        (3600, "warning", 100),
    ]
    files_before_rerun = list_data_files(tmp_path)
    load_hour(telemetry_df, output_dir, at(3600))
    assert list_data_files(tmp_path) == files_before_rerun


def test_catch_up_skips_incomplete_hour(spark, tmp_path):
    assert catch_up(
        frame(spark, "T100@0 T100@1"), str(tmp_path), until=at(3599)
    ).isEmpty()


def test_restatement_updates_store_idempotently(spark, tmp_path):
    telemetry_df = frame(spark, "T100@0 T110@1 T120@2 T100@3")
    fixes_df = make_fixes(
        spark, (1, 1, 0, "upsert", 0, 130.0), (2, 4, 0, "upsert", 3, 140.0)
    )
    store = run_monitor(telemetry_df, str(tmp_path))
    changes_df = restate(telemetry_df, fixes_df, str(tmp_path))
    assert values(changes_df, "ts", "change_type") == [(2, "withdrawn"), (3, "raised")]
    assert values(store.read().where("record_type = 'alert'"), "ts") == [3]
    assert restate(telemetry_df, fixes_df, str(tmp_path)).isEmpty()


def test_hourly_load_reads_only_required_partitions(spark, tmp_path, monkeypatch):
    telemetry_df = frame(spark, "P@1000+9000 P@12000")
    original_read = revisions.read_existing
    hours_read = set()

    def read_spy(spark, schema, *paths):
        hours_read.update(path.split("hour=")[1][:13] for path in paths)
        return original_read(spark, schema, *paths)

    load_hour(telemetry_df, str(tmp_path), at(10800))
    monkeypatch.setattr(revisions, "read_existing", read_spy)
    load_hour(telemetry_df, str(tmp_path), at(14400))
    assert hours_read == {"2025-06-15_03"}


def test_hourly_load_copies_only_events_near_late_arrivals(
    spark, tmp_path, monkeypatch
):
    on_time_events = " ".join(
        f"P@{3600 + 30 * step}/{2 + step % 7}" for step in range(100)
    )
    telemetry_df = frame(spark, f"T100@10 P@900 T100@11+3600 {on_time_events}")
    copied_seconds = set()

    def make_write_spy(original_write):
        def write_spy(df, *args):
            if "seq" in df.columns:
                copied_seconds.update(values(df, "ts"))
            return original_write(df, *args)

        return write_spy

    load_hour(telemetry_df, str(tmp_path), at(3600))
    for name in ("materialized", "add_to_folders"):
        monkeypatch.setattr(revisions, name, make_write_spy(getattr(revisions, name)))
    load_hour(telemetry_df, str(tmp_path), at(7200))
    assert copied_seconds == {10, 11}
    assert read_stored_records(ResultStore(spark, str(tmp_path))) == [
        (11, "warning", 100)
    ]
    assert spark.read.parquet(str(tmp_path / "events")).count() == 103


def test_hourly_load_handles_matches_across_both_hour_boundaries(spark, tmp_path):
    previous_hour_events = "T100@3572 T100@3581 P@3582 T110@3599"
    future_events = (
        "T100@7199-4000/2 T100@7208-4000/2 T110@7226-4000/2 T110@7227-4000/2"
    )
    changes_df = catch_up(
        frame(spark, f"{previous_hour_events} {future_events} T110@3600 P@7199.5/2"),
        str(tmp_path),
    )
    assert values(changes_df, "run_end", "ts", "record_type", "change_type") == [
        (3600, 3581, "warning", "insert"),
        (3600, 7208, "warning", "insert"),
        (3600, 7227, "alert", "insert"),
        (3600, 7227, "warning", "insert"),
        (7200, 3600, "alert", "insert"),
        (7200, 3600, "warning", "insert"),
        (7200, 7208, "warning", "delete"),
        (7200, 7227, "alert", "delete"),
    ]


def test_restatement_hours_are_pushed_down_as_range_filters(spark, tmp_path):
    frame(spark, " ".join(f"P@{3600 * hour}" for hour in range(9))).write.parquet(
        f"{tmp_path}/t"
    )
    start_epoch_hour = to_epoch_micros(at(0)) // to_micros(HOUR)
    hour_filter = build_hour_range_filter(
        "ts", [start_epoch_hour + hour for hour in (1, 3, 7)], max_ranges=2
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/t").where(hour_filter)
    assert values(filtered_df, "ts") == [3600 * hour for hour in (1, 2, 3, 7)]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(ts" in plan


def test_archive_thinning_preserves_warnings_and_is_atomic_and_idempotent(
    spark, tmp_path
):
    old_events = "P@0 T100@1 T110@2 P@3 P@4 T120@5 TNaN@6 T50@7 T50@7/2 T100@86399"
    archive = EventArchive(spark, str(tmp_path))
    cutoff_date = date(2025, 6, 16)
    archive.create(frame(spark, f"{old_events} T100@86400 P@86401 P@86402"))
    (recent_partition,) = tmp_path.rglob("event_date=2025-06-16")
    recent_files = list_data_files(recent_partition)
    with stopped_before_publishing("versions"):
        archive.thin(cutoff_date)
    assert archive.read().count() == 13

    (superseded_path,) = archive.thin(cutoff_date)
    assert values(archive.read(), "ts") == [1, 2, 3, 5, 6, 86399, 86400, 86401, 86402]
    assert values(monitor(archive.read()), "ts") == [2, 86400]
    files_before_rerun = list_data_files(tmp_path)
    assert (
        len(files_before_rerun - recent_files - list_data_files(Path(superseded_path)))
        == 1
    )
    archive.thin(cutoff_date)
    assert recent_files < list_data_files(tmp_path) == files_before_rerun


def test_rendered_records_can_be_reexported_to_same_directory(spark, odd_dir, tmp_path):
    for _ in range(2):
        rendered_df = render_records(spark, odd_dir, str(tmp_path))
    lines_df = spark.read.text(get_latest_version_path(spark, str(tmp_path)))
    assert values(lines_df, "value") == values(rendered_df, "line") != []


def test_merging_fixes_is_order_independent_and_atomic(spark, tmp_path):
    table = TelemetryTable(spark, str(tmp_path))
    table.create(frame(spark, "T1@0 T2@1 T3@7200"))
    unaffected_files = list_data_files(next(tmp_path.rglob("part=2025-06-15_02")))
    newer_df = make_fixes(
        spark, (3, 1, 9, "delete", 0, None), (4, 2, 9, "upsert", 3600, 20.0)
    )
    invalid_fix = (5, 3, 5, "purge", 0, None)
    older_df = make_fixes(
        spark, (1, 1, 5, "upsert", 0, 10.0), (2, 2, 5, "delete", 0, None), invalid_fix
    )
    with stopped_before_publishing("telemetry/versions"):
        table.merge(newer_df)
    assert values(table.read(), "temperature") == [1, 2, 3]

    for fixes_df in (newer_df, older_df, newer_df):
        table.merge(fixes_df)
    assert values(table.read(), "ts", "temperature", "fix_id") == [
        (3600, 20, 4),
        (7200, 3, None),
    ]
    assert values(table.quarantine.read(), "fix_id") == [5]
    assert (
        list_data_files(next(tmp_path.rglob("part=2025-06-15_02"))) == unaffected_files
    )


def test_backdated_limit_restores_previously_redundant_change(spark, tmp_path):
    def merge_changes(*changes: tuple) -> list[tuple]:
        rows = [
            (change_id, rack, at(second), limit)
            for change_id, rack, second, limit in changes
        ]
        changes_df = spark.createDataFrame(rows, SCHEMAS["rack_limits"])
        history_df = merge_limit_changes(changes_df, str(tmp_path))
        return values(history_df, "rack_id", "valid_from", "valid_to", "threshold")

    initial_history = merge_changes((1, 1, 0, 90.0), (2, 1, 20, 90.0), (3, 2, 0, None))
    assert initial_history == [(1, 0, None, 90), (2, 0, None, 100)]
    updated_history = merge_changes((4, 1, 10, 95.0))
    assert updated_history == [
        (1, 0, 10, 90),
        (1, 10, 20, 95),
        (1, 20, None, 90),
        (2, 0, None, 100),
    ]


def test_load_messages_is_idempotent(spark, odd_dir, tmp_path):
    lines_df = load(spark, odd_dir, "feed_lines")
    for _ in range(2):
        load_messages(lines_df, str(tmp_path))
    assert values(read_line_outcomes(spark, str(tmp_path)), "line_id") == values(
        lines_df, "line_id"
    )
    expected_dates = connect_duckdb(odd_dir).sql(
        f"SELECT ts::DATE FROM ({TELEMETRY_SCAN_SQL}) WHERE status = 'ok'"
    )
    partition_names = {path.name for path in (tmp_path / "telemetry").glob("*/")}
    assert partition_names == {
        f"event_date={day}" for (day,) in expected_dates.fetchall()
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine_df.where("reason IS NULL").isEmpty()
    assert quarantine_df.select(*lines_df.columns).exceptAll(lines_df).isEmpty()


def test_short_rule_matches_first_rack_events_when_catalog_has_longer_rule(spark):
    wildcard = (None, None, None)
    rules = [(length, "", True, 9000, [wildcard] * length) for length in (1, 2, 4)]
    matches_df = catalog.find_catalog_matches(
        frame(spark, "P@0 P@1 P@2"),
        spark.createDataFrame(rules, SCHEMAS["pattern_rules"]),
    )
    assert values(matches_df, "rule_id", "ts") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_catalog_evaluated_in_multiple_passes_matches_reference_sql(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(catalog, "RULES_PER_PASS", 3)
    assert_matches_sql(rule_matches(spark, odd_dir), RULE_MATCHES_SQL, odd_dir)


def test_sampling_keeps_whole_racks_stratifies_by_site_and_ignores_row_order(
    spark, sample_dir, tmp_path
):
    telemetry_df = load(spark, sample_dir, "telemetry")
    racks_df = load(spark, sample_dir, "racks")
    sampled_racks = sorted(
        map(tuple, sample_racks(telemetry_df, racks_df, str(tmp_path)).collect())
    )
    all_racks = (
        connect_duckdb(sample_dir)
        .sql(
            """SELECT rack_id, site, count(DISTINCT seq), count(*) OVER (PARTITION BY site)
           FROM telemetry LEFT JOIN racks USING (rack_id)
           WHERE rack_id IS NOT NULL AND ts IS NOT NULL GROUP BY rack_id, site"""
        )
        .fetchall()
    )
    assert set(sampled_racks) < set(all_racks)
    sample_size_by_site = Counter(site for _, site, _, _ in sampled_racks)
    for _, site, _, site_rack_count in all_racks:
        assert sample_size_by_site[site] == pytest.approx(
            max(1, site_rack_count / 10), abs=0.5
        )

    def sample_rack_ids(seed: int) -> list[int]:
        shuffled_df = telemetry_df.repartition(3)
        return values(
            sample_racks(shuffled_df, racks_df, str(tmp_path), seed=seed), "rack_id"
        )

    assert (
        sample_rack_ids(0)
        == [rack_id for rack_id, *_ in sampled_racks]
        != sample_rack_ids(1)
    )
