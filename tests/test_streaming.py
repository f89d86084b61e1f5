"""Test streaming jobs one input batch at a time. Each step restarts the job from its checkpoint."""

import os
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import Pattern
from emberline.analysis import climbs
from emberline.session import configured
from emberline.sinks.batch_log import BatchLog
from emberline.sinks.writing import append_stream_writer
from emberline.sources import inventory
from emberline.sources.tables import SCHEMAS, read_stream
from emberline.sources.telemetry import ARRIVAL_ORDER
from emberline.streaming import feed, monitors, shutdowns, subscribers, watchers
from emberline.streaming.matcher import match_stream
from emberline.streaming.replay import Replay, run_available
from emberline.streaming.turns import OUT_OF_ORDER, arrival_feed, telemetry_feed
from tests.failures import stopped_before_publishing
from tests.notation import Inbox, at, frame, parse, values


class StreamingJobHarness:
    """Run a job against an inbox and an output directory, rebuilding it for each input batch."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.spark = spark
        self.inbox = Inbox(spark, base_dir / "inbox")
        self.output = str(base_dir / "output")
        self.job: Callable = monitors.event_time_monitor

    def step(self, events: str | list[dict] = "") -> None:
        if events:
            self.inbox.deliver(events)
        run_available(self.job(self.inbox.stream, self.output))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.output}/{name}", recursiveFileLookup=True
        )

    def rows(self, name: str, *columns: str) -> list:
        """Return an output's rows, or [] if empty. Its directory exists only once it has rows."""
        return values(self.table(name), *columns) if self.files(name) else []

    def files(self, name: str) -> set[Path]:
        return set(Path(self.output, name).rglob("*.parquet"))

    def forget_commit(self, batch_id: int) -> None:
        """Delete a micro-batch's commit so Spark reruns it, simulating a crash before the commit."""
        for name in (str(batch_id), f".{batch_id}.crc"):
            Path(self.output, "checkpoint", "commits", name).unlink()


@pytest.fixture
def live(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def test_events_are_reordered_and_results_are_emitted_only_when_final(live):
    live.step("T100@0 T120@2 T110@0/2 T110@2/2")
    assert live.rows("warnings", "ts") == []
    live.step("T130@3 T110@1+5 P@1+5/2 P@1.5+5.001 P@7/null H@9")
    assert live.rows("warnings", "ts", "average_temperature") == [
        (1, 105),
        (2, 115),
        (3, 125),
    ]
    assert live.rows("alerts", "ts") == [2, 3]
    assert live.rows("late", "ts") == [1.5]
    assert live.rows("memory/1/events", "rack_id", "ts") == [(1, 3), (2, 2)]

    live.step("T140@3.5 H@28")
    assert live.rows("quarantine", "ts", "reason") == [
        (3.5, OUT_OF_ORDER),
        (7, "missing rack_id"),
    ]
    for state_table in ("waiting", "events", "warnings"):
        assert live.rows(f"memory/2/{state_table}", "ts") == []


def test_failed_or_replayed_micro_batch_writes_each_line_exactly_once(live, capsys):
    live.job = lambda stream, output: monitors.live_monitor(stream, output, echo=True)
    live.step("T100@90-90 T110@50-49 H@1.5")
    assert "TemperatureWarning(1, 105.0)" in capsys.readouterr().out
    with stopped_before_publishing("alerts/batch-1"):
        live.step("T120@2 H@3")
    live.step()
    live.forget_commit(1)
    live.step()

    def read_lines(name: str) -> list[str]:
        return values(
            BatchLog(f"{live.output}/{name}", "text").read(live.spark), "value"
        )

    assert read_lines("warnings") == [
        "TemperatureWarning(1, 105.0)",
        "TemperatureWarning(1, 115.0)",
    ]
    assert read_lines("alerts") == ["TemperatureAlert(1)"]


def test_deduplicates_across_micro_batches_and_rejects_history_after_stream_start(live):
    events = parse("T100@9 T110@10 P@0+10")
    live.step(events)
    live.step([*events[1:], *parse("H@60")])
    assert live.rows("warnings", "ts") == [10]
    assert live.rows("late", "ts") == [0]
    with pytest.raises(ValueError, match="before the stream"):
        monitors.event_time_monitor(
            live.inbox.stream, live.output, history=frame(live.spark, "")
        )


def test_restarted_job_removes_stale_state(live):
    live.job = watchers.partial_match_tracker
    for events in ("T110@0 T110@0/2 H@14.9", "H@15"):
        live.step(events)
    assert [path.name for path in Path(live.output, "memory").iterdir()] == ["1"]
    assert live.rows("outcomes/batch-0", "outcome") == []
    assert live.rows("outcomes", "outcome", "closed_at") == [("expired", 10)] * 2
    assert live.rows("memory/1/open", "ts") == []


def test_matches_span_historical_and_streaming_events(live):
    history_df = frame(live.spark, parse("T100@0 T100@1 T110@8", first_seq=-10))
    live.job = lambda stream, output: monitors.event_time_monitor(
        stream, output, history=history_df
    )
    live.step("T120@9 H@60")
    live.step()
    assert live.rows("warnings", "ts", "is_alert") == [(1, False), (8, True), (9, True)]


def test_pager_cooldown_persists_across_restart(live):
    live.job = watchers.pager
    live.step("T100@0 T101@1 T102@2 H@30")
    live.step("T100@59 T101@60 T102@61 T103@62 T104@63 H@200")
    assert live.rows("outbox", "ts") == [2, 62]


def test_alarm_stays_on_across_idle_periods_and_restarts(live):
    live.job = watchers.alarm_switcher
    live.step("T80@0 T100@1 T100@2 H@8")
    live.step("T100@4+4 T90@9 H@900")
    live.step("T100@1000 T100@1001 T89@1002 T80@1003 H@2000")
    assert live.rows("switches", "ts", "alarm_on") == [(2, True), (1002, False)]


def test_silence_is_reported_while_ongoing_and_updated_when_events_resume(live):
    def read_silences() -> list:
        table = watchers.silence_table(live.spark, live.output)
        return values(table.read(), "rack_id", "last_seen", "resumed_at")

    live.job = watchers.silence_detector
    live.step("P@0 P@200/2 P@300/2 H@310")
    assert read_silences() == [(1, 0, None)]
    with stopped_before_publishing("memory/1/clocks"):
        live.step("P@400 H@500")
    live.step()
    assert read_silences() == [(1, 0, 400)]
    live.step("P@600 H@9000")
    assert read_silences() == [(1, 0, 400), (2, 300, None)]


def test_events_are_buffered_until_threshold_stream_catches_up(live, tmp_path):
    limits_inbox = Inbox(live.spark, tmp_path / "changes", "rack_limits")
    live.job = lambda stream, output: monitors.limit_monitor(
        stream, limits_inbox.stream, output
    )
    live.step("T95@0 T95@1 T95@2 H@100")
    limit_change = {
        "change_id": 1,
        "rack_id": 1,
        "valid_from": at(1),
        "threshold": 90.0,
    }
    limits_inbox.deliver([limit_change, {"valid_from": at(1000)}])
    live.step()
    live.step("T92@500 T92@501 H@600")
    assert live.rows("warnings", "ts", "threshold") == [(2, 90), (501, 90)]


def test_new_rule_applies_without_rebuilding_query(live, tmp_path):
    def add_rule(rule_id: int, kind: str) -> None:
        rule = (rule_id, "", True, 5000, [(kind, None, None)] * 2)
        live.spark.createDataFrame([rule], SCHEMAS["pattern_rules"]).write.parquet(
            rules_path, "append"
        )

    rules_path = str(tmp_path / "rules")
    writer = monitors.catalog_monitor(live.inbox.stream, rules_path, live.output)
    live.job = lambda stream, output: writer
    add_rule(1, "power")
    live.step("T1@0 T1@1 P@2 H@8")
    add_rule(2, "temperature")
    live.step("P@4+4 T1@9 T1@10 H@60")
    assert live.rows("matches", "rule_id", "ts") == [(1, 4), (2, 10)]


def test_shutdown_context_waits_for_telemetry_and_evicts_old_events(live, tmp_path):
    shutdowns_inbox = Inbox(live.spark, tmp_path / "trips", "shutdowns")
    live.job = lambda stream, output: shutdowns.shutdown_context(
        stream, shutdowns_inbox.stream, output
    )
    shutdown = {
        "shutdown_id": 1,
        "rack_id": 1,
        "tripped_at": at(100),
        "cause": "thermal",
    }
    shutdowns_inbox.deliver(
        [
            shutdown,
            shutdown | {"shutdown_id": 2, "rack_id": 2},
            {"tripped_at": at(1000)},
        ]
    )
    live.step("T110@39 T110@40 H@105")
    assert live.rows("memory/0/hot", "ts") == [40]
    live.step("T110@100+5 T110@101+5 H@900")
    assert live.rows("context", "shutdown_id", "ts") == [(1, 40), (1, 100), (2, None)]
    assert live.rows("memory/1/hot", "ts") == []


def test_status_ignores_stale_readings_and_replayed_batches(live):
    live.job = feed.status_keeper
    live.step("T110@10 P99@5")
    live.step("T50@9+100 P101@6+100 TNaN@11")
    live.forget_commit(1)
    live.step()
    status_df = feed.read_rack_status(live.spark, live.output)
    assert values(status_df, *status_df.columns) == [(1, 11, 110, 10, 101, 6, True)]


def test_status_rewrites_only_the_bucket_of_an_updated_rack(live):
    def get_current_files() -> set[str]:
        return set(feed.read_rack_status(live.spark, live.output).inputFiles())

    live.job = feed.status_keeper
    live.step(" ".join(f"T80@0/{rack}" for rack in range(1, 9)))
    initial_files = get_current_files()
    live.step("T90@1")
    live.step("T95@2")
    assert len(initial_files - get_current_files()) == 1 < len(initial_files)
    assert len(live.files("status")) == len(initial_files) + 1


def test_archive_accepts_late_rows_and_removes_duplicates(live):
    live.job = feed.archiver
    events = parse("T1@0+5000 P@5000/null H@5000")
    live.step(events)
    live.step([events[0], *parse("H@5061")])
    assert values(live.spark.read.parquet(f"{live.output}/archive"), "ts") == [0]
    assert Path(live.output, "archive", "event_date=2025-06-15").is_dir()
    assert live.rows("quarantine", "reason") == ["missing rack_id"]


def test_archive_writes_exactly_once_despite_reordering_and_failure(live):
    live.job = feed.archiver
    early, middle, missing_rack, *latest = parse("P@0 P@100 P@150/null P@200 P@300")
    live.step([early, missing_rack, *latest])
    live.step("H@9000")
    with stopped_before_publishing("ledger/2"):
        live.step([middle, middle, missing_rack])
    live.step([early, middle, *latest])
    assert live.rows("archive", "ts") == [0, 100, 200, 300]
    assert live.rows("quarantine", "ts") == [150]


def test_delay_publisher_quarantines_events_too_far_out_of_order(live):
    racks_df = live.spark.createDataFrame([(1, "north", 1, "", "")], SCHEMAS["racks"])
    live.job = lambda stream, output: feed.delay_publisher(stream, racks_df, output)
    live.step("P@0+2 P@300")
    live.step("P@100 P@250+1 H@1000")
    published_df = live.table("feed").dropna()
    assert values(published_df, "site", "delay_us") == [
        ("north", us) for us in (0, 1e6, 2e6)
    ]
    assert live.rows("quarantine", "ts", "reason") == [(100, OUT_OF_ORDER)]


def test_backlog_is_split_into_micro_batches_without_changing_results(live):
    for index, events in enumerate(["T100@0 T110@1", "T120@9", "T130@10 H@60"]):
        live.inbox.deliver(events)
        os.utime(live.inbox.folder / f"{index}.parquet", (0, at(index).timestamp()))
    stream = read_stream(live.spark, "telemetry", str(live.inbox.folder), batch_bytes=1)
    run_available(monitors.event_time_monitor(stream, live.output))
    assert Path(live.output, "memory", "2").is_dir()
    assert live.rows("warnings", "ts", "is_alert") == [
        (1, False),
        (9, True),
        (10, True),
    ]


def test_idle_micro_batch_runs_few_spark_jobs_and_writes_no_output(live):
    live.job = watchers.pager
    live.step("T100@0 T101@1 T102@2 H@900")
    live.inbox.deliver("H@1000")
    query = live.job(live.inbox.stream, live.output).trigger(availableNow=True).start()
    query.awaitTermination()
    job_ids = live.spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)
    assert 0 < len(job_ids) <= 5
    assert list(Path(live.output).glob("*/batch-*")) == [
        Path(live.output, "outbox", "batch-0")
    ]


def test_large_inventory_is_not_broadcast_in_stream_static_join(live, monkeypatch):
    monkeypatch.setattr(inventory, "BROADCAST_BYTES", 0)
    racks_df = live.spark.createDataFrame([(1, "north", 1, "", "")], SCHEMAS["racks"])
    joined_df = inventory.with_rack_columns(live.inbox.stream, racks_df, "site")
    live.inbox.deliver("P@0 P@1 P@2/2")
    query = (
        append_stream_writer(joined_df, live.output, "joined")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert "Broadcast" not in query._jsq.explainInternal(False)
    assert live.rows("joined", "ts", "site") == [(0, "north"), (1, "north"), (2, None)]


def test_aggregation_uses_rocksdb_state_store_in_new_session(spark, tmp_path):
    harness = StreamingJobHarness(spark.newSession(), tmp_path)
    harness.inbox.deliver("P@0 P@1 P@200")
    watermarked_df = harness.inbox.stream.withWatermark("ts", "1 second")
    counts_df = watermarked_df.groupBy(F.window("ts", "1 minute")).count()
    query = (
        append_stream_writer(counts_df, harness.output, "counts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert harness.rows("counts", "count") == [2]


def test_callbacks_receive_earlier_steps_across_restart_and_flush_when_idle(live):
    short_pattern = Pattern(
        climbs.CLIMB_PATTERN.steps, within=timedelta(milliseconds=10)
    )
    live.job = lambda stream, output: match_stream(
        arrival_feed(stream),
        short_pattern,
        climbs.climb_records,
        output,
        order=ARRIVAL_ORDER,
        idle_after=timedelta(0),
    )

    def read_records() -> list:
        records_df = live.table("feed").dropna(subset="seq")
        return values(records_df, "arrived_at", "record_type", "level", "rise")

    live.step("T90@50-50 T100@0.001 T80@0/2 T99@0.001/2 T70@0/null")
    live.step("T110@0.002 T111@0.003 T90@0.002/2 TInfinity@0.003/2")
    initial_records = [
        (0.002, "climb", None, 20),
        (0.002, "crossing", 100, 20),
        (0.002, "crossing", 110, 20),
    ]
    assert read_records() == initial_records
    assert live.rows("memory/1/rows", "rack_id") == [1, 1, 2, 2]

    live.step()
    assert read_records() == [
        *initial_records,
        (0.003, "climb", None, 11),
        (0.003, "crossing", 110, 11),
    ]
    assert live.files("memory") == set()
    assert live.rows("quarantine", "reason") == ["missing rack_id"]


def test_episode_is_appended_once_when_closed_by_heartbeat(live):
    def run_and_read_episodes(events: str) -> list:
        live.step(events)
        episodes_df = subscribers.warning_episodes(
            subscribers.read_warning_feed(live.spark, live.output)
        )
        run_available(append_stream_writer(episodes_df, live.output, "episodes"))
        actual_df = live.spark.read.schema(episodes_df.schema).parquet(
            f"{live.output}/episodes"
        )
        return values(actual_df, "started_at", "ended_at", "warnings")

    assert run_and_read_episodes("T100@0 T100@1 T100@60 T100@61 H@70") == [(1, 1, 1)]
    assert run_and_read_episodes("T100@119 T100@120 H@190") == [(1, 1, 1), (61, 120, 2)]


def test_custom_pattern_matches_by_custom_key_across_micro_batches(live):
    pattern = Pattern({"a": None, "b": None, "c": None}, timedelta(seconds=10))
    live.job = lambda stream, output: match_stream(
        telemetry_feed(stream), pattern, lambda df: df, output, keys=["kind"]
    )
    live.step("P@0/1 T1@1/2 P@2/3 H@8")
    live.step("P@9/4 P@12/5 H@30")
    matches_df = live.table("feed").dropna(subset="seq")
    assert values(matches_df, "kind", "a.rack_id", "b.rack_id", "c.rack_id") == [
        ("power", 1, 3, 4)
    ]
    assert live.rows("memory/1/rows", "ts") == []


def test_capture_limits_step_columns_but_not_condition_columns(live):
    surge_pattern = Pattern(
        {"a": F.col("voltage") > 110, "b": None}, timedelta(seconds=10)
    )
    live.job = lambda stream, output: match_stream(
        telemetry_feed(stream),
        surge_pattern,
        lambda df: df,
        output,
        capture=["temperature"],
    )
    live.step("P120@0 P100@0/2 H@8")
    live.step("T70@9 T80@9/2 H@30")
    matches_df = live.table("feed").dropna(subset="seq")
    assert matches_df.select("b.*").columns == ["ts", "seq", "temperature"]
    assert values(matches_df, "a.seq", "b.temperature") == [(1, 70)]


def test_replay_reads_single_partition_input_with_multiple_tasks(spark, tmp_path):
    df = spark.range(800_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS seq",
        "rand(0) AS temperature",
        "timestamp_millis(id) AS arrived_at",
    )
    replay = Replay(spark, deliveries=1, silence=timedelta(0))
    partition_sizes = []

    def record_partition_sizes(batch_df: DataFrame, batch_id: int) -> None:
        partition_sizes.extend(
            values(batch_df.groupBy(F.spark_partition_id()).count(), "count")
        )

    writer = replay.stream(df).writeStream.foreachBatch(record_partition_sizes)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        replay.run(writer.option("checkpointLocation", str(tmp_path)))
    assert sum(partition_sizes) == 800_000
    assert max(partition_sizes) < 500_000


def test_streaming_pattern_requires_time_bound(live):
    with pytest.raises(ValueError, match="time bound"):
        match_stream(
            live.inbox.stream, Pattern({"any": None}), lambda df: df, live.output
        )
