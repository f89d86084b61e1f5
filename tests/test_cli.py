"""Tests that the CLI forwards its options to the jobs."""

import os

import pytest

from emberline.cli import main
from tests.notation import Inbox, at, values

EVENTS = "T91@0 T92@15 T93@30+8 H@100"
RULE_ARGS = ["--threshold", "90", "--warning-within", "25", "--alert-within", "25"]


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    Inbox(spark, tmp_path / "input").deliver(EVENTS)
    return ["--input", str(tmp_path / "input"), "--output", str(tmp_path / "output")]


@pytest.mark.parametrize(
    "command",
    [["monitor"], ["live-event-time", "--once", "--allowed-delay", "8"]],
    ids=str,
)
def test_monitors_apply_rule_options(spark, tmp_path, folders, command):
    main([*command, *folders, *RULE_ARGS])
    alerts_df = spark.read.parquet(
        str(tmp_path / "output" / "alerts"), recursiveFileLookup=True
    )
    assert values(alerts_df, "ts") == [30]


def test_live_monitor_uses_file_mtime_for_events_without_timestamps(
    spark, tmp_path, capsys
):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    for seq, (second, temperature) in enumerate(
        [(0, 100), (10, 100), (19, 110), (20, 0)]
    ):
        (input_dir / f"{seq}.csv").write_text(f"{seq},3,,temperature,{temperature},,\n")
        os.utime(input_dir / f"{seq}.csv", (0, at(second).timestamp()))
    path_args = ["--input", str(input_dir), "--output", str(tmp_path / "output")]
    main(["live", "--once", "--echo", "--format", "csv", *path_args])
    assert capsys.readouterr().out == "TemperatureWarning(3, 105.0)\n"


@pytest.mark.parametrize(
    "command, expected",
    [
        ("live", {"printed": [1, 2, 2]}),
        ("live-event-time", {"warnings": [1, 2], "alerts": [2]}),
        ("live-archive", {"archive": [0, 1, 2]}),
    ],
)
def test_final_flag_flushes_buffered_events_without_heartbeat(
    spark, tmp_path, command, expected
):
    Inbox(spark, tmp_path / "input").deliver("T100@0 T110@1 T120@2")
    main(
        [
            command,
            "--final",
            "--input",
            str(tmp_path / "input"),
            "--output",
            str(tmp_path),
        ]
    )
    for table, expected_seconds in expected.items():
        output_df = spark.read.parquet(str(tmp_path / table), recursiveFileLookup=True)
        assert values(output_df, "ts") == expected_seconds


def test_live_monitor_flushes_after_processing_time_idle_timeout(
    spark, tmp_path, capsys
):
    Inbox(spark, tmp_path / "input").deliver("T100@0 T110@1 T120@2")
    path_args = [
        "--input",
        str(tmp_path / "input"),
        "--output",
        str(tmp_path / "output"),
    ]

    def run_and_capture(idle_after: str) -> list[str]:
        main(["live", "--once", "--echo", "--idle-after", idle_after, *path_args])
        return capsys.readouterr().out.splitlines()

    assert run_and_capture("3600") == ["TemperatureWarning(1, 105.0)"]
    assert run_and_capture("3600") == []
    assert run_and_capture("0.001") == [
        "TemperatureWarning(1, 115.0)",
        "TemperatureAlert(1)",
    ]


def test_query_command_prints_named_query_results(spark, sample_dir, capsys):
    main(["query", "--name", "heavy_racks", "--data", sample_dir])
    assert "rows_estimate" in capsys.readouterr().out


def test_missing_options_are_reported(capsys):
    with pytest.raises(SystemExit):
        main(["backfill", "--input", "a", "--output", "b"])
    assert "--start" in capsys.readouterr().err
