"""Tests for the warning and alert detection rules."""

import math
from datetime import timedelta
from itertools import groupby, pairwise
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.monitor import Rules, monitor
from emberline.sources.tables import load
from tests.notation import frame, parse, values

# Each case holds input events, expected warnings as (mean, second), and expected alert seconds.
CASES = {
    "mean of two at the second's time": ("T100@0 T110@1", [(105, 1)], []),
    "at the threshold": ("T100@0 T100@1", [(100, 1)], []),
    "just below the threshold": ("T99.99@0 T120@1", [], []),
    "a power event breaks": ("T110@0 P@1 T110@2", [], []),
    "a cool reading breaks": ("T110@0 T90@1 T110@2", [], []),
    "another rack does not break": ("T110@0 P@1/2 T120@2", [(115, 2)], []),
    "another rack does not join": ("T110@0 T120@1/2", [], []),
    "exactly the warning bound": ("T110@0 T110@10", [], []),
    "just inside the warning bound": ("T110@0 T110@9.999999", [(110, 9.999999)], []),
    "pairs overlap": ("T100@0 T110@1 T120@2", [(105, 1), (115, 2)], [2]),
    "equal means": ("T110@0 T110@1 T110@2", [(110, 1), (110, 2)], []),
    "falling means": ("T130@0 T120@1 T110@2", [(125, 1), (115, 2)], []),
    "alert bound between ends": (
        "T100@0 T100@6 P@7 T110@24 T110@25",
        [(100, 6), (110, 25)],
        [25],
    ),
    "exactly the alert bound": (
        "T100@0 T100@1 P@2 T110@20 T110@21",
        [(100, 1), (110, 21)],
        [],
    ),
    "only the previous warning counts": (
        "T100@0 T100@1 P@2 T120@3 T120@4 P@5 T110@6 T110@7",
        [(100, 1), (120, 4), (110, 7)],
        [4],
    ),
    "no suppression": (
        "T100@0 T110@1 T120@2 T130@3",
        [(105, 1), (115, 2), (125, 3)],
        [2, 3],
    ),
    "seq breaks ties": ("T110@0 P@0 T110@0 T120@0", [(115, 0)], []),
    "time comes before seq": ("T110@0 T110@2 P@1", [], []),
    "NaN breaks": ("T110@0 TNaN@1 T110@2", [], []),
    "null breaks": ("T110@0 Tnull@1 T110@2", [], []),
    "a row without rack breaks nothing": ("T110@0 P@1/null T110@2", [(110, 2)], []),
    "a lone event": ("T150@0", [], []),
}


@pytest.fixture(scope="module")
def found(spark) -> list[tuple]:
    """Return warnings for all cases, using separate rack IDs per case and duplicating every input row."""
    rows = [
        row | {"rack_id": row["rack_id"] and 10 * case_index + row["rack_id"]}
        for case_index, (events, _, _) in enumerate(CASES.values())
        for row in parse(events, first_seq=100 * case_index)
    ]
    warnings_df = monitor(frame(spark, rows * 2))
    return values(warnings_df, "rack_id", "ts", "average_temperature", "is_alert")


@pytest.mark.parametrize("case", CASES)
def test_emits_expected_warnings_and_alerts(found, case):
    _, expected_warnings, expected_alerts = CASES[case]
    case_rows = [row for row in found if row[0] // 10 == list(CASES).index(case)]
    assert [(mean, second) for _, second, mean, _ in case_rows] == expected_warnings
    assert [
        second for _, second, _, is_alert in case_rows if is_alert
    ] == expected_alerts


def reference_monitor(rows: list[dict]) -> list[tuple]:
    def is_hot(row: dict) -> bool:
        return (row.get("temperature") or math.nan) >= 100

    warnings = []
    sorted_rows = sorted(rows, key=itemgetter("rack_id", "ts", "seq"))
    for _, events in groupby(sorted_rows, itemgetter("rack_id")):
        last_ts, last_mean = None, math.inf
        for previous, current in pairwise(events):
            within_window = current["ts"] - previous["ts"] < timedelta(seconds=10)
            if is_hot(previous) and is_hot(current) and within_window:
                mean = (previous["temperature"] + current["temperature"]) / 2
                is_alert = last_mean < mean and current["ts"] - last_ts < timedelta(
                    seconds=20
                )
                warnings.append((current["seq"], mean, is_alert))
                last_ts, last_mean = current["ts"], mean
    return sorted(warnings)


EVENT_STRATEGY = st.builds(
    "{}@{}/{}".format,
    st.sampled_from(["T100", "T105", "T110", "T120", "T130", "T99", "TNaN", "P"]),
    st.integers(0, 16).map(lambda step: 5 * step),
    st.integers(1, 2),
)


@settings(max_examples=12, deadline=None, database=None)
@given(
    events=st.lists(EVENT_STRATEGY, min_size=20, max_size=60),
    partitions=st.integers(1, 5),
)
def test_matches_reference_implementation_under_any_partitioning(
    spark, events, partitions
):
    rows = parse(" ".join(events))
    warnings_df = monitor(frame(spark, rows).repartition(partitions))
    assert values(
        warnings_df, "seq", "average_temperature", "is_alert"
    ) == reference_monitor(rows)


def test_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark, sample_dir, capsys):
    monitor(load(spark, sample_dir, "telemetry")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1
    assert "Python" not in plan
    assert "voltage" not in plan


def test_bounds_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Rules(warning_within=timedelta(0))
