"""Test the generic operators against brute-force implementations on small random inputs."""

import heapq
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline import Pattern, match_pattern
from emberline.operators import graphs
from emberline.operators.callbacks import (
    make_udf_condition,
    flat_map_matches,
    map_matches,
)
from emberline.operators.folds import nearest_non_null_fold, count_fold, sum_fold
from emberline.operators.joins import lookup_join
from emberline.operators.ranges import (
    min_over_covering_intervals,
    aggregate_trailing_window,
)
from emberline.operators.ranks import order_statistic
from emberline.operators.spacing import throttle_rows
from emberline.session import configured
from emberline.sources.telemetry import EVENT_ORDER, RACK
from tests.notation import START, at, frame, values

UNIX_EPOCH_OFFSET_SECONDS = -START.timestamp()


@pytest.fixture
def random() -> Random:
    return Random(0)


def create_timestamped_df(spark, rows: list[tuple]):
    """Create a DataFrame from (rack_id, second, seq) tuples."""
    timestamped_rows = [(rack, at(second), seq) for rack, second, seq in rows]
    return spark.createDataFrame(
        timestamped_rows, "rack_id BIGINT, ts TIMESTAMP, seq BIGINT"
    )


def test_time_bound_applies_to_whole_match_and_patterns_can_be_chained(spark):
    pattern = Pattern({"a": None, "b": None, "c": None}, timedelta(seconds=10))
    triples_df = match_pattern(
        frame(spark, "P@0 P@6 P@12 P@13 P@14"), pattern, RACK, EVENT_ORDER
    )
    assert values(triples_df, "a.seq", "b.seq", "c.seq", "ts") == [
        (2, 3, 4, 13),
        (3, 4, 5, 14),
    ]
    pairs_df = match_pattern(
        triples_df, Pattern({"x": None, "y": None}), RACK, EVENT_ORDER
    )
    assert values(pairs_df, "x.a.seq", "y.c.seq") == [(2, 5)]


def test_invalid_patterns_are_rejected(spark):
    with pytest.raises(ValueError, match="at least one step"):
        Pattern({})
    with pytest.raises(ValueError, match="kind"):
        match_pattern(frame(spark, "P@0"), Pattern({"kind": None}), RACK, EVENT_ORDER)


def test_python_callbacks_as_condition_map_and_flat_map(spark):
    is_even = make_udf_condition(
        lambda pdf: pdf["temperature"] % 2 == 0, ["temperature"]
    )
    events_df = frame(spark, "T2@0 T4@1 T4@2 T5@3 T6@4")
    matches_df = match_pattern(
        events_df, Pattern({"a": is_even, "b": is_even}), RACK, EVENT_ORDER
    )
    rises_df = map_matches(
        matches_df,
        lambda pdf: (pdf["b_temperature"] - pdf["a_temperature"]).to_frame("rise"),
        "rise DOUBLE",
    )
    assert values(rises_df, "seq", "rise") == [(2, 2), (3, 0)]
    per_degree_df = flat_map_matches(
        rises_df,
        lambda pdf: pdf.loc[pdf.index.repeat(pdf["rise"]), ["a_seq"]],
        "a_seq BIGINT",
        ["ts"],
    )
    assert values(per_degree_df, "ts", "a_seq") == [(1, 1), (1, 1)]


@pytest.mark.parametrize("with_ties", [False, True])
def test_trailing_window_aggregates_across_unix_epoch(spark, random, with_ties):
    rows = [
        (random.randrange(2), UNIX_EPOCH_OFFSET_SECONDS + random.randint(-20, 20), seq)
        for seq in range(150)
    ]
    df = create_timestamped_df(spark, rows * 2)
    folds = {"count": count_fold(), "sum": sum_fold(F.col("seq"))}
    actual_df = aggregate_trailing_window(
        df, df, RACK, EVENT_ORDER, timedelta(seconds=7), folds, with_ties
    )

    expected = []
    for rack, second, seq in rows:
        upper_bound = (second, seq if with_ties else -1)
        window_seqs = [
            s
            for r, t, s in rows
            if r == rack and t > second - 7 and (t, s) < upper_bound
        ]
        expected.append((seq, len(window_seqs), sum(window_seqs)))
    assert values(actual_df.fillna(0), "seq", "count", "sum") == expected


def test_trailing_window_rejects_order_dependent_folds(spark):
    df = create_timestamped_df(spark, [(1, 0, 1)])
    with pytest.raises(ValueError, match="order"):
        aggregate_trailing_window(
            df,
            df,
            RACK,
            EVENT_ORDER,
            timedelta(1),
            {"x": nearest_non_null_fold(F.col("seq"))},
        )


def test_min_over_covering_intervals_has_microsecond_precision(spark, random):
    points = [(key, us) for key in range(4) for us in range(-40, 40)]
    intervals = []
    for interval_id, start in enumerate(random.choices(range(-35, 35), k=40)):
        end = random.choice([start + random.randint(-2, 20)] * 9 + [None])
        intervals.append((random.randrange(3), start, end, interval_id))
    bounds = ("start", "end")
    points_df = spark.createDataFrame(points, "key INT, us BIGINT")
    points_df = points_df.withColumn("ts", F.timestamp_micros("us"))
    intervals_df = spark.createDataFrame(
        intervals, "key INT, start BIGINT, end BIGINT, number INT"
    )
    intervals_df = intervals_df.withColumns(
        {bound: F.timestamp_micros(bound) for bound in bounds}
    )
    actual_df = min_over_covering_intervals(
        points_df, intervals_df, ["key"], "ts", bounds, "number"
    )

    def find_covering_ids(key: int, us: int) -> list[int]:
        return [
            n
            for k, lo, hi, n in intervals
            if k == key and lo <= us and (hi is None or us < hi)
        ]

    expected = [
        (key, us, min(find_covering_ids(key, us), default=None)) for key, us in points
    ]
    assert values(actual_df, "key", "us", "number") == expected


def test_lookup_join_uses_skew_join_when_aggregate_is_too_large_to_broadcast(
    spark, capsys
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 1) AS key", "id"
    )
    with configured(spark, skew_join_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 50_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_order_statistic(spark, sliced, random):
    rows = [(random.choice("aab"), float(random.randrange(80))) for _ in range(400)]
    df = spark.createDataFrame(rows, "key STRING, value DOUBLE")
    actual_df = order_statistic(df, ["key"], "value", lambda size: F.ceil(size / 2))
    groups = {key: sorted(value for k, value in rows if k == key) for key in "ab"}
    expected = [
        (key, len(group), group[(len(group) - 1) // 2]) for key, group in groups.items()
    ]
    assert values(actual_df, "key", "group_size", "value") == expected


def test_throttle_measures_gap_from_last_emitted_row_for_heavy_and_light_keys(
    spark, random, monkeypatch
):
    monkeypatch.setattr("emberline.operators.spacing.WALKED_INSTANTS", 100)
    rows = [(random.randrange(2), random.randrange(400), seq) for seq in range(500)]
    rows += [(2, random.randrange(60), seq) for seq in range(500, 520)]
    expected_seqs, next_allowed_at = [], {}
    for rack, second, seq in sorted(rows):
        if second >= next_allowed_at.get(rack, 0):
            expected_seqs.append(seq)
            next_allowed_at[rack] = second + 10
    actual_df = throttle_rows(
        create_timestamped_df(spark, rows), RACK, EVENT_ORDER, timedelta(seconds=10)
    )
    assert values(actual_df, "seq") == sorted(expected_seqs)


def test_connected_components_of_long_chain_star_and_isolated_node(spark, random):
    chain = random.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(250, node) for node in range(200, 300)],
    ]
    actual_df = graphs.connected_components(
        spark.range(301).toDF("node"),
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT"),
    )
    assert values(actual_df, "node", "component") == list(
        enumerate([0] * 200 + [200] * 100 + [300])
    )


def test_finds_roots_of_deep_trees(spark):
    forest_df = spark.range(200).selectExpr(
        "id AS node", "if(id < 2, NULL, id - 2) AS parent"
    )
    actual = values(graphs.find_forest_roots(forest_df), "node", "root", "depth")
    assert actual == [(node, node % 2, node // 2) for node in range(200)]


def test_shortest_paths_match_dijkstra(spark, random):
    edges = [
        (random.randrange(60), random.randrange(60), random.randint(1, 3))
        for _ in range(130)
    ]
    expected = {}
    queue = [(0, source, source) for source in range(3)]
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (node, distance, source)
            for _, dst, length in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (distance + length, source, dst))
    actual_df = graphs.shortest_paths(
        spark.range(3).toDF("node"),
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT, length INT"),
    )
    assert values(actual_df, "node", "distance", "source") == sorted(expected.values())


def test_steady_state_solves_the_linear_system(spark, random):
    edges = [(src, random.randrange(20), 0.2) for src in range(20) for _ in range(2)]
    weight_matrix = np.zeros((20, 20))
    for src, dst, weight in edges:
        weight_matrix[dst, src] += weight
    actual_df = graphs.solve_steady_state(
        spark.range(20).selectExpr("id AS node", "1 + id * id AS own"),
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT, weight DOUBLE"),
    )
    expected = np.linalg.solve(np.eye(20) - weight_matrix, 1 + np.arange(20) ** 2)
    assert [total for _, total in values(actual_df, "node", "total")] == pytest.approx(
        expected, rel=1e-7
    )
