"""Heat propagation between racks along known exhaust airflow links."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import (
    HOT_TEMPERATURE,
    is_finite,
    is_hot,
    is_thermal,
)
from emberline.functions.times import is_gap_below, period_index, period_start
from emberline.monitor import (
    DEFAULT_RULES,
    ONSET_QUIET_PERIOD,
    Rules,
    find_onsets,
    find_warnings,
    build_monitor_timeline,
)
from emberline.operators import graphs
from emberline.operators.joins import lookup_join
from emberline.sources.telemetry import EVENT_ORDER, deduplicate_events, is_event
from emberline.workspace import materialized


def find_heat_clusters(
    warnings: DataFrame,
    links: DataFrame,
    window_size: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Group alerted racks into connected components per time window, ignoring link direction."""
    window_keys = ["window_start"]
    alerted = materialized(
        warnings.where("is_alert")
        .select(
            period_start("ts", window_size).alias("window_start"),
            F.col("rack_id").alias("node"),
        )
        .distinct()
    )
    alerted_edges = (
        _build_edges(links)
        .join(alerted.withColumnRenamed("node", "src"), "src")
        .join(
            alerted.withColumnRenamed("node", "dst"), [*window_keys, "dst"], "left_semi"
        )
    )
    members = graphs.connected_components(alerted, alerted_edges, window_keys)
    sizes = members.groupBy(*window_keys, "component").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(members, sizes, [*window_keys, "component"]).select(
        *window_keys,
        F.col("node").alias("rack_id"),
        F.col("component").alias("cluster_rack_id"),
        "cluster_size",
    )


def trace_heat_origins(
    telemetry: DataFrame,
    links: DataFrame,
    rules: Rules = DEFAULT_RULES,
    lookback: timedelta = ONSET_QUIET_PERIOD,
) -> DataFrame:
    """Trace each warning onset upstream through its parents to the root onset.

    An onset's parent is the latest earlier onset within `lookback` on a rack directly upstream.
    """
    warnings = find_warnings(build_monitor_timeline(telemetry), rules)
    onsets = materialized(
        find_onsets(warnings, lookback).frame("rack_id", *EVENT_ORDER)
    )
    children = materialized(
        onsets.join(_find_parent_onsets(onsets, links, lookback), "seq", "left")
    )
    roots = graphs.find_forest_roots(
        children.select("seq", "parent_seq").toDF("node", "parent")
    )
    root_racks = onsets.select("seq", "rack_id").toDF("root_seq", "root_rack_id")
    return (
        children.join(roots.toDF("seq", "root_seq", "depth"), "seq")
        .join(root_racks, "root_seq")
        .select(*onsets.columns, "parent_seq", "root_seq", "root_rack_id", "depth")
    )


def compute_propagation_times(shutdowns: DataFrame, links: DataFrame) -> DataFrame:
    """Return the shortest travel time and its source per rack downstream of a thermal shutdown."""
    sources = shutdowns.where(is_thermal()).select(F.col("rack_id").alias("node"))
    edges = (
        _build_edges(links)
        .where(F.col("travel_s") > 0)
        .withColumnRenamed("travel_s", "length")
    )
    return graphs.shortest_paths(sources, edges).toDF(
        "rack_id", "total_s", "source_rack_id"
    )


def compute_heat_load(
    telemetry: DataFrame,
    links: DataFrame,
    threshold: float = HOT_TEMPERATURE,
    damping_factor: float = 0.5,
) -> DataFrame:
    """Compute each rack's own load (1 + hot event count) and total load including upstream heat.

    Each rack propagates the fraction `damping_factor` of its total load downstream, split in
    proportion to `air_share`.
    """
    if not 0 <= damping_factor < 1:
        raise ValueError("passed_on must be at least 0 and below 1")
    valid_edges = _build_edges(links).where(
        is_finite("air_share") & (F.col("air_share") > 0)
    )
    outflow = valid_edges.groupBy("src").agg(F.sum("air_share").alias("outflow"))
    weighted_edges = lookup_join(valid_edges, outflow, ["src"]).withColumn(
        "weight", damping_factor * (F.col("air_share") / F.col("outflow"))
    )
    hot_events = deduplicate_events(telemetry.where(is_hot(threshold)), "rack_id")
    rack_rows = (
        telemetry.where(is_event())
        .select("rack_id")
        .union(valid_edges.select(F.explode(F.array("src", "dst"))))
        .unionByName(hot_events, allowMissingColumns=True)
    )
    racks = rack_rows.groupBy(F.col("rack_id").alias("node")).agg(
        (F.count("seq") + 1).alias("own")
    )
    return graphs.solve_steady_state(racks, weighted_edges).toDF(
        "rack_id", "own_load", "total_load"
    )


def _build_edges(links: DataFrame) -> DataFrame:
    edges = links.withColumnsRenamed({"from_rack_id": "src", "to_rack_id": "dst"})
    return edges.where(F.col("src") != F.col("dst"))


def _find_parent_onsets(
    onsets: DataFrame, links: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the `parent_seq` of each onset that has a parent.

    A rack has at most one onset per `lookback`-sized time bucket, so each candidate parent matches
    at most one child.
    """
    bucket = period_index("ts", lookback)
    candidates = (
        onsets.withColumnRenamed("rack_id", "src")
        .join(_build_edges(links).select("src", "dst").distinct(), "src")
        .select("dst", bucket, F.struct(*EVENT_ORDER))
        .toDF("rack_id", "period", "by")
    )
    return (
        onsets.withColumn("period", F.explode(F.array(bucket - 1, bucket)))
        .join(candidates, ["rack_id", "period"])
        .where((F.col("by.ts") < F.col("ts")) & is_gap_below("by.ts", "ts", lookback))
        .groupBy("seq")
        .agg(F.max("by")["seq"].alias("parent_seq"))
    )
