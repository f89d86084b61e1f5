"""Cluster racks by their thermal behaviour."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import HOT_TEMPERATURE
from emberline.operators.ranks import with_row_number
from emberline.operators.timeline import Timeline
from emberline.sources.telemetry import deduplicate_events, is_reading
from emberline.workspace import materialized

FEATURES = ("mean_temperature", "std_temperature", "hot_share")

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)

Centroids = Sequence[Sequence[float]]


def build_rack_profiles(
    telemetry: DataFrame, threshold: float = HOT_TEMPERATURE, min_readings: int = 10
) -> DataFrame:
    """Compute `FEATURES` for each rack with at least `min_readings` readings."""
    readings = deduplicate_events(
        telemetry.where(is_reading()), "rack_id", "temperature"
    )
    profiles = readings.groupBy("rack_id").agg(
        F.avg("temperature").alias("mean_temperature"),
        F.stddev_pop("temperature").alias("std_temperature"),
        F.avg((F.col("temperature") >= threshold).cast("int")).alias("hot_share"),
        F.count("*").alias("readings"),
    )
    return profiles.where(F.col("readings") >= min_readings).drop("readings")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, tolerance: float = 1e-4
) -> DataFrame:
    """Add `cluster_no` by running k-means on the features scaled to unit variance.

    Clusters are initialized from equal-sized groups by mean temperature, which MLlib does not
    support. The result is deterministic under any partitioning and never worse than those groups.
    """
    profiles = materialized(profiles)
    num_racks, *stddevs = profiles.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    if num_racks == 0:
        return profiles.withColumn("cluster_no", F.lit(0))
    points = profiles.withColumns(
        {
            scaled_name: (
                F.col(name) / stddev if 1e-9 < stddev < math.inf else F.lit(0.0)
            )
            for scaled_name, name, stddev in zip(
                _SCALED_FEATURES, FEATURES, stddevs, strict=True
            )
        }
    )
    ranked = with_row_number(
        Timeline.of(points, [], [*FEATURES, "rack_id"]), "place"
    ).frame()
    initial_cluster = F.floor((F.col("place") - 1) * num_clusters / num_racks)
    assignments = ranked.withColumns(
        {"cluster_no": initial_cluster, "distance": F.lit(math.inf)}
    )

    centroids, cost = _compute_centroids(assignments, num_clusters)
    while True:
        assignments = _assign_clusters(points, centroids)
        previous_cost = cost
        centroids, cost = _compute_centroids(assignments, num_clusters)
        if cost >= previous_cost * (1 - tolerance):
            return _assign_clusters(points, centroids).select(
                *profiles.columns, "cluster_no"
            )


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the index of the nearest centroid and the squared `distance` to it."""
    distances = F.array(
        *[
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(_SCALED_FEATURES, centroid, strict=True)
            )
            for centroid in centroids
        ]
    )
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return points.withColumn("distances", distances).withColumns(
        {"cluster_no": nearest_index.cast("int"), "distance": F.array_min("distances")}
    )


def _compute_centroids(
    assignments: DataFrame, num_clusters: int
) -> tuple[Centroids, float]:
    """Return the centroids and total cost. Empty clusters are reseeded at the farthest point."""
    cluster_stats = (
        assignments.groupBy("cluster_no")
        .agg(
            F.array(*map(F.avg, _SCALED_FEATURES)).alias("mean"),
            F.sum("distance").alias("cost"),
            F.max(F.struct("distance", *_SCALED_FEATURES)).alias("farthest"),
        )
        .collect()
    )
    means = {row.cluster_no: row.mean for row in cluster_stats}
    _, *farthest_point = max(row.farthest for row in cluster_stats)
    centroids = [
        means.get(cluster_no, farthest_point) for cluster_no in range(num_clusters)
    ]
    return centroids, sum(row.cost for row in cluster_stats)
