"""Graph algorithms implemented as iterative joins and aggregations.

Every algorithm runs to convergence. It materializes each iteration to truncate the lineage,
and retains only the table that backs its result.
Neighbours are always aggregated, never collected into a list, so high-degree nodes are safe.
Edges have the columns `src` and `dst`, and nodes have the column `node`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.joins import lookup_join
from emberline.workspace import materialized, release, materialize_and_release

# Number of steps combined into one query plan before an iteration is materialized.
HOPS_PER_ITERATION = 3
SWEEPS_PER_ITERATION = 10


def connected_components(
    nodes: DataFrame, edges: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Label each node with its `component`: the smallest connected node ID, ignoring direction.

    Each `group_keys` group is a separate graph. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    until every component is a star. Even a long chain converges in few iterations.
    """
    high = F.col("node")
    low = F.col("low")
    min_neighbour = F.col("lowest")

    def with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
        min_per_node = edges_df.groupBy(*group_keys, high.alias(endpoint_col)).agg(
            F.min(low).alias("lowest")
        )
        return lookup_join(edges_df, min_per_node, [*group_keys, endpoint_col], "left")

    endpoints = [
        F.greatest("src", "dst").alias("node"),
        F.least("src", "dst").alias("low"),
    ]
    current_edges = materialized(
        edges.select(*group_keys, *endpoints).where(high != low).distinct()
    )
    while True:
        large_star = with_min_neighbour(current_edges, "low").select(
            *group_keys,
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        small_star = with_min_neighbour(large_star, "node").select(
            *group_keys,
            F.when(low == min_neighbour, high).otherwise(low).alias("node"),
            min_neighbour.alias("low"),
            (F.col("moved") | (low != min_neighbour)).alias("moved"),
        )
        next_edges = small_star.groupBy(*group_keys, high, low).agg(
            F.max("moved").alias("moved")
        )
        current_edges = materialize_and_release(current_edges, next_edges)
        if current_edges.where("moved").isEmpty():
            stars = nodes.join(current_edges, [*group_keys, "node"], "left")
            return stars.select(
                *nodes.columns, F.coalesce(low, high).alias("component")
            )


def find_forest_roots(forest: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth`, given its nullable `parent`. The input must be acyclic.

    Uses pointer jumping: each iteration doubles the distance to a node's known ancestor.
    """
    is_root = F.col("parent").isNull()
    state = materialized(
        forest.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            (~is_root).cast("int").alias("depth"),
            is_root.alias("final"),
        )
    )
    while not (unresolved := state.where(~F.col("final"))).isEmpty():
        ancestors = state.toDF("root", "higher", "height", "reached")
        updated = unresolved.join(ancestors, "root").select(
            "node", "higher", F.col("depth") + F.col("height"), "reached"
        )
        state = materialize_and_release(state, state.where("final").union(updated))
    return state.drop("final")


def find_reachable_nodes(
    chains: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the nodes marked `reached` and all nodes reachable from them via `next` pointers.

    Each iteration follows all pointers once and then doubles them. The input must be acyclic.
    """
    state = materialized(chains.select(*group_keys, "node", "next", "reached"))
    while not (
        frontier := state.where(F.col("reached") & F.col("next").isNotNull())
    ).isEmpty():
        visited = frontier.select(
            *group_keys, F.col("next").alias("node"), F.lit(True).alias("visited")
        )
        successors = state.select(
            *group_keys, F.col("node").alias("next"), F.col("next").alias("beyond")
        )
        state = materialize_and_release(
            state,
            state.join(
                successors.dropna(subset="beyond"), [*group_keys, "next"], "left"
            )
            .join(visited.distinct(), [*group_keys, "node"], "left")
            .select(
                *group_keys,
                "node",
                F.col("beyond").alias("next"),
                F.coalesce("visited", "reached").alias("reached"),
            ),
        )
    return state.where("reached").select(*group_keys, "node")


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable node's nearest `source` and `distance`. Ties go to the lowest source.

    Edges must have a positive `length`. Only nodes improved in the last iteration are expanded.
    """

    def select_shortest_per_node(paths: DataFrame) -> DataFrame:
        shortest = F.min(F.struct("distance", "source", "improved")).alias("best")
        return paths.groupBy("node").agg(shortest).select("node", "best.*")

    min_edges = materialized(
        edges.groupBy(F.col("src").alias("node"), "dst").agg(
            F.min("length").alias("length")
        )
    )
    initial_values = {
        "distance": F.lit(0).cast("long"),
        "source": F.col("node"),
        "improved": F.lit(True),
    }
    state = materialized(sources.select("node").distinct().withColumns(initial_values))
    while not (frontier := state.where("improved")).isEmpty():
        paths = state.withColumn("improved", F.lit(False))
        for _ in range(HOPS_PER_ITERATION):
            next_hop = {
                "node": F.col("dst"),
                "distance": F.col("distance") + F.col("length"),
            }
            frontier = select_shortest_per_node(
                lookup_join(min_edges, frontier, ["node"]).withColumns(next_hop)
            )
            paths = paths.unionByName(frontier)
        state = materialize_and_release(state, select_shortest_per_node(paths))
    release(min_edges)
    return state.drop("improved")


def solve_steady_state(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Add the `total` that solves total = own + sum of `weight` * total over incoming edges.

    `own` must be positive, and a node's outgoing weights must sum to less than 1. Iteration stops
    when no total increases by more than `tolerance` * own, at which point none is underestimated
    by more than `tolerance` * total.
    """
    weighted_edges = materialized(
        edges.select(F.col("src").alias("node"), "dst", "weight")
    )
    state = materialized(
        nodes.select("node", "own", F.col("own").cast("double").alias("total"))
    )
    while True:
        base_totals = state.select("node", F.col("own").cast("double").alias("total"))
        totals = state.select("node", "total")
        for _ in range(SWEEPS_PER_ITERATION):
            contributions = lookup_join(weighted_edges, totals, ["node"]).select(
                "dst", F.col("total") * F.col("weight")
            )
            totals = (
                base_totals.union(contributions)
                .groupBy("node")
                .agg(F.sum("total").alias("total"))
            )
        previous_totals = state.select("node", "own", F.col("total").alias("before"))
        state = materialize_and_release(state, previous_totals.join(totals, "node"))
        if state.where(
            F.col("total") - F.col("before") > tolerance * F.col("own")
        ).isEmpty():
            release(weighted_edges)
            return state.drop("before")
