"""Lookups over time ranges that never enumerate pairs of rows.

A range join processes every matching pair of rows, which is quadratic for a hot key.
Each operator here processes a row a bounded number of times, however many rows it matches.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import MAX_TIMESTAMP_US, offset_us, period_index
from emberline.operators.folds import Fold, nearest_non_null_fold
from emberline.operators.joins import lookup_join
from emberline.operators.timeline import Timeline

# Row roles in tie-break order: previous-period fact, probe, current-period fact.
_CARRIED, _PROBE, _OWN = 0, 1, 2

# Aligned cells of 2**level microseconds, from level 0 up to this one, can tile any interval.
_TOP_LEVEL = MAX_TIMESTAMP_US.bit_length()


def as_of_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    upcoming: bool = False,
) -> Timeline:
    """Join each row to its key's latest non-null `value_col` in `lookup_df` at or before its time.

    With `upcoming`, use the first value strictly after its time instead. `lookup_df` has the keys,
    the first order column and one `value_col` per key and timestamp. Rows are deduplicated on
    `keys` and `order`.
    """
    # Lookup rows have nulls in the other order columns, so they sort first at equal timestamps.
    combined = df.withColumn("_is_row", F.lit(True)).unionByName(
        lookup_df.select(*keys, order[0], value_col), allowMissingColumns=True
    )
    timeline = Timeline.of(combined, keys, order, has_copies=True)
    filled = (timeline.after if upcoming else timeline.before)(
        _value=nearest_non_null_fold(F.col(value_col))
    )
    payload = [name for name in df.columns if name not in (*keys, *order)]
    return filled.where("_is_row").select(*payload, F.col("_value").alias(value_col))


def aggregate_trailing_window(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    duration: timedelta,
    folds: Mapping[str, Fold],
    with_ties: bool = False,
) -> DataFrame:
    """Add to each probe the `folds` over its key's facts that precede it by less than `duration`.

    Both inputs are deduplicated on the keys and the two order columns: a timestamp and an ID.
    Facts at the probe's timestamp are included only if `with_ties` is set and their ID is lower.

    Time is bucketed into periods of length `duration`, so a probe's window covers the start of its
    own period and the end of the previous one. Every fact is replicated into the next period at
    the same offset, and two running aggregates cover the window: one forward, one backward.
    """
    if any(fold.positional for fold in folds.values()):
        raise ValueError("trailing folds must not depend on the order of rows")
    time_col, id_col = order
    role = F.col("_role")
    values = [fold.value.alias(name) for name, fold in folds.items()]
    if probes is facts:
        roles = F.explode(F.lit([_OWN, _CARRIED, _PROBE])).alias("_role")
        combined = facts.select("*", *values).select("*", roles)
    else:
        roles = F.explode(F.lit([_OWN, _CARRIED])).alias("_role")
        combined = probes.withColumn("_role", F.lit(_PROBE)).unionByName(
            facts.select(*keys, *order, roles, *values), allowMissingColumns=True
        )
    tie_break = F.least(role, F.lit(_PROBE)) if with_ties else role
    bucketed = combined.withColumns(
        {
            "_period": period_index(time_col, duration)
            + (role == _CARRIED).cast("int"),
            "_position": offset_us(time_col, duration) * 3 + tie_break,
        }
    )

    def build_role_folds(fact_role: int, prefix: str) -> dict[str, Fold]:
        return {
            prefix + name: replace(fold, value=F.when(role == fact_role, F.col(name)))
            for name, fold in folds.items()
        }

    partial_aggregates = (
        Timeline.of(
            bucketed,
            [*keys, "_period"],
            ["_position", id_col, "_role"],
            has_copies=True,
        )
        .before(**build_role_folds(_OWN, "_near_"))
        .where(role != _OWN)
        .after(**build_role_folds(_CARRIED, "_far_"))
        .where(role == _PROBE)
    )
    merged = [
        fold.merge(F.col(f"_near_{name}"), F.col(f"_far_{name}")).alias(name)
        for name, fold in folds.items()
    ]
    return partial_aggregates.frame(*probes.columns, *merged)


def min_over_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bounds: tuple[str, str],
    value_col: str,
) -> DataFrame:
    """Add to each distinct point the minimum `value_col` among its key's intervals that cover it.

    Intervals are half-open, [start, end), and a null end means unbounded. Each interval is
    decomposed into aligned cells whose lengths are powers of two, and overlaps are aggregated per
    cell. A point lies in one cell of each length, so the lookup is an equi-join.
    """
    start_col, end_col = bounds
    level = F.col("_level")
    start_cell = -_cell_index(-F.unix_micros(start_col), level)
    end_cell = _cell_index(
        F.coalesce(F.unix_micros(end_col), F.lit(MAX_TIMESTAMP_US)), level
    )
    # Only the first and last cells in the interval can lack a sibling to merge into a parent cell.
    boundary_cells = F.array(
        F.when(start_cell % 2 != 0, start_cell), F.when(end_cell % 2 != 0, end_cell - 1)
    )
    cells = (
        intervals.withColumn(
            "_level", F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL)))
        )
        .where(start_cell < end_cell)
        .withColumn("_cell", F.explode(boundary_cells))
        .where(F.col("_cell").isNotNull())
        .groupBy(*keys, "_level", "_cell")
        .agg(F.min(value_col).alias(value_col))
    )
    levels_in_use = cells.groupBy(*keys).agg(F.collect_set("_level").alias("_levels"))
    probes = (
        lookup_join(points, levels_in_use, keys, "left")
        .select(*points.columns, F.explode_outer("_levels").alias("_level"))
        .withColumn("_cell", _cell_index(F.unix_micros(time_col), F.zeroifnull(level)))
    )
    joined = lookup_join(probes, cells, [*keys, "_level", "_cell"], "left")
    return joined.groupBy(*points.columns).agg(F.min(value_col).alias(value_col))


def _cell_index(timestamp_us: Column, level: Column) -> Column:
    return F.call_function("shiftright", timestamp_us, level)
