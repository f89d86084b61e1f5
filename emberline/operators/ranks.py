"""Exact ranks and order statistics within groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.folds import count_fold, sum_fold
from emberline.operators.timeline import Timeline
from emberline.workspace import materialized


def with_row_number(timeline: Timeline, output_col: str) -> Timeline:
    """Add a 1-based row number within each key."""
    return timeline.before(**{output_col: count_fold()}).with_columns(
        **{output_col: F.zeroifnull(output_col) + 1}
    )


def order_statistic(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_func: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's `group_size` and its `value_col` at rank `rank_func(group_size)`.

    Ranks ascend from 1. Values are counted before the shuffle, so only distinct ones are sorted.
    """
    histogram = materialized(df.groupBy(*keys, value_col).count())
    frequency = F.col("count")
    ranked = Timeline.of(histogram, keys, [value_col]).before(lower=sum_fold(frequency))
    ranked = ranked.after(higher=sum_fold(frequency))
    lower_count = F.zeroifnull("lower")
    group_size = lower_count + frequency + F.zeroifnull("higher")
    contains_rank = (lower_count < rank_func(group_size)) & (
        rank_func(group_size) <= lower_count + frequency
    )
    return ranked.where(contains_rank).frame(
        *keys, group_size.alias("group_size"), value_col
    )


def get_last_n_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last `n` distinct rows per key. Tasks apply the limit before shuffling by key."""
    if n == 1:
        last_row = F.max_by(F.struct(*df.columns), F.struct(*order))
        return df.groupBy(*keys).agg(last_row.alias("_last")).select("_last.*")
    descending_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    ranked = df.distinct().withColumn("_rank", F.row_number().over(descending_window))
    return ranked.where(F.col("_rank") <= n).drop("_rank")
