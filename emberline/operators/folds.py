"""Aggregates over a range of rows that support partial aggregation and merging.

All of them ignore nulls and return null for an empty range.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    """A mergeable aggregate of `value`.

    `merge` combines two partial results, with the one nearer to the current row passed first.
    `positional` folds are sensitive to row order, and `counting` folds to duplicates.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    positional: bool = False
    counting: bool = False


def sum_fold(value: Column) -> Fold:
    """Return a fold that sums `value`."""
    return Fold(
        value, F.sum, lambda near, far: F.coalesce(near + far, near, far), counting=True
    )


def count_fold(condition: Column | None = None) -> Fold:
    """Return a fold that counts all rows, or only those that satisfy `condition`."""
    return sum_fold(F.lit(1) if condition is None else condition.cast("int"))


def min_fold(value: Column) -> Fold:
    """Return a fold that computes the minimum of `value`."""
    return Fold(value, F.min, F.least)


def max_fold(value: Column) -> Fold:
    """Return a fold that computes the maximum of `value`."""
    return Fold(value, F.max, F.greatest)


def nearest_non_null_fold(value: Column) -> Fold:
    """Return a fold that selects the non-null `value` nearest to the current row."""
    return Fold(value, lambda column: F.last(column, True), F.coalesce, positional=True)
