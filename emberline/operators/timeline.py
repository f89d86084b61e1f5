"""One ordered sequence of rows per key, with skew-tolerant window operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from emberline.operators.folds import Fold
from emberline.operators.joins import lookup_join
from emberline.operators.slicing import SLICE, SplitPoints, find_split_points
from emberline.workspace import materialized


@dataclass(frozen=True)
class Timeline:
    """Rows that are ordered per key.

    Each operation is a plain Spark window, and chained operations share one shuffle. If some keys
    are hot, the windows are partitioned by key and slice. The state a slice needs from the others
    (their last rows or partial aggregates) is pre-aggregated into one row per slice and joined
    back. The number of slices is bounded, and so is the size of that table.

    `has_copies` means that the rows still need deduplication, and `is_stored` that they come
    from a small materialized table.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SplitPoints | None = None
    has_copies: bool = False
    is_stored: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        has_copies: bool = False,
    ) -> Timeline:
        """Build a timeline from `df`. This samples `df`, so materialize expensive inputs first.

        Keys and order columns together must identify a row. With `has_copies`, rows are
        deduplicated on those columns.
        """
        split_points = find_split_points(df, keys, order)
        if split_points and split_points.flooded and has_copies:
            split_points = replace(
                split_points,
                heavy_rows=split_points.heavy_rows.dropDuplicates([*keys, *order]),
            )
        return cls(
            split_points.assign(df) if split_points else df,
            tuple(keys),
            tuple(order),
            split_points,
            has_copies,
        )

    @property
    def payload(self) -> list[str]:
        """The column names other than the key, slice and order columns."""
        return [
            name
            for name in self.rows.columns
            if name not in (*self._groups, *self.order)
        ]

    def frame(self, *columns: Column | str) -> DataFrame:
        """Return the deduplicated rows as a DataFrame, with all columns or the given ones."""
        df = self._distinct_rows().drop(SLICE)
        return df.select(*columns) if columns else df

    def where(self, condition: Column | str) -> Timeline:
        """Filter rows by `condition`. Later operations treat the remaining rows as adjacent."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *payload: Column | str) -> Timeline:
        """Select the given payload columns, keeping the key and order columns."""
        return replace(
            self, rows=self.rows.select(*self._groups, *self.order, *payload)
        )

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace payload columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def split_by(self, *columns: str) -> Timeline:
        """Add low-cardinality payload columns to the key, without a new shuffle."""
        return replace(self, keys=(*self.keys, *columns))

    def settled(self) -> Timeline:
        """Materialize a sliced timeline that has become small, before further operations.

        Otherwise each operation would recompute the hot-key rows to aggregate their slices.
        """
        return self if self.cuts is None or self.is_stored else self.alike(self.frame())

    def alike(self, df: DataFrame) -> Timeline:
        """Apply the same keys and order to a derived `df` with no duplicates and no hotter keys."""
        if self.cuts is None:
            return Timeline(df, self.keys, self.order)
        return replace(
            Timeline.of(materialized(df), self.keys, self.order), is_stored=True
        )

    def lag(self, names: Sequence[str], columns: Sequence[str]) -> Timeline:
        """Add one struct of `columns` per name, lagged by 1 row, 2 rows, and so on.

        Where there is no such row, the struct's fields are null.
        """
        df, window = self._distinct_rows(), self._window()
        offsets = {name: offset for offset, name in enumerate(names, start=1)}
        if self.cuts is None or not names:
            # Lagging column by column lets Spark prune those that go unused.
            lagged = {
                name: F.struct(
                    *[
                        F.lag(field, offset).over(window).alias(field)
                        for field in columns
                    ]
                )
                for name, offset in offsets.items()
            }
            return replace(self, rows=df.withColumns(lagged), has_copies=False)

        slice_lags = {
            name: F.lag("_row", offset).over(window) for name, offset in offsets.items()
        }
        df = df.withColumn("_row", F.struct(*columns))
        df = df.withColumns({**slice_lags, "_place": F.row_number().over(window)})
        df = self._join_slices(df, self._rows_before_slices(len(names), columns))
        merged_lags = {
            name: F.coalesce(name, F.get("_carry", offset - F.col("_place")))
            for name, offset in offsets.items()
        }
        df = df.withColumns(merged_lags).drop("_row", "_place", "_carry")
        return replace(self, rows=df, has_copies=False)

    def before(self, **folds: Fold) -> Timeline:
        """Add one column per fold, aggregated over all preceding rows of the key."""
        return self._fold(folds, backward=False)

    def after(self, **folds: Fold) -> Timeline:
        """Add one column per fold, aggregated over all following rows of the key."""
        return self._fold(folds, backward=True)

    @property
    def _groups(self) -> tuple[str, ...]:
        return (*self.keys, SLICE) if self.cuts else self.keys

    @property
    def _heavy_rows(self) -> DataFrame:
        """Hot-key rows. The filter is pushed below all windows, so only materialized rows are read."""
        return self.rows.where(F.col(SLICE) > 0)

    def _window(self, backward: bool = False) -> WindowSpec:
        direction = F.desc if backward else F.asc
        return Window.partitionBy(*self._groups).orderBy(*map(direction, self.order))

    def _distinct_rows(self, backward: bool = False) -> DataFrame:
        """Drop adjacent duplicates, sharing the sort required by the next window."""
        if not self.has_copies:
            return self.rows
        window = self._window(backward)
        equals_previous = [
            F.lag(name).over(window).eqNullSafe(F.col(name)) for name in self.order
        ]
        is_duplicate = reduce(
            and_, equals_previous, F.lag(F.lit(True), 1, False).over(window)
        )
        return (
            self.rows.withColumn("_copy", is_duplicate)
            .where(~F.col("_copy"))
            .drop("_copy")
        )

    def _fold(self, folds: Mapping[str, Fold], backward: bool) -> Timeline:
        preceding_window = self._window(backward).rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._distinct_rows(backward).withColumns(
            {
                name: fold.aggregate(fold.value).over(preceding_window)
                for name, fold in folds.items()
            }
        )
        if self.cuts:
            df = self._join_slices(df, self._folds_before_slices(folds, backward))
            carry = F.col("_carry")
            merged = {
                name: fold.merge(F.col(name), carry[name])
                for name, fold in folds.items()
            }
            df = df.withColumns(merged).drop("_carry")
        return replace(self, rows=df, has_copies=False)

    def _rows_before_slices(self, count: int, columns: Sequence[str]) -> DataFrame:
        """Return the `count` rows that precede each slice, nearest first."""
        entry = F.struct(
            F.struct(*self.order).alias("position"), F.struct(*columns).alias("row")
        )
        tails = (
            self._heavy_rows.withColumn(
                "_rank", F.dense_rank().over(self._window(backward=True))
            )
            .where(F.col("_rank") <= count)
            .dropDuplicates([*self._groups, "_rank"])
            .groupBy(*self._groups)
            .agg(F.collect_list(entry).alias("_tail"))
        )
        preceding_window = (
            Window.partitionBy(*self.keys).orderBy(SLICE).rowsBetween(-count, -1)
        )
        entries = F.sort_array(
            F.flatten(F.collect_list("_tail").over(preceding_window)), asc=False
        )
        return tails.select(
            *self._groups, F.slice(entries, 1, count)["row"].alias("_carry")
        )

    def _folds_before_slices(
        self, folds: Mapping[str, Fold], backward: bool
    ) -> DataFrame:
        """For each slice, compute the folds over all slices that precede it in scan order."""
        values = self._heavy_rows.select(
            *self._groups,
            *self.order,
            *[fold.value.alias(name) for name, fold in folds.items()],
        )
        if self.has_copies and any(fold.counting for fold in folds.values()):
            values = values.dropDuplicates([*self._groups, *self.order])

        def aggregate_slice(name: str, fold: Fold) -> Column:
            if not fold.positional:
                return fold.aggregate(F.col(name))
            position = F.when(F.col(name).isNotNull(), F.struct(*self.order))
            return (F.min_by if backward else F.max_by)(name, position)

        slice_aggregates = values.groupBy(*self._groups).agg(
            *[aggregate_slice(name, fold).alias(name) for name, fold in folds.items()]
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc(SLICE) if backward else F.asc(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = [
            fold.aggregate(F.col(name)).over(preceding_window).alias(name)
            for name, fold in folds.items()
        ]
        return slice_aggregates.select(*self._groups, F.struct(*carry).alias("_carry"))

    def _join_slices(self, df: DataFrame, slice_state: DataFrame) -> DataFrame:
        """Add `_carry`, using a broadcast join where possible to preserve the sort order of `df`.

        Variable-length values are materialized first, so Spark plans the join by their actual size.
        """
        *key_types, carry_type = (field.dataType for field in slice_state.schema)
        value_type = (
            carry_type.elementType if isinstance(carry_type, ArrayType) else carry_type
        )
        is_bounded = all(map(_has_fixed_size, [*key_types, value_type]))
        lookup_df = (
            F.broadcast(slice_state) if is_bounded else materialized(slice_state)
        )
        return lookup_join(df, lookup_df, self._groups, "left")


def _has_fixed_size(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_size(field.dataType) for field in data_type)
    return isinstance(data_type, NumericType | BooleanType | DateType | TimestampType)
