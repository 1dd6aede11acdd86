"""Skew-aware window functions over ordered events that split hot keys across tasks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradehouse.operators.skew import find_hot_keys, get_slice_count
from gradehouse.operators.staging import stage

_SAMPLES_PER_SLICE = 20

_SLICE_COL = "_slice"
_CARRYOVER_COL = "_carried"


@dataclass(frozen=True)
class Timeline:
    """Events partitioned by ``key`` and ordered by the numeric column ``time``.

    Hot keys are split into contiguous time slices, each with its own window partition. State that
    crosses slice boundaries is computed from one summary row per slice and joined back. Without
    hot keys, regular windows are used.
    """

    rows: DataFrame
    key: str
    time: str
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, key: str, time_col: str, probe: DataFrame | None = None
    ) -> Self:
        """Build a timeline. ``df`` is read more than once, so stage it if it is costly to compute.

        Args:
            probe: a DataFrame with roughly the same keys that is cheaper to scan for skew.
        """
        hot_keys = find_hot_keys(df if probe is None else probe, [key])
        if hot_keys is None:
            return cls(df, key, time_col, sliced=False)
        # As in Spark's range partitioning, boundaries come from a small sample of the time column.
        fraction = min(1.0, _SAMPLES_PER_SLICE * get_slice_count(df) / hot_keys.rows)
        samples = (
            df.where(hot_keys.condition)
            .sample(fraction, seed=0)
            .select(time_col)
            .collect()
        )
        boundaries = sorted({float(event_time) for [event_time] in samples})[
            ::_SAMPLES_PER_SLICE
        ]
        splits = [float("-inf"), *(boundaries or [0.0]), float("inf")]
        df = Bucketizer(
            splits=splits, inputCol=time_col, outputCol=_SLICE_COL
        ).transform(df)
        # Hot key slices are numbered from 1. All other keys stay unsplit in slice 0.
        slice_id = F.when(
            hot_keys.condition, F.col(_SLICE_COL).cast("int") + 1
        ).otherwise(0)
        return cls(df.withColumn(_SLICE_COL, slice_id), key, time_col, sliced=True)

    def where(self, condition: Column) -> Self:
        """Filter the events. Subsequent operations only see the matching rows."""
        filtered_df = self.rows.where(condition)
        return replace(self, rows=stage(filtered_df) if self.sliced else filtered_df)

    def with_previous(self, **values: Column) -> Self:
        """Add a column per keyword argument with its previous non-null value within the key."""
        return self._with_nearest(values, F.asc, F.max_by)

    def with_next(self, **values: Column) -> Self:
        """Add a column per keyword argument with its next non-null value within the key."""
        return self._with_nearest(values, F.desc, F.min_by)

    def with_number(self, name: str) -> Self:
        """Add each event's 1-based row number within its key."""
        df, offsets = self._carry({name: F.count("*")}, F.sum, F.asc)
        row_number = F.row_number().over(self._window(F.asc)) + F.coalesce(
            offsets[name], F.lit(0)
        )
        return replace(
            self, rows=df.withColumn(name, row_number.cast("long")).drop(_CARRYOVER_COL)
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Return the selected columns as a plain DataFrame."""
        return self.rows.select(*columns)

    def _with_nearest(
        self, values: Mapping[str, Column], sort_order: Callable, boundary_agg: Callable
    ) -> Self:
        boundary_values = {
            name: boundary_agg(value, F.when(value.isNotNull(), F.col(self.time)))
            for name, value in values.items()
        }
        df, carryover_cols = self._carry(boundary_values, _last_non_null, sort_order)
        window = _preceding_rows(self._window(sort_order))
        nearest_values = {
            name: F.coalesce(_last_non_null(value).over(window), carryover_cols[name])
            for name, value in values.items()
        }
        return replace(self, rows=df.withColumns(nearest_values).drop(_CARRYOVER_COL))

    def _window(self, sort_order: Callable) -> WindowSpec:
        key_cols = [self.key, _SLICE_COL] if self.sliced else [self.key]
        # Lead with a hash: Spark sorts faster when 8-byte prefixes differ, and IDs often share one.
        return Window.partitionBy(F.xxhash64(*key_cols), *key_cols).orderBy(
            sort_order(self.time)
        )

    def _carry(
        self, aggregates: Mapping[str, Column], combine: Callable, sort_order: Callable
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the events and columns combining the aggregates of each row's preceding slices."""
        if not self.sliced:
            return self.rows, dict.fromkeys(aggregates, F.lit(None))
        key_cols = [self.key, _SLICE_COL]
        window = _preceding_rows(
            Window.partitionBy(self.key).orderBy(sort_order(_SLICE_COL))
        )
        combined = F.struct(
            *(combine(name).over(window).alias(name) for name in aggregates)
        )
        carryover_df = stage(
            self.rows.where(F.col(_SLICE_COL) > 0)
            .groupBy(*key_cols)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(*key_cols, combined.alias(_CARRYOVER_COL))
        )
        carryover_cols = {name: F.col(_CARRYOVER_COL)[name] for name in aggregates}
        return self.rows.join(carryover_df, key_cols, "left"), carryover_cols


def _last_non_null(values: Column | str) -> Column:
    return F.last(values, ignorenulls=True)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
