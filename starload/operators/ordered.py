"""Skew-tolerant window functions (lag, lead, running total) over ordered groups.

A window processes each group in a single task. Here, oversized groups are range-partitioned into
consecutive segments. The window runs on each segment independently, and the result is combined
with one-row summaries of the preceding or following segments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload.operators.lookup import lookup
from starload.operators.skew import HotKeys
from starload.sources.scratch import materialize

_SEGMENT = "_segment"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, nulls first and ties in any order."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    segmented: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        hot_keys = HotKeys.find(df, keys)
        if hot_keys is None:
            return cls(tuple(keys), tuple(order_by), df, None)
        hot_df, regular_df = hot_keys.split(df)
        # Salt with the source partition id so that even exact duplicates can span segments.
        # Range bounds are resampled on every evaluation, so materialize to keep segments stable.
        segmented_df = materialize(
            hot_df.withColumn(_SEGMENT, F.spark_partition_id())
            .repartitionByRange(*keys, *order_by, _SEGMENT)
            .withColumn(_SEGMENT, F.spark_partition_id())
        )
        return cls(tuple(keys), tuple(order_by), regular_df, segmented_df)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null value among the preceding rows of the group."""

        def lag_non_null(column: Column, window: WindowSpec) -> Column:
            return F.last(column, ignorenulls=True).over(_preceding_rows(window))

        return self._with_nearest(name, value, lag_non_null, F.max_by)

    def with_following(self, name: str, value: Column) -> OrderedGroups:
        """Add the first non-null value among the following rows of the group."""

        def lead_non_null(column: Column, window: WindowSpec) -> Column:
            # lead reuses the other windows' sort. Call it by name, as F.lead cannot ignore nulls.
            offset = F.lit(1)
            default = F.lit(None)
            ignore_nulls = F.lit(True)
            return F.call_function("lead", column, offset, default, ignore_nulls).over(
                window
            )

        return self._with_nearest(name, value, lead_non_null, F.min_by)

    def with_total_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the running total of ``value`` over the group's preceding rows, starting at 0."""

        def running_total(column: Column, window: WindowSpec) -> Column:
            return F.coalesce(F.sum(column).over(_preceding_rows(window)), F.lit(0))

        return self._scan(
            name,
            value,
            running_total,
            F.sum(value),
            lambda total, offset: total + offset,
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent window functions see only those that match."""
        segmented_df = (
            None if self.segmented is None else self.segmented.where(condition)
        )
        return replace(self, whole=self.whole.where(condition), segmented=segmented_df)

    def rows(self) -> DataFrame:
        if self.segmented is None:
            return self.whole
        return self.whole.unionByName(self.segmented.drop(_SEGMENT))

    def _with_nearest(
        self,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        boundary_agg_fn: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        segment_agg = boundary_agg_fn(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._scan(name, value, window_fn, segment_agg, F.coalesce)

    def _scan(
        self,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        segment_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        def build_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
            return Window.partitionBy(*keys).orderBy(*order_by)

        regular_df = self.whole.withColumn(
            name, window_fn(value, build_window(self.keys, self.order))
        )
        if self.segmented is None:
            return replace(self, whole=regular_df)

        segment_keys = [*self.keys, _SEGMENT]
        carryover_df = materialize(
            self.segmented.groupBy(*segment_keys)
            .agg(segment_agg.alias("_carried"))
            .withColumn(
                "_carried",
                window_fn(F.col("_carried"), build_window(self.keys, [_SEGMENT])),
            )
        )
        windowed_df = self.segmented.withColumn(
            name, window_fn(value, build_window(segment_keys, self.order))
        )
        segmented_df = (
            lookup(
                windowed_df,
                carryover_df,
                segment_keys,
                nullable=self.keys,
                drawn_from=self.segmented,
            )
            .withColumn(name, combine_fn(F.col(name), F.col("_carried")))
            .drop("_carried")
        )
        return replace(self, whole=regular_df, segmented=segmented_df)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
