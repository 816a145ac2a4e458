"""Skew-tolerant group aggregates, added to every row of the group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window

from starload.operators.lookup import lookup
from starload.operators.skew import HotKeys
from starload.sources.scratch import materialize


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates grouped by ``keys`` to each row, using null-safe key equality.

    Regular groups use a window, which costs one shuffle. A window would put each hot group in a
    single task, so those are aggregated across all tasks and joined back to their rows.
    """
    window = Window.partitionBy(*keys)
    window_columns = {name: agg.over(window) for name, agg in aggregates.items()}
    hot_keys = HotKeys.find(df, keys)
    if hot_keys is None:
        return df.withColumns(window_columns)
    hot_df, regular_df = hot_keys.split(df)
    totals_df = hot_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    joined_df = lookup(hot_df, materialize(totals_df), keys, nullable=keys)
    return regular_df.withColumns(window_columns).unionByName(joined_df)
