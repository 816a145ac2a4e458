"""Select the minimum or maximum row of each group.

Rows are compared column by column, nulls first. These use aggregations rather than windows: each
task reduces a group to one row before the shuffle, so large groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_rows(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the ``columns`` of the minimum row per key, plus any additional aggregates."""
    return _extreme_rows("min", rows, keys, columns, measures)


def greatest_rows(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the ``columns`` of the maximum row per key, plus any additional aggregates."""
    return _extreme_rows("max", rows, keys, columns, measures)


def required_order_columns(order: Sequence[str], selected: Sequence[str]) -> list[str]:
    """Truncate ``order`` after the last selected column. Later tiebreakers have no effect."""
    return list(order[: max(order.index(name) for name in selected) + 1])


def _extreme_rows(
    agg_name: str,
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    fields = ", ".join(f"`{name}`" for name in columns)
    grouped = rows.groupBy(*keys).agg(
        F.expr(f"{agg_name}(struct({fields})) AS _row"), *measures
    )
    return grouped.select(*keys, "_row.*", *grouped.columns[len(keys) + 1 :])
