"""Exact quantiles for groups too large to sort or hold in memory in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.lookup import lookup
from starload.operators.ordered import OrderedGroups
from starload.sources.scratch import materialize


def compute_exact_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the ``count``, ``mean``, ``max`` and named quantiles of a column for each key.

    Quantile p is the value at position p * (count - 1), interpolated linearly. Spark's
    ``percentile`` gives the same result, but holds all of a group's distinct values in one task's
    memory. This builds a histogram instead and locates each position by cumulative count.
    """
    histogram_df = materialize(
        df.where(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_rows"))
    )
    group_sizes_df = materialize(
        histogram_df.groupBy(*keys).agg(F.sum("_rows").alias("_size"))
    )
    cumulative = OrderedGroups.of(histogram_df, keys, [value_column]).with_total_before(
        "_start", F.col("_rows")
    )

    def get_value_at(position: Column) -> Column:
        in_bucket = position.between(
            F.col("_start"), F.col("_start") + F.col("_rows") - 1
        )
        return F.max(F.when(in_bucket, F.col(value_column)))

    def compute_quantile(p: float) -> Column:
        position = (F.col("_size") - 1) * p
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        lookup(
            cumulative.rows(),
            group_sizes_df,
            keys,
            nullable=keys,
            drawn_from=histogram_df,
        )
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("count"),
            (
                F.sum(F.col(value_column).cast("double") * F.col("_rows"))
                / F.sum("_rows")
            ).alias("mean"),
            *(compute_quantile(p).alias(name) for name, p in quantiles.items()),
            F.max(value_column).alias("max"),
        )
    )
