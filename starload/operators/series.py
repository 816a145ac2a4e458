"""Gap filling for time series of counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_gaps(
    counts_df: DataFrame, keys: Sequence[str], period_column: str, periods: Column
) -> DataFrame:
    """Return one row per key and element of the ``periods`` array, with 0 for missing counts."""
    spine_df = (
        counts_df.select(*keys).distinct().withColumn(period_column, F.explode(periods))
    )
    return spine_df.join(counts_df, [*keys, period_column], "left").fillna(0)
