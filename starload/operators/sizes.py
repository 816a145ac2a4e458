"""DataFrame size estimates and broadcast eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the source file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
