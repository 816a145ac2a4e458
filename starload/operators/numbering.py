"""Unique, gapless sequence numbers for surrogate keys and row ids."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.scratch import materialize

_MAX_BROADCAST_FILES = 1_000_000


def is_stored(rows: DataFrame) -> bool:
    """Return whether ``rows`` is an unfiltered Parquet scan, with a file and index for each row."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def with_sequence(rows: DataFrame, name: str, after: int) -> DataFrame:
    """Add the sequence ``after + 1``, ``after + 2``, ... as column ``name``.

    Each number is the row's index in its file plus the row count of all preceding files. This
    avoids a shuffle and is deterministic across task retries. Input that fails :func:`is_stored`
    is materialized first; if it is sorted, the sequence follows its sort order.
    """
    indexed_df = (rows if is_stored(rows) else materialize(rows)).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_position"),
    )
    row_counts = dict(indexed_df.groupBy("_file").count().collect())
    files = sorted(row_counts, key=lambda file: (len(file), file))
    start_ids = list(
        accumulate((row_counts[file] for file in files), initial=after + 1)
    )[:-1]
    offsets_df = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(files, pa.string()),
                "_first": pa.array(start_ids, pa.int64()),
            }
        )
    )
    if len(files) <= _MAX_BROADCAST_FILES:
        offsets_df = F.broadcast(offsets_df)
    numbered_df = indexed_df.join(offsets_df, "_file").withColumn(
        name, F.col("_first") + F.col("_position")
    )
    return numbered_df.drop("_file", "_first", "_position")


def max_key(rows: DataFrame, name: str) -> int:
    """Return the high-water mark for new keys: the column's maximum, and at least 0."""
    return max(rows.agg(F.max(name)).first()[0] or 0, 0)
