"""Read and convert the two silver schemas: native dates and timestamps, or epoch integers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from starload.operators.sizes import estimate_size_bytes
from starload.schemas import EPOCH_SILVER, SILVER, SILVER_DATETIME_PREFIXES, STAGED_AT
from starload.sources.folders import Folder
from starload.sources.tables import (
    resolve_pending_paths,
    conform_to_schema,
    find_pending_changes,
)

_DATE_COLUMNS = tuple(f"{prefix}_date" for prefix in SILVER_DATETIME_PREFIXES)
_TIMESTAMP_COLUMNS = (STAGED_AT, "db_modified_datetime")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver files in a folder or glob using the matching declared schema.

    A partially applied change is read as if it were complete, so a load never sees only some
    versions of a case. If a concurrent writer moves a file after it was listed, the read fails and
    can be retried.
    """
    pattern = Folder(spark, path)
    pending_changes = list(find_pending_changes(pattern))
    paths = resolve_pending_paths(pattern, pending_changes) or [path]
    reader = spark.read.option("recursiveFileLookup", bool(pending_changes))
    initial_scan = reader.parquet(*paths)
    has_concurrent_write = not pending_changes and any(find_pending_changes(pattern))
    silver = reader.schema(detect_silver_schema(initial_scan)).parquet(*paths)
    # A change started during the first listing is either still pending or visible in the second.
    if has_concurrent_write or estimate_size_bytes(silver) != estimate_size_bytes(
        initial_scan
    ):
        return read_silver(spark, path)
    return conform_to_schema(silver, detect_silver_schema(initial_scan))


def stream_silver(
    spark: SparkSession, path: str, files_per_batch: int, schema: StructType = SILVER
) -> DataFrame:
    """Stream silver files as they land in a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def detect_silver_schema(silver: DataFrame) -> StructType:
    """Return ``SILVER`` or ``EPOCH_SILVER``, based on the type of ``open_date``."""
    return SILVER if silver.schema["open_date"].dataType == DateType() else EPOCH_SILVER


def as_typed(silver: DataFrame) -> DataFrame:
    """Convert silver data in either schema to native date and timestamp types."""
    if detect_silver_schema(silver) is SILVER:
        return silver
    return _convert_temporal_columns(silver, F.date_from_unix_date, F.timestamp_millis)


def as_epoch(silver: DataFrame) -> DataFrame:
    """Convert silver data in either schema to epoch integers, for legacy readers."""
    if detect_silver_schema(silver) is EPOCH_SILVER:
        return silver
    return _convert_temporal_columns(silver, F.unix_date, F.unix_millis)


def _convert_temporal_columns(
    silver: DataFrame,
    date_fn: Callable[[str], Column],
    timestamp_fn: Callable[[str], Column],
) -> DataFrame:
    date_cols = {name: date_fn(name) for name in _DATE_COLUMNS}
    return silver.withColumns(
        date_cols | {name: timestamp_fn(name) for name in _TIMESTAMP_COLUMNS}
    )
