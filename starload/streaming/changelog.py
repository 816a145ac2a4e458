"""A keyed table for streaming upserts, whose write cost scales with the changes, not table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from starload.operators.extremes import greatest_rows
from starload.schemas import fields
from starload.sources.tables import Table
from starload.streaming.feed import Batch

_METADATA_FIELDS = fields(LongType(), "batch_no") + fields(BooleanType(), "is_live")


class ChangeLog:
    """A merge-on-read log: batches append changed rows, and reads return the latest row per key.

    A row with ``is_live`` set to false is a tombstone that deletes its key. The log is compacted
    to its current rows every ``compact_every`` batches. Each log is tied to the checkpoint
    directory of the stream that writes it.

    Files are sorted by ``cluster_by`` and range-partitioned on compaction, so filters on that
    column benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 100,
        cluster_by: str | None = None,
    ):
        self._columns = schema.names
        self._keys = list(keys)
        self._compact_every = compact_every
        self._order = [cluster_by, *keys] if cluster_by else self._keys
        self._table = Table(spark, path, StructType(schema.fields + _METADATA_FIELDS))

    def record(self, changes_df: DataFrame, batch: Batch) -> None:
        """Append a batch's changes, unless they were already committed before a restart."""
        versioned_df = changes_df.withColumn("batch_no", F.lit(batch.number))
        self._table.append(
            versioned_df.sortWithinPartitions(*self._order), batch.change_id
        )
        if (batch.number + 1) % self._compact_every == 0:
            live_df = self._resolved(self._table.read()).orderBy(*self._order)
            self._table.replace(live_df, f"{batch.change_id}-compacted")

    def current(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the live rows. ``key_filter`` prunes the log by key columns before the shuffle."""
        log_df = self._table.read_or_empty()
        return self._resolved(key_filter(log_df) if key_filter else log_df).select(
            *self._columns
        )

    def _resolved(self, log_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self._keys]
        return greatest_rows(
            log_df, self._keys, ["batch_no", "is_live", *value_columns]
        ).where("is_live")
