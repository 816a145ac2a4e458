"""Stream files from a landing folder and run micro-batch jobs over them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.schemas import SILVER
from starload.session import temporary_settings
from starload.sources.extracts import stream_extracts
from starload.sources.scratch import materialize, scratch_scope
from starload.sources.silver import stream_silver

# Defaults that the session config can override. Use RocksDB as state outgrows the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. It keeps the same ``change_id`` when retried after a restart."""

    rows: DataFrame
    number: int
    change_id: str


@dataclass(frozen=True)
class Feed:
    """A streaming file source over ``folder``, with its checkpoint stored in ``progress``.

    Without ``poll_seconds``, a job processes the available files and exits, and the next run
    resumes from the checkpoint. ``state_partitions`` is fixed by a job's first run and defaults to
    the session's shuffle partitions. ``schema`` applies only when reading silver files.
    """

    spark: SparkSession
    folder: str
    progress: str
    files_per_batch: int = 1_000
    poll_seconds: int | None = None
    state_partitions: int | None = None
    schema: StructType = field(default_factory=lambda: SILVER)

    def lines(self) -> DataFrame:
        return stream_extracts(self.spark, self.folder, self.files_per_batch)

    def silver(self) -> DataFrame:
        return stream_silver(self.spark, self.folder, self.files_per_batch, self.schema)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[Batch], None],
        buffered: bool = True,
    ) -> None:
        """Run the stream, passing each micro-batch's new or updated rows to ``handler``.

        If ``buffered``, the rows are first materialized to scratch storage. This updates stream
        state exactly once however often ``handler`` reads them, and gives it accurate size
        statistics for query planning.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope():
                if buffered:
                    batch_df = materialize(batch_df, self.spark)
                handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id}"))

        writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        with temporary_settings(self.spark, self._settings()):
            query = writer.start(checkpointLocation=self.progress)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_silver_batch(self, handler: Callable[[Batch], None]) -> None:
        """Pass each non-empty batch to ``handler`` as a scan of its files, without copying them."""

        def scan_files(batch: Batch) -> None:
            paths = [unquote(path) for (path,) in batch.rows.distinct().collect()]
            if paths:
                handler(
                    replace(
                        batch, rows=self.spark.read.schema(self.schema).parquet(*paths)
                    )
                )

        self.for_each_batch(
            self.silver().select("_metadata.file_path"), scan_files, buffered=False
        )

    def _settings(self) -> dict[str, str]:
        conf = self.spark.conf
        settings = {
            name: conf.get(name, default) for name, default in _STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings
