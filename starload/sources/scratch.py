"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet rather than cached, so they survive executor loss, support column
pruning, and give the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starload.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchFolder(Folder):
    """A uniquely named temporary folder owned by this run. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{_get_scratch_root(spark)}/starload/{prefix}-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


_scoped_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    folder = _ScratchFolder(spark, prefix)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder.path


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage.

    The result belongs to the ``reader`` session if given, otherwise to the input's session.
    """
    spark = reader or rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch folders."""
    path = scratch_path(spark, "rows")
    with scratch_scope():
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    DataFrames backed by those folders cannot be used afterwards.
    """
    tracked_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return sc.getCheckpointDir()
