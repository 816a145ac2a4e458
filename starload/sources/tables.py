"""Parquet tables whose loads can be rerun after a failure without data loss or duplicates.

A table is a plain Parquet directory that any tool can read. Spark's own ``overwrite`` deletes
before it writes, and its ``append`` can fail with only some files published. Each change is
therefore staged next to the table, in ``_<table>.changes``, and then moved into place:

``drafts/``
    The staging area that Spark writes to. A failure here leaves the table unchanged.
``pending/``
    A single atomic rename moves a staged change here, which commits it. If the job fails while
    publishing the files, the table's next writer moves the rest.
``done/``
    The log of applied changes, with any files that they replaced. Nothing is deleted.

A table supports one writer at a time and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructField, StructType

from starload.session import temporary_settings
from starload.sources.folders import Folder

_log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_APPEND = "append"
_REPLACE = "replace"
_REPLACE_PARTITIONS = "partitions"
_CHANGES_DIR_PATTERN = re.compile(r"/_[^/]*\.changes(/|$)")
_URI_ROOT_PATTERN = re.compile(r"(\w+:(//[^/]*)?)?")
_MAX_CONCURRENT_RENAMES = 32
# Lets a task write to several partitions concurrently instead of sorting all its rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been loaded."""


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that derives it when it is missing.

    Values must be safe to use unescaped in a directory name, such as years or months.
    Set ``few_values`` for a low-cardinality column to skip sorting by it on write.
    """

    column: str
    data_type: DataType
    expression: str | None = None
    few_values: bool = False

    def add_to(self, rows: DataFrame) -> DataFrame:
        if self.column in rows.columns:
            return rows
        return rows.withColumn(
            self.column, F.expr(self.expression).cast(self.data_type)
        )

    def folder_name(self, value: object) -> str:
        return f"{self.column}={_NULL_PARTITION if value is None else value}"

    def lies_in(self, folder_names: Iterable[str]) -> Column:
        """Return a predicate matching the rows that belong to the given partition directories."""
        value = F.coalesce(F.col(self.column).cast("string"), F.lit(_NULL_PARTITION))
        return value.isin([name.partition("=")[2] for name in folder_names])


@dataclass(frozen=True)
class SideOutput:
    """Routes rows matching ``condition`` to ``take`` instead of the table, in the same write pass.

    The ``take`` callback runs before the change is committed and may raise to abort it.
    """

    condition: Column
    take: Callable[[DataFrame], None]


class LoadTarget(ABC):
    """Storage-independent interface for a table that a load appends to."""

    spark: SparkSession
    schema: StructType

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in it."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if needed."""

    @abstractmethod
    def recover(self) -> None:
        """Complete any work left unfinished by an interrupted writer."""

    def read_or_empty(self) -> DataFrame:
        return (
            self.read() if self.exists() else empty_dataframe(self.spark, self.schema)
        )

    def read_for_update(self) -> DataFrame:
        """Recover and read the table for its writer. A missing table reads as empty."""
        self.recover()
        return self.read_or_empty()

    def append_if_any(
        self, rows: DataFrame, as_many_as: DataFrame | None = None
    ) -> None:
        """Append rows, without writing an empty file to an existing table.

        If ``rows`` is expensive to compute, pass ``as_many_as`` to check for emptiness instead.
        """
        if not (
            self.exists() and (rows if as_many_as is None else as_many_as).isEmpty()
        ):
            self.append(rows)


class Table(LoadTarget):
    """A Parquet directory with a declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.partitioning = partitioning
        self.schema = schema
        if partitioning and partitioning.column not in schema.names:
            partition_field = StructField(partitioning.column, partitioning.data_type)
            self.schema = StructType([*schema.fields, partition_field])
        self._folder = Folder(spark, path)
        self._changes = _changes_folder(self._folder)

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        folder, _ = self._readable()
        return folder is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in it.

        A committed but partially published change is read as if it were fully applied.
        """
        folder, change = self._readable()
        if folder is None:
            raise MissingTableError(f"no table at {self.path}")
        rows = self._scan(folder)
        if change is None:
            return rows
        if change.name.startswith(_REPLACE_PARTITIONS):
            stale_partitions = [
                partition.name for partition in (change / "new").children()
            ]
            rows = rows.where(~self.partitioning.lies_in(stale_partitions))
        return rows.union(self._scan(change / "new"))

    def stored_partition_column(self) -> str | None:
        """Return the partition column of the stored files, or None if they are unpartitioned."""
        folder, _ = self._readable()
        names = [entry.name for entry in folder.children()] if folder else []
        return next((name.partition("=")[0] for name in names if "=" in name), None)

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change was applied. Runs recovery, so only the writer may call it."""
        self.recover()
        return (self._changes / "done" / change_id).exists()

    def append(
        self,
        rows: DataFrame,
        change_id: str | None = None,
        diversion: SideOutput | None = None,
    ) -> None:
        """Append rows, creating the table if needed. Idempotent for a given ``change_id``."""
        self._require_declared_layout()
        self._change(_APPEND, rows, change_id, diversion=diversion)

    def replace(
        self,
        rows: DataFrame,
        change_id: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        diversion: SideOutput | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents.

        ``check`` receives the staged rows before they are published and may raise to abort.
        """
        self._change(_REPLACE, rows, change_id, check, diversion)

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Iterable[object] = (),
        change_id: str | None = None,
    ) -> None:
        """Overwrite the partitions in ``rows``, plus those in ``values`` even if left empty."""
        self._require_declared_layout()
        folders = [self.partitioning.folder_name(value) for value in values]
        self._change(_REPLACE_PARTITIONS, rows, change_id, partition_folders=folders)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        changed: Column,
        into: Table | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to this table's rows and overwrite it, or ``into`` if given.

        The transform must process each row independently and preserve its partition. In a
        partitioned table, only partitions containing a ``changed`` row are rewritten.

        Returns the transformed rows with all their columns, so a transform can expose audit
        columns that are not stored. The result is lazy and is recomputed only if it is used.
        """
        stored = self.read_for_update()
        change_id = uuid.uuid4().hex
        transformed = transform(stored)
        if into or not self.partitioning:
            (into or self).replace(transformed, change_id)
            return transformed if into else transform(self._displaced_by(change_id))

        spec = self.partitioning
        values = (
            spec.add_to(transformed.where(changed))
            .select(spec.column)
            .distinct()
            .collect()
        )
        is_affected = spec.lies_in(spec.folder_name(value) for (value,) in values)
        rewritten = spec.add_to(transform(stored.where(is_affected))).where(is_affected)
        self.replace_partitions(rewritten, change_id=change_id)
        return transform(
            self.read().where(~is_affected).union(self._displaced_by(change_id))
        )

    def recover(self) -> None:
        """Finish publishing any change that was committed but not fully applied."""
        for change in self._pending():
            mode, _, change_id = change.name.partition(".")
            new, old = change / "new", change / "old"
            if mode == _APPEND:
                _merge_folders(new, self._folder)
            elif mode == _REPLACE:
                _swap_folders(new, self._folder, old)
            else:
                self._folder.create()
                for partition in new.children():
                    _swap_folders(
                        partition, self._folder / partition.name, old / partition.name
                    )
            change.move_to(self._changes / "done" / change_id)
            _log.info("applied %s %s to %s", mode, change_id, self.path)

    def _change(
        self,
        mode: str,
        rows: DataFrame,
        change_id: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        diversion: SideOutput | None = None,
        partition_folders: Iterable[str] = (),
    ) -> None:
        staging = self._changes / "drafts" / uuid.uuid4().hex
        change_id = change_id or staging.name
        if self.has_applied(change_id):
            return
        if diversion:
            diversion.take(self._write_apart(rows, diversion.condition, staging))
        else:
            self._write(rows, staging / "new")
        for name in partition_folders:
            (staging / "new" / name).create()
        if check:
            check(self._scan(staging / "new"))
        staging.move_to(self._changes / "pending" / f"{mode}.{change_id}")
        self.recover()

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        spec = self.partitioning
        rows = conform_to_schema(spec.add_to(rows) if spec else rows, self.schema)
        settings = _CONCURRENT_WRITER_SETTINGS if spec and spec.few_values else {}
        with temporary_settings(rows.sparkSession, settings):
            rows.write.parquet(folder.path, partitionBy=spec.column if spec else None)

    def _write_apart(
        self, rows: DataFrame, is_side_output: Column, staging: Folder
    ) -> DataFrame:
        """Write all rows in one pass, stage the main output and return the side output."""
        if self.partitioning:
            raise ValueError("rows cannot be diverted from a partitioned table")
        spec = Partitioning("diverted", BooleanType(), few_values=True)
        parts = staging / "parts"
        split_table = Table(self.spark, parts.path, self.schema, spec)
        split_table._write(rows.withColumn(spec.column, is_side_output), parts)
        main_dir, side_dir = (
            parts / spec.folder_name(value) for value in ("false", "true")
        )
        if main_dir.exists():
            main_dir.move_to(staging / "new")
        else:
            self._write(empty_dataframe(self.spark, self.schema), staging / "new")
        return (
            self._scan(side_dir)
            if side_dir.exists()
            else empty_dataframe(self.spark, self.schema)
        )

    def _scan(self, folder: Folder) -> DataFrame:
        return conform_to_schema(
            self.spark.read.schema(self.schema).parquet(folder.path), self.schema
        )

    def _pending(self) -> list[Folder]:
        return (self._changes / "pending").children()

    def _displaced_by(self, change_id: str) -> DataFrame:
        old = self._changes / "done" / change_id / "old"
        return (
            self._scan(old)
            if old.exists()
            else empty_dataframe(self.spark, self.schema)
        )

    def _readable(self) -> tuple[Folder | None, Folder | None]:
        """Return the directory to read and any pending change to apply on top of it."""
        for change in self._pending():
            if (change / "new").exists():
                is_full_table = (
                    change.name.startswith(_REPLACE) or not self._folder.children()
                )
                return (
                    (change / "new", None) if is_full_table else (self._folder, change)
                )
        return (self._folder if self._folder.exists() else None), None

    def _require_declared_layout(self) -> None:
        self.recover()
        declared = self.partitioning.column if self.partitioning else None
        stored = self.stored_partition_column()
        if stored != declared and self._folder.children():
            raise ValueError(
                f"{self.path} is partitioned by {stored}, not by {declared}"
            )


def overwrite_table(
    rows: DataFrame, path: str, partitioning: Partitioning | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, partitioning)
    table.replace(rows)
    return table.read()


def find_pending_changes(pattern: Folder) -> Iterator[tuple[Folder, Folder, str]]:
    """Find pending changes for the tables that a path or glob matches in whole or in part.

    Yields each change with its table directory and the pattern relative to that directory.
    """
    segments = pattern.path.split("/")
    # Data files are at most two levels below the table root, inside a partition directory.
    for end in range(len(segments), max(len(segments) - 3, 0), -1):
        table_glob = pattern.with_path("/".join(segments[:end]))
        if _URI_ROOT_PATTERN.fullmatch(table_glob.path):
            return
        for change in (_changes_folder(table_glob) / "pending" / "*").matches():
            parent_path, changes_name = change.path.rsplit("/", 3)[:2]
            is_literal = changes_name == _changes_folder(table_glob).name
            name = (
                table_glob.name
                if is_literal
                else changes_name[1:].removesuffix(".changes")
            )
            yield change, pattern.with_path(f"{parent_path}/{name}"), "/".join(
                segments[end:]
            )


def resolve_pending_paths(
    pattern: Folder, pending: Iterable[tuple[Folder, Folder, str]]
) -> list[str]:
    """Return the current paths of the data that ``pattern`` will match once changes are applied."""
    paths = [
        match.path
        for match in pattern.matches()
        if not _CHANGES_DIR_PATTERN.search(match.path)
    ]
    for change, table, relative_pattern in pending:
        new, stale_folders = change / "new", []
        if change.name.startswith(_REPLACE_PARTITIONS):
            stale_folders = [table / partition.name for partition in new.children()]
            if table.path in paths:
                paths.remove(table.path)
                paths += [partition.path for partition in table.children()]
        elif change.name.startswith(_REPLACE) and new.exists():
            stale_folders = [table]
        prefixes = tuple(f"{folder.path}/" for folder in stale_folders)
        paths = [path for path in paths if not f"{path}/".startswith(prefixes)]
        paths += [match.path for match in (new / relative_pattern).matches()]
    return paths


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if rows.dtypes == expected:
        return rows
    return rows.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in expected)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    empty_df = (
        spark.range(1)
        .selectExpr(*(f"NULL AS `{name}`" for name in schema.names))
        .limit(0)
    )
    return conform_to_schema(empty_df, schema)


def _changes_folder(table: Folder) -> Folder:
    # Readers of the parent directory skip names that start with "_", unless they contain "=".
    return table.sibling(f"_{table.name.replace('=', '-')}.changes")


def _swap_folders(staged: Folder, live: Folder, backup: Folder) -> None:
    if not staged.exists():
        return
    if live.exists():
        live.move_to(backup)
    staged.move_to(live)


def _merge_folders(staged: Folder, live: Folder) -> None:
    """Move staged files concurrently, one rename call each. New directories are moved whole."""
    if not live.exists():
        staged.move_to(live)
        return
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        futures = [
            pool.submit(entry.rename, target)
            for entry, target in _plan_moves(staged, live)
        ]
    for future in futures:
        future.result()


def _plan_moves(staged: Folder, live: Folder) -> Iterator[tuple[Folder, Folder]]:
    for entry in staged.children():
        target = live / entry.name
        if "=" in entry.name and target.exists():
            yield from _plan_moves(entry, target)
        else:
            yield entry, target
