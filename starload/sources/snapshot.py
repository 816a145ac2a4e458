"""A read-only export of all layers that jobs can run against without modifying it."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starload import schemas
from starload.dimensions import DIMENSIONS, City
from starload.session import run_concurrently
from starload.sources.extracts import restore_extracts
from starload.sources.scratch import scratch_path
from starload.sources.warehouse import Warehouse
from starload.star import FACT_TABLE, Star

# The city used in the sample snapshots, and a fixed load time for reproducible runs.
CITY = City("Port Avenmere", "ZZ")
LOAD_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)

_STAR_SCHEMAS = {
    FACT_TABLE: schemas.FACT,
    **{dim.name: dim.schema for dim in DIMENSIONS},
}
_SCHEMAS = {
    "request_lines": schemas.EXTRACT_LINES,
    "bronze_requests": schemas.BRONZE,
    "silver_requests": schemas.EPOCH_SILVER,
    **_STAR_SCHEMAS,
}
STAR_TABLES = tuple(_STAR_SCHEMAS)
TABLES = tuple(_SCHEMAS)

_SANDBOX_COMMENT = "Copies of a snapshot for trying out starload"


class Snapshot:
    """A folder containing ``<name>.parquet`` for each table in ``TABLES``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))

    def lines(self) -> DataFrame:
        return self.read("request_lines")

    def bronze(self) -> DataFrame:
        return self.read("bronze_requests")

    def silver(self) -> DataFrame:
        return self.read("silver_requests")

    def facts(self) -> DataFrame:
        return self.read(FACT_TABLE)

    def star(self) -> Star:
        return Star(self.read)

    def extract_folder(self) -> str:
        """Restore the archived extracts as CSV in a new scratch folder and return its path."""
        folder = scratch_path(self.spark, "extracts")
        restore_extracts(self.lines(), folder)
        return folder

    def working_copy(self, *tables: str) -> Warehouse:
        """Create a warehouse with writable copies of ``tables``; the rest are read in place."""
        snapshot_paths = {
            name: self.path(name) for name in STAR_TABLES if name not in tables
        }
        warehouse = Warehouse(
            self.spark, scratch_path(self.spark, "warehouse"), snapshot_paths
        )
        jobs = [
            partial(self.read(name).write.parquet, warehouse.path(name))
            for name in tables
        ]
        run_concurrently(self.spark, jobs)
        return warehouse

    def catalog_copy(self, catalog_names: Mapping[str, str]) -> Warehouse:
        """Copy the star schema tables to a new warehouse and register them as ``database.table``.

        Each database must be new or belong to a previous copy. A previous copy's tables are
        external, so dropping them to reuse their names does not delete any files.
        """
        spark = self.spark
        warehouse = self.working_copy(*STAR_TABLES)
        for table, name in catalog_names.items():
            database = name.rpartition(".")[0]
            if not spark.catalog.databaseExists(database):
                spark.sql(
                    "CREATE DATABASE IDENTIFIER(?) COMMENT ? LOCATION ?",
                    [database, _SANDBOX_COMMENT, scratch_path(spark, "database")],
                )
            if spark.catalog.getDatabase(database).description != _SANDBOX_COMMENT:
                raise FileExistsError(
                    f"the database {database} is in use; choose other names"
                )
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [name])
            if table in STAR_TABLES:
                spark.catalog.createTable(
                    name, warehouse.path(table), "parquet", _SCHEMAS[table]
                )
        return Warehouse(spark, warehouse.location, names=catalog_names)

    def without_facts(self) -> Warehouse:
        """Create a warehouse that reads the dimensions in place and has no fact table yet."""
        snapshot_paths = {
            dimension.name: self.path(dimension.name) for dimension in DIMENSIONS
        }
        return Warehouse(
            self.spark, scratch_path(self.spark, "warehouse"), snapshot_paths
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared scratch folder for a job's output table."""
    return f"{scratch_path(spark, 'output')}/{name}"
