"""Read and append to tables by name through the session catalog."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.sources.tables import (
    LoadTarget,
    MissingTableError,
    Table,
    conform_to_schema,
    empty_dataframe,
)


class CatalogTable(LoadTarget):
    """A catalog table in any format, possibly created by another application.

    Appends to unpartitioned, unbucketed Parquet go directly to the table's folder, with the same
    crash safety as :class:`Table`. Other tables use an insert and rely on their format's guarantees.
    A missing table is created as Parquet, at ``location`` or the catalog's default location.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        location: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._location = location

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"no table named {self.name}")
        if parquet_table := self._plain_folder():
            return parquet_table.read_or_empty()
        self.spark.catalog.refreshTable(self.name)
        return conform_to_schema(self.spark.table(self.name), self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows, making them visible to catalog queries as soon as this returns."""
        if not self.exists():
            options = {"path": self._location} if self._location else {}
            schema = empty_dataframe(self.spark, self.schema).schema
            self.spark.catalog.createTable(
                self.name, source="parquet", schema=schema, **options
            )
        if parquet_table := self._plain_folder():
            parquet_table.append(df)
        else:
            # Refresh first so that previously read DataFrames do not see the inserted rows.
            self.spark.catalog.refreshTable(self.name)
            columns = self.spark.table(self.name).columns
            conform_to_schema(df, self.schema).select(*columns).write.insertInto(
                self.name
            )
        self.spark.catalog.refreshTable(self.name)

    def recover(self) -> None:
        if self.exists() and (parquet_table := self._plain_folder()):
            parquet_table.recover()
            self.spark.catalog.refreshTable(self.name)

    def _plain_folder(self) -> Table | None:
        """Return a path-based table for unpartitioned, unbucketed Parquet, otherwise ``None``."""
        rows = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [self.name]
        ).collect()
        details = {name: value for name, value, _ in rows}
        partitioned_or_bucketed = (
            "# Partition Information" in details or "Num Buckets" in details
        )
        if partitioned_or_bucketed or details.get("Provider", "").lower() != "parquet":
            return None
        return Table(self.spark, unquote(details["Location"]), self.schema)
