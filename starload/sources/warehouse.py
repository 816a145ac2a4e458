"""Storage locations and partitioning of the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType

from starload import schemas
from starload.dimensions import DIMENSIONS, Dimension
from starload.sources.catalog_tables import CatalogTable
from starload.sources.tables import LoadTarget, Partitioning, Table
from starload.star import FACT_TABLE, Star

BY_YEAR = Partitioning("open_year", LongType(), "year(open_date)")
BY_MONTH = Partitioning(
    "open_month", StringType(), "left(CAST(open_date AS STRING), 7)"
)

_FACT_LAYOUTS = {spec.column: spec for spec in (BY_YEAR, BY_MONTH)}
_DIMENSION_SCHEMAS = {
    "dim_date": schemas.DIM_DATE,
    "dim_time": schemas.DIM_TIME,
    **{dimension.name: dimension.schema for dimension in DIMENSIONS},
}
GOLD_TABLES = (*_DIMENSION_SCHEMAS, FACT_TABLE)


class Warehouse:
    """A root directory with one subdirectory per table.

    ``paths`` overrides the location of individual tables, and ``names`` maps them to tables in the
    session catalog. Batch loads and all readers support both kinds. Jobs that rewrite a table and
    the streaming fact load require a path-based table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        paths: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._paths = dict(paths or {})
        self._names = dict(names or {})

    def path(self, name: str) -> str:
        """Return a table's path, or the location at which a missing catalog table is created."""
        return self._paths.get(name, f"{self.location}/{name}")

    def target(self, name: str) -> str:
        """Return a table's catalog name, falling back to its path."""
        return self._names.get(name, self.path(name))

    def table(self, name: str) -> LoadTarget:
        """Return one of the six dimension tables or the fact table by name."""
        if name in self._names:
            schema = _DIMENSION_SCHEMAS.get(name, schemas.FACT)
            return CatalogTable(self.spark, self._names[name], schema, self.path(name))
        if name == FACT_TABLE:
            return self.facts()
        return Table(self.spark, self.path(name), _DIMENSION_SCHEMAS[name])

    def dimension(self, dimension: Dimension) -> Table:
        return Table(self.spark, self._folder(dimension.name), dimension.schema)

    def facts(self, partitioning: Partitioning | None = None) -> Table:
        """Return the fact table, defaulting to its stored partitioning: none, year or month."""
        path = self._folder(FACT_TABLE)
        if partitioning is None:
            partition_column = Table(
                self.spark, path, schemas.FACT
            ).stored_partition_column()
            partitioning = _FACT_LAYOUTS.get(partition_column)
        return Table(self.spark, path, schemas.FACT, partitioning)

    def star(self) -> Star:
        """Return the star schema for reading. Each table is snapshotted on first access."""
        return Star(lambda name: self.table(name).read())

    def register_views(self) -> None:
        """Register each loaded table as a temporary view of the same name for ``spark.sql``."""
        for name in GOLD_TABLES:
            table = self.table(name)
            if table.exists():
                table.read().createOrReplaceTempView(name)

    def _folder(self, name: str) -> str:
        if name in self._names:
            raise ValueError(
                f"this job needs {self._names[name]} by its path, not by its name"
            )
        return self.path(name)
