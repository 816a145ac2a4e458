"""Table partitioning and clustering for partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.temporal import clock_text
from starload.schemas import FACT, SILVER, SILVER_DATETIME_PREFIXES
from starload.sources.silver import as_typed, detect_silver_schema
from starload.sources.tables import Table, overwrite_table
from starload.sources.warehouse import BY_YEAR

CLUSTER_COLUMNS = ("open_date", "location_key")

_BY_YEAR_OF_EPOCH_DAY = replace(
    BY_YEAR, expression="year(date_from_unix_date(open_date))"
)


def write_readable_silver(silver: DataFrame, path: str) -> DataFrame:
    """Write silver with native date and timestamp types, plus each time as ``HH:mm:ss``."""
    formatted_times = {
        f"{name}_clock": clock_text(F.col(f"{name}_time"))
        for name in SILVER_DATETIME_PREFIXES
    }
    return overwrite_table(as_typed(silver).withColumns(formatted_times), path)


def write_silver_by_year(silver: DataFrame, path: str) -> DataFrame:
    """Write silver partitioned by year opened, with a separate partition for null dates.

    Only partitions present in the input are overwritten, so a table can be rewritten year by year.
    Year has low cardinality, so each task writes its own files without a shuffle.
    """
    schema = detect_silver_schema(silver)
    partitioning = BY_YEAR if schema is SILVER else _BY_YEAR_OF_EPOCH_DAY
    table = Table(
        silver.sparkSession, path, schema, replace(partitioning, few_values=True)
    )
    table.replace_partitions(silver)
    return table.read()


def write_clustered_facts(
    facts: DataFrame, path: str, cluster_by: Sequence[str] = CLUSTER_COLUMNS
) -> DataFrame:
    """Write facts partitioned by year opened, with one sorted range of ``cluster_by`` per file.

    Filters on those columns can then skip most files using Parquet statistics. Ranges are balanced
    by row count, and salting with the source partition id lets even one hot key span several files.
    """
    sort_columns = [BY_YEAR.column, *cluster_by]
    clustered_df = (
        BY_YEAR.add_to(facts)
        .withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_columns, "_origin")
        .sortWithinPartitions(*sort_columns)
    )
    table = Table(facts.sparkSession, path, FACT, BY_YEAR)
    table.replace(clustered_df)
    return table.read()
