"""Archive old closed cases from the fact table."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starload.cases import has_case_id
from starload.functions.temporal import start_of_day
from starload.operators.lookup import lookup
from starload.schemas import CASE_ID, FACT, fields
from starload.sources.tables import Table

_MOVE = StructType(fields(StringType(), f"{CASE_ID} change_id"))


def archive_cases(
    fact_table: Table, silver: DataFrame, archive_path: str, closed_before: date
) -> Table:
    """Move the facts of cases closed before ``closed_before`` to the archive table and return it.

    Cases still in silver are retained, since the next load would append them again. The case with
    the highest request ID is also retained, because new IDs continue from it.

    The cases to move are first written to a manifest at ``<archive_path>_move``, and both tables
    are then updated under its change ID. A rerun completes an interrupted move before starting
    a new one.
    """
    archive = Table(fact_table.spark, archive_path, FACT)
    manifest = Table(fact_table.spark, f"{archive.path}_move", _MOVE)
    _apply_move(manifest.read_for_update(), fact_table, archive)
    cases_to_archive = _archivable_cases(
        fact_table.read_for_update(), silver, closed_before
    )
    manifest.replace(
        cases_to_archive.withColumn("change_id", F.lit(f"archive-{uuid.uuid4().hex}"))
    )
    _apply_move(manifest.read(), fact_table, archive)
    return archive


def _archivable_cases(
    facts: DataFrame, silver: DataFrame, closed_before: date
) -> DataFrame:
    max_id = facts.agg(F.max("request_id")).first()[0]
    is_before_cutoff = F.col("close_date") < start_of_day(F.lit(closed_before))
    is_archivable = (
        is_before_cutoff & (F.col("request_id") != F.lit(max_id))
    ).eqNullSafe(True)
    return (
        facts.select(CASE_ID, is_archivable.alias("may_leave"))
        .union(silver.select(CASE_ID, F.lit(False)))
        .where(has_case_id())
        .groupBy(CASE_ID)
        .agg(F.bool_and("may_leave").alias("leaves"))
        .where("leaves")
    )


def _apply_move(manifest: DataFrame, fact_table: Table, archive: Table) -> None:
    entry = manifest.first()
    if entry is None or fact_table.has_applied(entry.change_id):
        return
    stored = fact_table.read()
    case_ids = manifest.select(CASE_ID)
    partitioning = fact_table.partitioning
    to_archive = lookup(stored, case_ids, [CASE_ID], "left_semi")
    archive.append(to_archive, entry.change_id)
    if partitioning is None:
        fact_table.replace(
            lookup(stored, case_ids, [CASE_ID], "left_anti"), entry.change_id
        )
        return
    partition_values = [
        value
        for (value,) in to_archive.select(partitioning.column).distinct().collect()
    ]
    partition_rows = stored.where(
        partitioning.lies_in(map(partitioning.folder_name, partition_values))
    )
    retained = lookup(partition_rows, case_ids, [CASE_ID], "left_anti")
    fact_table.replace_partitions(retained, partition_values, entry.change_id)
