"""Jobs that orchestrate warehouse loads in dependency order.

Each load is idempotent and leaves existing data unchanged, so a job that fails at any point can
simply be rerun.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starload.audits.integrity import audit_foreign_keys, key_usage
from starload.dimensions import DIMENSIONS, City
from starload.plans.calendar import load_calendar
from starload.plans.facts import load_facts
from starload.plans.members import load_dimension
from starload.plans.staging import RowCountMismatchError, stage_extracts
from starload.schemas import SILVER
from starload.session import run_concurrently
from starload.sources.extracts import fingerprint
from starload.sources.scratch import scratch_scope
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse


@scratch_scope()
def load_dimensions(silver: DataFrame, warehouse: Warehouse, city: City) -> None:
    """Add new members to the four attribute dimensions; load the calendar if missing or empty."""
    load_tasks = [
        partial(
            load_dimension, silver, dimension, warehouse.table(dimension.name), city
        )
        for dimension in DIMENSIONS
    ]
    calendar_dfs = (
        warehouse.table(name).read_for_update() for name in ("dim_date", "dim_time")
    )
    if any(df.isEmpty() for df in calendar_dfs):
        load_tasks.append(partial(load_calendar, warehouse))
    run_concurrently(warehouse.spark, load_tasks)


def refresh(silver: DataFrame, warehouse: Warehouse, city: City) -> DataFrame:
    """Load new dimension members before new facts to preserve referential integrity.

    Returns the appended facts.
    """
    load_dimensions(silver, warehouse, city)
    return load_facts(silver, warehouse)


@scratch_scope()
def build(
    extracts_path: str,
    warehouse: Warehouse,
    city: City,
    load_time: datetime | None = None,
) -> None:
    """Build a new warehouse from CSV extracts and verify that the load is complete.

    The silver and quarantine tables are also written to the warehouse directory.
    """
    spark = warehouse.spark
    silver_table = Table(spark, warehouse.path("silver_requests"), SILVER)
    quarantine_path = warehouse.path("quarantine")
    input_fingerprint = fingerprint(spark, extracts_path)
    stage_extracts(
        spark,
        extracts_path,
        silver_table.path,
        quarantine_path,
        load_time,
        change_id=input_fingerprint,
    )
    silver = silver_table.read()
    refresh(silver, warehouse, city)
    verify_load(silver, warehouse)


def verify_load(silver: DataFrame, warehouse: Warehouse) -> None:
    """Check that fact and silver counts match and each foreign key resolves or is the unknown key."""
    star = warehouse.star()
    calendar_dfs = [warehouse.table(name).read() for name in ("dim_date", "dim_time")]
    violations_df = audit_foreign_keys(key_usage(star, *calendar_dfs)).where(
        "dangling_facts > 0"
    )
    silver_count, fact_count, violation = run_concurrently(
        warehouse.spark, [silver.count, star.facts.count, violations_df.first]
    )
    if silver_count != fact_count:
        raise RowCountMismatchError(
            f"silver has {silver_count} rows, but there are {fact_count} facts"
        )
    if violation:
        raise RowCountMismatchError(
            f"{violation.dangling_facts} facts have a stray {violation.foreign_key}"
        )
