"""Run the maintenance jobs on a snapshot directory. Each job writes its tables to scratch space."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.maintenance import facts, repairs, silver
from starload.maintenance.archive import archive_cases
from starload.maintenance.summary import refresh_summary
from starload.plans.calendar import load_calendar
from starload.schemas import FACT, STAGED_AT
from starload.sources.snapshot import (
    LOAD_TIME,
    Snapshot,
    create_scratch_warehouse,
    output_path,
)
from starload.sources.tables import overwrite_table
from starload.star import FACT_TABLE

BACKFILL_MONTHS = (date(2023, 11, 1), date(2023, 12, 1))
ARCHIVE_BEFORE = date(2023, 12, 1)
FIRST_SUMMARY_BEFORE = datetime(2025, 12, 1, tzinfo=timezone.utc)


def deduplicate_requests(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate silver and return each row with the number of times it was staged."""
    return silver.write_deduplicated(
        Snapshot(spark, snapshot_dir).silver(), output_path(spark, "silver")
    )


def latest_request_state(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the current state of each case."""
    states = silver.current_states(Snapshot(spark, snapshot_dir).silver())
    return overwrite_table(states, output_path(spark, "current_states"))


def request_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each case's status, department and queue."""
    return overwrite_table(
        silver.history(Snapshot(spark, snapshot_dir).silver()),
        output_path(spark, "history"),
    )


def upsert_silver_requests(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the Parquet extract into the current-state table and return the result."""
    snapshot = Snapshot(spark, snapshot_dir)
    output_paths = output_path(spark, "current_states"), output_path(
        spark, "quarantine"
    )
    return silver.upsert_extract(
        snapshot.bronze(), *output_paths, LOAD_TIME, stored=snapshot.silver()
    )


def upsert_fact_request(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the latest silver versions into the fact table and return the result."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.working_copy()
    load_calendar(warehouse)
    return facts.upsert_facts(
        snapshot.silver(), warehouse, create_scratch_warehouse(spark).facts()
    )


def backfill_fact_months(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Backfill November and December 2023 from silver and return all facts with a ``rebuilt`` flag."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.without_facts()
    facts.partition_by_month(snapshot.facts(), warehouse)
    load_calendar(warehouse)
    facts.backfill_months(snapshot.silver(), warehouse, BACKFILL_MONTHS)
    is_rebuilt = facts.opened_in_months(BACKFILL_MONTHS).eqNullSafe(True)
    return warehouse.facts().read().select(*FACT.names, is_rebuilt.alias("rebuilt"))


def repair_unknown_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Re-resolve unknown or orphaned dimension keys and return the facts that changed."""
    snapshot = Snapshot(spark, snapshot_dir)
    target = create_scratch_warehouse(spark).facts()
    return repairs.repair_keys(snapshot.silver(), snapshot.working_copy(), target)


def repair_fact_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the fact table with duplicate rows removed and request IDs made unique."""
    return repairs.repair_ids(
        Snapshot(spark, snapshot_dir).working_copy(),
        create_scratch_warehouse(spark).facts(),
    )


def compact_dim_location(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the location dimension deduplicated to one row and one key per member."""
    return repairs.compact_locations(
        Snapshot(spark, snapshot_dir).working_copy(), create_scratch_warehouse(spark)
    )


def archive_closed_cases(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Archive cases closed before December 2023 and return all facts with an ``archived`` flag."""
    snapshot = Snapshot(spark, snapshot_dir)
    fact_table = snapshot.working_copy(FACT_TABLE).facts()
    archive = archive_cases(
        fact_table, snapshot.silver(), output_path(spark, "archive"), ARCHIVE_BEFORE
    )
    retained = fact_table.read().withColumn("archived", F.lit(False))
    return retained.union(archive.read().withColumn("archived", F.lit(True)))


def refresh_daily_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the daily summary from rows staged before December 2025, then refresh it."""
    versions = Snapshot(spark, snapshot_dir).silver()
    path = output_path(spark, "daily_summary")
    initial_cutoff_ms = F.unix_millis(F.lit(FIRST_SUMMARY_BEFORE))
    refresh_summary(versions.where(F.col(STAGED_AT) < initial_cutoff_ms), path)
    return refresh_summary(versions, path)
