"""Load jobs for a snapshot directory. Each writes to scratch storage and returns the result."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starload.audits.loads import audit_load
from starload.dimensions import LOCATION, LOCATION_DTL, REQUEST_DTL, SOURCE, Dimension
from starload.plans import cleaning, layout, staging
from starload.plans.calendar import load_calendar
from starload.plans.facts import load_facts
from starload.plans.keys import with_partial_match_key
from starload.plans.warehouse import build, refresh
from starload.schemas import CASE_ID, SILVER, STAGED_AT
from starload.sources.scratch import scratch_path
from starload.sources.snapshot import (
    CITY,
    LOAD_TIME,
    STAR_TABLES,
    Snapshot,
    create_scratch_warehouse,
    output_path,
)
from starload.sources.tables import Table, overwrite_table
from starload.sources.warehouse import GOLD_TABLES
from starload.star import FACT_TABLE

CATALOG_NAMES = {
    name: f"fact.{name}" if name == FACT_TABLE else f"dimensions.{name}"
    for name in GOLD_TABLES
}


def stage_requests(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stage the CSV extracts and return the silver table."""
    extracts_path = Snapshot(spark, snapshot_dir).extract_folder()
    out_dir = scratch_path(spark, "staging")
    staging.stage_extracts(
        spark, extracts_path, f"{out_dir}/silver", f"{out_dir}/quarantine", LOAD_TIME
    )
    return Table(spark, f"{out_dir}/silver", SILVER).read()


def stage_from_parquet(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stage the Parquet extract and return the silver table."""
    bronze_path = Snapshot(spark, snapshot_dir).path("bronze_requests")
    out_dir = scratch_path(spark, "staging")
    staging.stage_bronze(
        spark, bronze_path, f"{out_dir}/silver", f"{out_dir}/quarantine", LOAD_TIME
    )
    return Table(spark, f"{out_dir}/silver", SILVER).read()


def stage_rejects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine malformed lines and return them with file name, line number and reject reason."""
    validated_df = staging.validate_archive(Snapshot(spark, snapshot_dir).lines())
    return overwrite_table(
        cleaning.select_rejects(validated_df), output_path(spark, "quarantine")
    )


def stage_strict_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stage only fully valid extract files and return the validation result for each file."""
    out_dir = scratch_path(spark, "staging")
    archive_df = Snapshot(spark, snapshot_dir).lines()
    return staging.stage_sound_files(
        archive_df, f"{out_dir}/silver", f"{out_dir}/verdicts", LOAD_TIME
    )


def load_fact_request(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append and return facts for new silver cases, looking up keys in the existing dimensions."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.working_copy(FACT_TABLE)
    load_calendar(warehouse)
    return load_facts(snapshot.silver(), warehouse)


def build_warehouse(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build a new warehouse from the CSV extracts and return all facts, denormalized."""
    warehouse = create_scratch_warehouse(spark)
    build(Snapshot(spark, snapshot_dir).extract_folder(), warehouse, CITY, LOAD_TIME)
    star = warehouse.star()
    return star.denormalized(star.facts)


def refresh_warehouse(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Refresh the existing star schema from silver and return the appended facts, denormalized."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.working_copy(*STAR_TABLES)
    appended_df = refresh(snapshot.silver(), warehouse, CITY)
    return warehouse.star().denormalized(appended_df)


def load_catalog_tables(
    spark: SparkSession,
    snapshot_dir: str,
    table_names: Mapping[str, str] = CATALOG_NAMES,
) -> DataFrame:
    """Refresh a star schema stored in catalog tables and report what was added to each table."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.catalog_copy(table_names)
    return audit_load(lambda: refresh(snapshot.silver(), warehouse, CITY), warehouse)


def lookup_narrow_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Look up each row's keys and match counts, ignoring the second street and the department."""
    snapshot = Snapshot(spark, snapshot_dir)
    df = snapshot.silver()
    for dimension, ignored_column in (
        (REQUEST_DTL, "department"),
        (LOCATION, "street_name2"),
    ):
        df = with_partial_match_key(
            df, dimension, snapshot.read(dimension.name), ignored_column
        )
    lookup_columns = (
        "location_key",
        "location_matches",
        "request_dtl_key",
        "request_dtl_matches",
    )
    return df.select(CASE_ID, STAGED_AT, *lookup_columns)


def convert_epoch_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rewrite silver with integer-encoded columns converted to dates, timestamps and times."""
    path = output_path(spark, "silver")
    return layout.write_readable_silver(Snapshot(spark, snapshot_dir).silver(), path)


def silver_partitioned_by_year(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rewrite silver partitioned by the year each request was opened."""
    path = output_path(spark, "silver")
    return layout.write_silver_by_year(Snapshot(spark, snapshot_dir).silver(), path)


def fact_partitioned_clustered(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rewrite the fact table partitioned by year and clustered by day and location."""
    path = output_path(spark, FACT_TABLE)
    return layout.write_clustered_facts(Snapshot(spark, snapshot_dir).facts(), path)
