"""Stage service requests, load them into a star schema, and run maintenance jobs and reports."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from starload.audits.loads import audit_load
from starload.catalog import snapshot_queries
from starload.cli.analyses import ANALYSES, Inputs
from starload.dimensions import DIMENSIONS, City
from starload.maintenance import facts as fact_upkeep
from starload.maintenance import repairs, summary
from starload.maintenance import silver as silver_upkeep
from starload.maintenance.archive import archive_cases
from starload.plans import calendar, cleaning, facts, layout, members, staging
from starload.plans import warehouse as whole
from starload.reports import mart
from starload.schemas import EPOCH_SILVER, SILVER
from starload.sources.catalog_tables import CatalogTable
from starload.sources.extracts import archive_extracts, read_bronze
from starload.sources.silver import read_silver
from starload.sources.tables import Table, overwrite_table
from starload.sources.warehouse import GOLD_TABLES, Warehouse
from starload.streaming import loads, monitors
from starload.streaming.feed import Feed

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}
_MONITORS = {
    "backlog": monitors.BacklogMonitor,
    "intake": monitors.IntakeMonitor,
    "breaches": monitors.BreachMonitor,
    "bursts": monitors.BurstMonitor,
}
_QUERIES = snapshot_queries()


def stage(
    spark: SparkSession,
    extracts: str,
    silver: str,
    *,
    quarantine: str,
    load_time: datetime | None = None,
    strict: bool = False,
    parquet: bool = False,
) -> None:
    """Clean raw extracts, cast their columns and load them into silver.

    Reads CSV by default, or Parquet with --parquet. With --strict, any malformed record fails the
    job.
    """
    job = staging.stage_bronze if parquet else staging.stage_extracts
    counts = job(spark, extracts, silver, quarantine, load_time, strict)
    print(f"staged {counts.accepted} rows and quarantined {counts.rejected}")


def stage_sound_files(
    spark: SparkSession, extracts: str, silver: str, *, verdicts: str
) -> None:
    """Append new CSV extracts to silver, skipping files with malformed lines."""
    _write_or_show(
        staging.stage_sound_files(archive_extracts(spark, extracts), silver, verdicts),
        None,
    )


def list_rejects(
    spark: SparkSession, extracts: str, *, output: str | None = None
) -> None:
    """List the malformed lines of CSV extracts by file and line number."""
    validated_df = staging.validate_archive(archive_extracts(spark, extracts))
    _write_or_show(cleaning.select_rejects(validated_df), output)


def load_calendar(
    spark: SparkSession,
    warehouse: str,
    *,
    first: date = calendar.FIRST_DAY,
    last: date = calendar.LAST_DAY,
    tables: list[str] | None = None,
) -> None:
    """Create or extend the date and time dimensions. For --tables, see the refresh command."""
    calendar.load_calendar(_warehouse(spark, warehouse, tables), first, last)


def load_dimension(
    spark: SparkSession,
    name: Annotated[str, _DIMENSIONS],
    silver: str,
    table: str,
    *,
    city: str | None = None,
    state: str | None = None,
    catalog: bool = False,
) -> None:
    """Append new members from silver to a dimension table (a path, or a name with --catalog)."""
    dimension = _DIMENSIONS[name]
    city_info = _city(city, state) if dimension.describe else None
    target = (CatalogTable if catalog else Table)(spark, table, dimension.schema)
    members.load_dimension(read_silver(spark, silver), dimension, target, city_info)


def load_facts(
    spark: SparkSession,
    silver: str,
    warehouse: str,
    *,
    all_rows: bool = False,
    tables: list[str] | None = None,
) -> None:
    """Append facts for new cases in silver, or for every row with --all-rows.

    For --tables, see the refresh command.
    """
    target = _warehouse(spark, warehouse, tables)
    facts.load_facts(read_silver(spark, silver), target, skip_stored_cases=not all_rows)


def build(
    spark: SparkSession, extracts: str, warehouse: str, *, city: str, state: str
) -> None:
    """Build a new warehouse from CSV extracts."""
    whole.build(extracts, Warehouse(spark, warehouse), City(city, state))


def refresh(
    spark: SparkSession,
    silver: str,
    warehouse: str,
    *,
    city: str,
    state: str,
    tables: list[str] | None = None,
    show_gains: bool = False,
) -> None:
    """Load new dimension members and then new facts from silver.

    --tables overrides the target of individual tables, e.g. dim_date=calendar.days or
    fact_request=/data/facts. A target with a slash is a path; otherwise it is a catalog table name.
    """
    target = _warehouse(spark, warehouse, tables)
    load_fn = partial(
        whole.refresh, read_silver(spark, silver), target, City(city, state)
    )
    if show_gains:
        _write_or_show(audit_load(load_fn, target), None)
    else:
        load_fn()


def convert_silver(spark: SparkSession, silver: str, output: str) -> None:
    """Convert integer-encoded silver columns to dates, timestamps and times of day."""
    layout.write_readable_silver(read_silver(spark, silver), output)


def partition_silver(spark: SparkSession, silver: str, output: str) -> None:
    """Write silver partitioned by year opened, overwriting only partitions present in the input."""
    layout.write_silver_by_year(read_silver(spark, silver), output)


def cluster_facts(
    spark: SparkSession, warehouse: str, *, by: list[str] | None = None
) -> None:
    """Rewrite the fact table partitioned by year, clustered on --by (default: day and location)."""
    table = Warehouse(spark, warehouse).facts()
    layout.write_clustered_facts(
        table.read_for_update(), table.path, by or layout.CLUSTER_COLUMNS
    )


def deduplicate(spark: SparkSession, silver: str, output: str) -> None:
    """Write a copy of silver, deduplicating rows that were staged more than once."""
    silver_upkeep.write_deduplicated(read_silver(spark, silver), output)


def upsert_states(
    spark: SparkSession,
    bronze: str,
    states: str,
    *,
    quarantine: str,
    start_from: str | None = None,
) -> None:
    """Upsert a Parquet extract into a current-state table, optionally seeded from silver."""
    seed_df = read_silver(spark, start_from) if start_from else None
    silver_upkeep.upsert_extract(
        read_bronze(spark, bronze), states, quarantine, stored=seed_df
    )


def upsert_facts(spark: SparkSession, silver: str, warehouse: str) -> None:
    """Upsert the latest version of each case into the fact table."""
    fact_upkeep.upsert_facts(read_silver(spark, silver), Warehouse(spark, warehouse))


def backfill(
    spark: SparkSession, silver: str, warehouse: str, months: list[str]
) -> None:
    """Rebuild the given months (yyyy-MM) of the fact table from silver."""
    month_starts = [date.fromisoformat(f"{month}-01") for month in months]
    fact_upkeep.backfill_months(
        read_silver(spark, silver), Warehouse(spark, warehouse), month_starts
    )


def repair_keys(spark: SparkSession, silver: str, warehouse: str) -> None:
    """Rerun dimension lookups for unknown or dangling foreign keys in the fact table."""
    repairs.repair_keys(read_silver(spark, silver), Warehouse(spark, warehouse))


def repair_ids(spark: SparkSession, warehouse: str) -> None:
    """Remove duplicate facts and make request ids unique."""
    repairs.repair_ids(Warehouse(spark, warehouse))


def compact_locations(spark: SparkSession, warehouse: str) -> None:
    """Deduplicate the location dimension to one row and one key per member."""
    repairs.compact_locations(Warehouse(spark, warehouse))


def archive(
    spark: SparkSession,
    silver: str,
    warehouse: str,
    output: str,
    *,
    closed_before: date,
) -> None:
    """Move facts for cases closed before the cutoff and no longer in silver to an archive table."""
    table = Warehouse(spark, warehouse).facts()
    archive_cases(table, read_silver(spark, silver), output, closed_before)


def refresh_summary(spark: SparkSession, silver: str, output: str) -> None:
    """Merge newly staged versions into the summary by day and department."""
    summary.refresh_summary(read_silver(spark, silver), output)


def export_mart(spark: SparkSession, warehouse: str, output: str) -> None:
    """Denormalize the star schema into one wide table for BI tools."""
    mart.export_mart(Warehouse(spark, warehouse).star(), output)


def stream(
    spark: SparkSession,
    job: Annotated[str, ("stage", "deduplicate", "warehouse", *_MONITORS)],
    landing: str,
    output: str,
    *,
    progress: str,
    poll_seconds: int | None = None,
    files_per_batch: int = Feed.files_per_batch,
    epoch_silver: bool = False,
    city: str | None = None,
    state: str | None = None,
) -> None:
    """Run a streaming job over the files in a landing directory.

    Without --poll-seconds, the job stops after processing all available files. The stage job reads
    CSV extracts and writes rejects to OUTPUT_quarantine; the other jobs read silver.
    """
    schema = EPOCH_SILVER if epoch_silver else SILVER
    feed = Feed(spark, landing, progress, files_per_batch, poll_seconds, schema=schema)
    if job == "stage":
        loads.stage(feed, output, f"{output.rstrip('/')}_quarantine")
    elif job == "deduplicate":
        loads.deduplicate(feed, output)
    elif job == "warehouse":
        loads.load_warehouse(feed, Warehouse(spark, output), _city(city, state))
    else:
        _MONITORS[job](spark, output).follow(feed)


def view(
    spark: SparkSession,
    monitor: Annotated[str, _MONITORS],
    folder: str,
    *,
    output: str | None = None,
) -> None:
    """Show the current state of a streaming monitor."""
    _write_or_show(_MONITORS[monitor](spark, folder).current(), output)


def report(
    spark: SparkSession,
    name: Annotated[str, ANALYSES],
    *,
    warehouse: str | None = None,
    silver: str | None = None,
    bronze: str | None = None,
    model: str | None = None,
    day: date | None = None,
    output: str | None = None,
) -> None:
    """Run an audit, a report or a model.

    --day (default: today) is the as-of date for a report, or the exclusive training cutoff for a
    model. --model is a new directory to save the model in.
    """
    paths = {"warehouse": warehouse, "silver": silver, "bronze": bronze, "model": model}
    _write_or_show(ANALYSES[name](Inputs(spark, paths, day or date.today())), output)


def sql(
    spark: SparkSession, warehouse: str, statement: str, *, output: str | None = None
) -> None:
    """Run Spark SQL over the tables of a warehouse."""
    Warehouse(spark, warehouse).register_views()
    _write_or_show(spark.sql(statement), output)


def query(
    spark: SparkSession,
    name: Annotated[str, _QUERIES],
    snapshot: str,
    *,
    output: str | None = None,
) -> None:
    """Run a named query on a snapshot directory without modifying the snapshot."""
    _write_or_show(_QUERIES[name](spark, snapshot), output)


def _warehouse(spark: SparkSession, folder: str, tables: list[str] | None) -> Warehouse:
    paths, catalog_names = {}, {}
    for table, _, target in (override.partition("=") for override in tables or ()):
        if table not in GOLD_TABLES or not target:
            raise SystemExit(
                f"--tables takes TABLE=TARGET, for any of {', '.join(GOLD_TABLES)}"
            )
        (paths if "/" in target else catalog_names)[table] = target
    return Warehouse(spark, folder, paths, catalog_names)


def _city(name: str | None, state: str | None) -> City:
    if not (name and state):
        raise SystemExit("loading locations needs --city and --state")
    return City(name, state)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    """Overwrite the table at ``output`` if given; otherwise print the first 50 rows."""
    if output:
        overwrite_table(rows, output)
    else:
        rows.show(50, truncate=60)
