"""Report queries for a snapshot directory. Persisted reports are written to scratch storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starload.plans import cleaning
from starload.plans.calendar import load_calendar
from starload.reports import (
    mart,
    rankings,
    repeats,
    service_levels,
    sketches,
    trends,
    volumes,
)
from starload.sources.snapshot import Snapshot, output_path
from starload.sources.tables import overwrite_table

# Load cutoff for the star schema in the sample snapshots.
AS_OF = datetime(2024, 1, 1)


def star_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count total, open and overdue requests by intake channel and neighborhood."""
    return volumes.count_by_channel_and_neighborhood(
        Snapshot(spark, snapshot_dir).star()
    )


def channel_overdue_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count total and overdue requests by channel, directly from the Parquet extract."""
    validated_df = cleaning.validate_bronze(Snapshot(spark, snapshot_dir).bronze())
    return volumes.count_by_channel(cleaning.build_silver_rows(validated_df))


def district_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count requests by council district, ward and precinct, with subtotals."""
    return volumes.count_by_district(Snapshot(spark, snapshot_dir).star())


def service_cube(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write and return a cube of summary metrics by year, channel and department."""
    cube_df = volumes.build_summary_cube(Snapshot(spark, snapshot_dir).star())
    return overwrite_table(cube_df, output_path(spark, "service_cube"))


def weekday_hour_heatmap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count requests by channel and hour of the week."""
    return volumes.count_by_hour_of_week(Snapshot(spark, snapshot_dir).star())


def closure_outcomes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count closed requests by department and outcome."""
    return volumes.count_by_outcome(Snapshot(spark, snapshot_dir).star())


def top_types_by_neighborhood(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the five most frequent request types in each neighborhood."""
    return rankings.rank_top_types(Snapshot(spark, snapshot_dir).star())


def top_addresses_by_neighborhood(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ten addresses with the most cases in each neighborhood."""
    return rankings.rank_top_addresses(Snapshot(spark, snapshot_dir).star())


def type_cooccurrence(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find request types that co-occur at the same location in the same month."""
    return rankings.mine_type_associations(Snapshot(spark, snapshot_dir).star())


def monthly_request_trend(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count monthly requests per department, with a year-over-year comparison."""
    return trends.compute_monthly_trend(Snapshot(spark, snapshot_dir).star())


def daily_backlog(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count each department's open requests at the end of each day."""
    return trends.compute_daily_backlog(Snapshot(spark, snapshot_dir).star())


def volume_spikes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count daily requests per type and flag spikes relative to the previous four weeks."""
    return trends.detect_spikes(Snapshot(spark, snapshot_dir).star())


def calendar_activity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the calendar and count the requests opened, due and closed on each date."""
    warehouse = Snapshot(spark, snapshot_dir).working_copy()
    load_calendar(warehouse)
    return trends.calendar_activity(
        warehouse.facts().read(), warehouse.table("dim_date").read()
    )


def sla_compliance_by_department(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute SLA compliance by department and year."""
    return service_levels.compute_sla_compliance(
        Snapshot(spark, snapshot_dir).star(), AS_OF
    )


def neighborhood_service_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare each neighborhood's late closures with the number expected from its request mix."""
    return service_levels.compute_neighborhood_gaps(
        Snapshot(spark, snapshot_dir).star()
    )


def resolution_time_by_type(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute exact resolution time statistics for each request type."""
    return service_levels.summarize_resolution_times(
        Snapshot(spark, snapshot_dir).star()
    )


def working_time_to_close(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each request's resolution time within office hours (Mon-Fri, 08:00-17:00)."""
    return service_levels.compute_working_times(Snapshot(spark, snapshot_dir).facts())


def backlog_aging(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Bucket each queue's open requests by age as of the load cutoff."""
    return service_levels.compute_backlog_ages(
        Snapshot(spark, snapshot_dir).star(), AS_OF.date()
    )


def closure_survival_curve(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the share of each department's requests still open after n days."""
    return service_levels.estimate_survival_curves(
        Snapshot(spark, snapshot_dir).star(), AS_OF.date()
    )


def queue_transfers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count case transfers between work queues, with the mean wait before transfer."""
    return service_levels.transfers(Snapshot(spark, snapshot_dir).silver())


def recurring_requests(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """For each closure, find the next request of the same type at the same location."""
    return repeats.find_recurrences(Snapshot(spark, snapshot_dir).star())


def reopened_requests(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the rate at which each department's closed cases are staged as open again."""
    return repeats.summarize_reopenings(Snapshot(spark, snapshot_dir).silver())


def duplicate_chain_roots(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Resolve each case marked as a duplicate to its root case."""
    return repeats.resolve_duplicate_roots(Snapshot(spark, snapshot_dir).facts())


def approx_distinct_locations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the distinct locations each department served from persisted monthly sketches."""
    sketches_df = sketches.build_monthly_location_sketches(
        Snapshot(spark, snapshot_dir).star()
    )
    return sketches.estimate_distinct_locations(
        overwrite_table(sketches_df, output_path(spark, "location_sketches"))
    )


def approx_resolution_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate resolution time quantiles by neighborhood and year."""
    return sketches.estimate_resolution_quantiles(Snapshot(spark, snapshot_dir).star())


def approx_frequent_problems(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate which (address, type) pairs account for at least 0.1% of silver rows."""
    return sketches.estimate_frequent_problems(Snapshot(spark, snapshot_dir).silver())


def export_request_mart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Export the star schema as a single denormalized table and return it."""
    return mart.export_mart(
        Snapshot(spark, snapshot_dir).star(), output_path(spark, "request_mart")
    )
