"""Queries that run each streaming job over a replayed snapshot and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.sources.snapshot import (
    CITY,
    Snapshot,
    create_scratch_warehouse,
    output_path,
)
from starload.streaming import loads, monitors
from starload.streaming.feed import Feed
from starload.streaming.replay import replay_extracts, replay_silver


def stage_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the CSV extracts in several micro-batches and return the silver rows."""
    feed = replay_extracts(spark, Snapshot(spark, folder).extract_folder())
    silver_table = loads.stage(
        feed, output_path(spark, "silver"), output_path(spark, "quarantine")
    )
    return silver_table.read_or_empty()


def stream_deduplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate requests across micro-batches, however far apart the duplicates arrive."""
    feed = _silver_feed(spark, folder)
    return loads.deduplicate(
        feed, output_path(spark, "distinct_requests")
    ).read_or_empty()


def stream_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse in micro-batches and return its denormalized facts."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_warehouse(_silver_feed(spark, folder), warehouse, CITY)
    star = warehouse.star()
    return star.denormalized(star.facts)


def stream_current_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return open case counts per work queue as of the final batch."""
    return _run_monitor(spark, folder, monitors.BacklogMonitor)


def stream_hourly_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of cases opened per source channel and hour."""
    return _run_monitor(spark, folder, monitors.IntakeMonitor)


def stream_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cases that have breached their SLA as of the final batch."""
    return _run_monitor(spark, folder, monitors.BreachMonitor)


def stream_location_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return bursts of reports with the same request type and address."""
    return _run_monitor(spark, folder, monitors.BurstMonitor)


def _silver_feed(spark: SparkSession, folder: str) -> Feed:
    return replay_silver(spark, Snapshot(spark, folder).path("silver_requests"))


def _run_monitor(spark: SparkSession, folder: str, monitor_cls: type) -> DataFrame:
    monitor = monitor_cls(spark, output_path(spark, "monitor"))
    monitor.follow(_silver_feed(spark, folder))
    return monitor.current()
