"""Audit queries over a snapshot directory. Flagged rows are written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.audits import drift, integrity, loads, quality
from starload.plans import calendar
from starload.sources.scratch import materialize
from starload.sources.snapshot import Snapshot, output_path
from starload.sources.tables import overwrite_table


def profile_bronze_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile each column of the Parquet extract."""
    return quality.profile(Snapshot(spark, snapshot_dir).bronze())


def extract_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure drift between the Parquet extract and silver cases for the ten monitored columns."""
    snapshot = Snapshot(spark, snapshot_dir)
    return drift.extract_drift(snapshot.bronze(), snapshot.silver())


def request_quality_rules(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count violations of each quality rule in silver and write out the offending rows."""
    silver = Snapshot(spark, snapshot_dir).silver()
    overwrite_table(
        quality.offending_rows(silver), output_path(spark, "offending_rows")
    )
    return quality.count_rule_violations(silver)


def dimension_key_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count duplicate rows, key collisions and members with multiple keys in each dimension."""
    return integrity.audit_dimensions(Snapshot(spark, snapshot_dir).star())


def fact_integrity_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check each foreign key's referential integrity and write out facts with dangling keys."""
    star = Snapshot(spark, snapshot_dir).star()
    usage_df = materialize(
        integrity.key_usage(star, calendar.dates(spark), calendar.build_dim_time(spark))
    )
    overwrite_table(
        integrity.dangling_facts(star.facts, usage_df),
        output_path(spark, "dangling_facts"),
    )
    return integrity.audit_foreign_keys(usage_df)


def reconcile_silver_fact(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report whether each case is in silver and the fact table, and whether its fact is current."""
    snapshot = Snapshot(spark, snapshot_dir)
    return loads.reconcile(snapshot.silver(), snapshot.facts())


def daily_load_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize staged volume and arrival lag per load date."""
    return loads.summarize_daily_loads(Snapshot(spark, snapshot_dir).silver())
