"""Deduplicate silver and derive current-state and history tables from its versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starload.cases import (
    STATE_COLUMNS,
    has_case_id,
    last_versions,
    project_versions,
    state_changes,
)
from starload.functions.text import or_default
from starload.operators.extremes import greatest_rows, least_rows
from starload.plans import cleaning
from starload.schemas import AUDIT_COLUMNS, CASE_ID, CONTENT_COLUMNS, SILVER, STAGED_AT
from starload.sources.scratch import materialize
from starload.sources.silver import as_typed, detect_silver_schema
from starload.sources.tables import Partitioning, Table, overwrite_table

NO_CASE_ID = "no_case_id"
HISTORY_COLUMNS = ("case_status", "department", "queue")


def deduplicate(silver: DataFrame) -> DataFrame:
    """Deduplicate on content columns, keeping the earliest staged row and a ``copies`` count.

    Selecting among whole rows takes two sorts. Usually a single process staged all rows, so the
    staging time is the only audit column that varies and a ``min`` aggregate avoids sorting.
    """
    copies = F.count("*").alias("copies")
    other_audit_columns = [name for name in AUDIT_COLUMNS if name != STAGED_AT]
    if len(silver.select(*other_audit_columns).distinct().take(2)) > 1:
        return least_rows(silver, CONTENT_COLUMNS, AUDIT_COLUMNS, copies)
    first_staged_at = F.min(STAGED_AT).alias(STAGED_AT)
    grouped = silver.groupBy(*CONTENT_COLUMNS, *other_audit_columns).agg(
        first_staged_at, copies
    )
    return grouped.selectExpr(*SILVER.names, "copies")


def write_deduplicated(silver: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`deduplicate` once and read it back, including ``copies``.

    ``copies`` is the partition column, so the data files contain only silver's 35 columns.
    """
    by_copies = Partitioning("copies", LongType(), few_values=True)
    table = Table(silver.sparkSession, path, detect_silver_schema(silver), by_copies)
    table.replace(deduplicate(silver))
    return table.read()


def current_states(silver: DataFrame) -> DataFrame:
    """Return the latest version of each case with a ``versions`` count."""
    return last_versions(silver, versions=F.count("*"))


def history(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each case's status, department and queue.

    A period is valid from the staging time of its first version (inclusive) to the start of the
    next period (exclusive).
    """
    periods = (
        state_changes(
            project_versions(as_typed(silver), HISTORY_COLUMNS), HISTORY_COLUMNS
        )
        .with_total_before("earlier_periods", F.lit(1))
        .with_following("valid_to", F.col(STAGED_AT))
    )
    return periods.rows().select(
        CASE_ID,
        (F.col("earlier_periods") + 1).alias("period_no"),
        *HISTORY_COLUMNS,
        F.col(STAGED_AT).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming states into one row per case, with the ``action`` taken.

    ``insert`` uses the incoming row. ``update`` uses the incoming content, preserves the creation
    audit columns and sets the modification ones. ``same`` (unchanged content) and ``keep`` (no
    incoming row) retain the stored row.
    """
    content_columns = [name for name in CONTENT_COLUMNS if name != CASE_ID]

    def pack_structs(states: DataFrame, prefix: str) -> DataFrame:
        return states.selectExpr(
            CASE_ID,
            f"struct({', '.join(content_columns)}) AS {prefix}_content",
            f"struct({', '.join(AUDIT_COLUMNS)}) AS {prefix}_audit",
        )

    old = pack_structs(as_typed(last_versions(stored)), "old")
    new = pack_structs(
        greatest_rows(incoming.where(has_case_id()), [CASE_ID], STATE_COLUMNS), "new"
    )
    action = (
        F.when(F.col("new_content").isNull(), "keep")
        .when(F.col("old_content").isNull(), "insert")
        .when(F.col("old_content") == F.col("new_content"), "same")
        .otherwise("update")
    )
    return (
        old.join(new, CASE_ID, "full")
        .withColumn("action", action)
        .withColumn("content", F.coalesce("new_content", "old_content"))
        .withColumn("audit", _merge_audit_columns())
        .select(CASE_ID, "content.*", "audit.*", "action")
    )


def upsert_extract(
    bronze: DataFrame,
    target_path: str,
    quarantine_path: str,
    load_time: datetime | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Upsert a raw extract into the current-state table and return it with each row's ``action``.

    The extract is merged into the table's existing rows or, on the initial load, into the latest
    versions in ``stored``. Malformed records and records without a case ID are quarantined.
    """
    validated = cleaning.validate_bronze(bronze)
    missing_id_reason = F.when(or_default(F.col(CASE_ID), "") == "", NO_CASE_ID)
    validated = validated.withColumn(
        cleaning.REJECT_REASON, F.coalesce(cleaning.REJECT_REASON, missing_id_reason)
    )
    overwrite_table(cleaning.select_rejects(validated), quarantine_path)

    target = Table(bronze.sparkSession, target_path, SILVER)
    incoming = cleaning.build_silver_rows(validated, load_time)
    if stored is None:
        is_changed = F.col("action").isin("insert", "update")
        return target.rewrite(lambda states: merge_states(states, incoming), is_changed)
    merged = materialize(merge_states(stored, incoming))
    target.replace(merged)
    return merged


def _merge_audit_columns() -> Column:
    updated_audit = (
        F.col("old_audit")
        .withField("db_modified_datetime", F.col(f"new_audit.{STAGED_AT}"))
        .withField("modified_by", F.lit(cleaning.SYSTEM_USER))
    )
    return (
        F.when(F.col("action") == "insert", F.col("new_audit"))
        .when(F.col("action") == "update", updated_audit)
        .otherwise(F.col("old_audit"))
    )
