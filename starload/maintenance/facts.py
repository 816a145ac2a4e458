"""Upsert and backfill the fact table from the latest version of each case."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.cases import last_versions
from starload.operators.lookup import lookup
from starload.operators.numbering import max_key, with_sequence
from starload.plans.facts import resolve_facts
from starload.schemas import CASE_ID, FACT
from starload.sources.scratch import materialize, scratch_scope
from starload.sources.silver import as_typed
from starload.sources.tables import Table
from starload.sources.warehouse import BY_MONTH, Warehouse

# Columns updated over a case's lifecycle. Intake details (location, source) stay as first loaded.
PROGRESS_COLUMNS = (
    "sla_date",
    "close_date",
    "sla_date_key",
    "sla_time_key",
    "close_date_key",
    "close_time_key",
    "closure_reason",
    "status",
    "on_time",
)


def upsert_facts(
    silver: DataFrame, warehouse: Warehouse, target: Table | None = None
) -> DataFrame:
    """Update the progress columns of existing facts and insert facts for new cases.

    The result replaces the fact table, or ``target``, and is returned with the ``action`` taken on
    each row: ``insert``, ``update`` or ``keep``. Unchanged year or month partitions are not
    rewritten.
    """
    table = warehouse.facts()
    stored = table.read_for_update()
    latest = materialize(
        resolve_facts(last_versions(silver), warehouse, drawn_from=silver)
    )
    stored_cases = stored.select(CASE_ID).distinct()
    new_cases = lookup(latest, stored_cases, [CASE_ID], "left_anti")
    inserts = with_sequence(
        new_cases, "request_id", after=max_key(stored, "request_id")
    )

    def merge_facts(facts: DataFrame) -> DataFrame:
        return _update_progress(facts, latest).union(
            inserts.selectExpr(*FACT.names, "'insert'")
        )

    return table.rewrite(merge_facts, changed=F.col("action") != "keep", into=target)


def partition_by_month(facts: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the fact table with ``facts``, partitioned by month as backfills require."""
    by_month = BY_MONTH.add_to(facts).hint("rebalance", BY_MONTH.column)
    warehouse.facts(BY_MONTH).replace(by_month)


def opened_in_months(months: Sequence[date]) -> Column:
    """Return a predicate for ``open_date`` falling in the same month as any of the given dates."""
    month_starts = [F.lit(month.replace(day=1)) for month in months]
    predicates = (
        F.col("open_date").between(start, F.last_day(start)) for start in month_starts
    )
    return reduce(or_, predicates, F.lit(False))


@scratch_scope()
def backfill_months(
    silver: DataFrame, warehouse: Warehouse, months: Sequence[date]
) -> None:
    """Overwrite the given months with one fact per case whose latest version opens in them.

    Other month partitions are left untouched. If the table is not yet partitioned by month, it is
    repartitioned first.
    """
    table = warehouse.facts()
    stored = table.read_for_update()
    max_id = max_key(stored, "request_id")
    if table.exists() and table.partitioning != BY_MONTH:
        partition_by_month(stored, warehouse)

    # A later version may move a case into or out of these months, so consider all its versions.
    silver = as_typed(silver)
    candidates = materialize(
        silver.where(opened_in_months(months)).select(CASE_ID).distinct()
    )
    versions = lookup(silver, candidates, [CASE_ID], "left_semi")
    cases = last_versions(versions).where(opened_in_months(months))
    resolved = resolve_facts(
        cases, warehouse, drawn_from=silver.where(opened_in_months(months))
    )
    facts = with_sequence(resolved, "request_id", after=max_id)
    warehouse.facts(BY_MONTH).replace_partitions(
        facts, [month.isoformat()[:7] for month in months]
    )


def _update_progress(facts: DataFrame, latest: DataFrame) -> DataFrame:
    progress = F.struct(*PROGRESS_COLUMNS)
    return (
        lookup(facts, latest.select(CASE_ID, progress.alias("progress")), [CASE_ID])
        .withColumn("progress", F.coalesce("progress", progress))
        .withColumn(
            "action", F.when(F.col("progress") == progress, "keep").otherwise("update")
        )
        .withColumns({name: F.col(f"progress.{name}") for name in PROGRESS_COLUMNS})
        .selectExpr(*FACT.names, "action")
    )
