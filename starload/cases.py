"""Helpers for ordering and selecting case versions.

A case is restaged whenever it changes, so silver contains multiple versions of it. Versions are
ordered by staging time, with the remaining columns as tie-breakers in schema order, so the earliest
and latest versions do not depend on physical row order. Rows with an empty id do not belong to any
case.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.temporal import at_time
from starload.operators.extremes import (
    required_order_columns,
    greatest_rows,
    least_rows,
)
from starload.operators.ordered import OrderedGroups
from starload.operators.ties import nullify_unless_tied
from starload.schemas import CASE_ID, SILVER, STAGED_AT

STATE_COLUMNS = tuple(name for name in SILVER.names if name != CASE_ID)
VERSION_ORDER = (STAGED_AT, *(name for name in STATE_COLUMNS if name != STAGED_AT))


def has_case_id() -> Column:
    return F.col(CASE_ID) != ""


def event_timestamp(prefix: str) -> Column:
    """Return the ``open``, ``sla_target`` or ``closed`` timestamp of a typed silver row."""
    return at_time(F.col(f"{prefix}_date"), F.col(f"{prefix}_time"))


def version_order(columns: Sequence[str]) -> list[str]:
    """Return the sort columns needed to order versions when only ``columns`` are selected."""
    return required_order_columns(VERSION_ORDER, columns)


def project_versions(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select each version's case id, staging time, ``columns`` and required tie-breakers.

    Tie-breakers only matter for versions of a case with the same staging time. They are set to null
    in all other rows to avoid shuffling notes and addresses.
    """
    sort_columns = version_order(columns)
    versions = silver.where(has_case_id()).select(CASE_ID, *sort_columns)
    tie_breakers = [name for name in sort_columns if name not in (STAGED_AT, *columns)]
    return nullify_unless_tied(versions, [CASE_ID, STAGED_AT], tie_breakers)


def last_versions(
    silver: DataFrame, columns: Sequence[str] = STATE_COLUMNS, **measures: Column
) -> DataFrame:
    """Return each case's id, its latest version's ``columns``, and aggregates over all versions."""
    return _select_version(greatest_rows, silver, columns, measures)


def first_versions(
    silver: DataFrame, columns: Sequence[str] = STATE_COLUMNS, **measures: Column
) -> DataFrame:
    """Like :func:`last_versions`, but return the earliest version of each case."""
    return _select_version(least_rows, silver, columns, measures)


def state_changes(
    silver: DataFrame, columns: Sequence[str], carrying: Sequence[str] = ()
) -> OrderedGroups:
    """Return each case's first version and every version that changes any of ``columns``.

    ``state_before`` is a struct of those columns from the previous version, or null for the first.
    Columns in ``carrying`` are passed through but excluded from change detection.
    """
    sort_columns = version_order([*columns, *carrying])
    versions = silver.where(has_case_id()).selectExpr(CASE_ID, *sort_columns)
    state = F.struct(*columns)
    return (
        OrderedGroups.of(versions, [CASE_ID], sort_columns)
        .with_previous("state_before", state)
        .where(~state.eqNullSafe(F.col("state_before")))
    )


def _select_version(
    select_fn: Callable[..., DataFrame],
    silver: DataFrame,
    columns: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    selected_df = select_fn(
        silver.where(has_case_id()), [CASE_ID], version_order(columns), *agg_exprs
    )
    return selected_df.selectExpr(CASE_ID, *columns, *measures)
