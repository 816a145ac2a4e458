"""Transform silver rows into facts and append them to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.cases import event_timestamp
from starload.dimensions import DIMENSIONS
from starload.operators.lookup import lookup, prefilter_by_keys
from starload.operators.metrics import observe_metrics
from starload.operators.numbering import max_key, is_stored, with_sequence
from starload.operators.sizes import estimate_size_bytes, can_broadcast
from starload.plans import keys
from starload.schemas import CASE_ID, FACT, UNKNOWN_KEY
from starload.sources.scratch import materialize, scratch_scope
from starload.sources.silver import as_typed
from starload.sources.warehouse import Warehouse
from starload.star import FACT_TABLE


def with_fact_attributes(silver: DataFrame) -> DataFrame:
    """Return typed silver plus the columns whose name or type differs in the fact table."""
    return as_typed(silver).withColumns(
        {
            "sla_date": event_timestamp("sla_target"),
            "close_date": event_timestamp("closed"),
            "status": F.col("case_status"),
        }
    )


def resolve_facts(
    silver: DataFrame, warehouse: Warehouse, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Build one fact per silver row, including ``request_id`` only if the input has it.

    Fails if any of the six dimensions is missing. ``drawn_from`` is the unfiltered source of
    ``silver``, which is cheaper to inspect than the filtered rows.
    """
    df = keys.with_member_keys(silver, warehouse.star(), drawn_from)
    unknown_key_counts = {
        dim.key: F.count_if(F.col(dim.key) == UNKNOWN_KEY) for dim in DIMENSIONS
    }
    df = with_fact_attributes(observe_metrics(df, "unknown-keys", **unknown_key_counts))
    df = keys.with_date_keys(df, warehouse.table("dim_date").read())
    df = keys.with_time_keys(df, warehouse.table("dim_time").read())
    return df.selectExpr(
        *(FACT.names if "request_id" in silver.columns else FACT.names[1:])
    )


def resolve_facts_with_ids(
    silver: DataFrame, warehouse: Warehouse, after: int
) -> DataFrame:
    """Build facts with :func:`resolve_facts` and assign request ids starting at ``after + 1``.

    An unfiltered silver scan is numbered from its file row indexes, so its facts are written only
    once. Filtered input must be materialized first, which is done on the narrower fact rows.
    """
    if is_stored(silver):
        return resolve_facts(
            with_sequence(silver, "request_id", after), warehouse, silver
        )
    return with_sequence(resolve_facts(silver, warehouse), "request_id", after)


def load_facts(
    silver: DataFrame, warehouse: Warehouse, skip_stored_cases: bool = True
) -> DataFrame:
    """Append a fact for each silver row, and return the appended facts.

    Rows whose case id is already loaded are skipped, which makes the load idempotent. If
    ``skip_stored_cases`` is false, every row is appended. Request ids continue from the current
    maximum without gaps.
    """
    table = warehouse.table(FACT_TABLE)
    existing_df = table.read_for_update()
    last_id = max_key(existing_df, "request_id")
    with scratch_scope():
        if skip_stored_cases and (last_id or not existing_df.isEmpty()):
            new_facts = _resolve_new_case_facts(silver, existing_df, warehouse)
            table.append_if_any(with_sequence(new_facts, "request_id", last_id))
        else:
            facts = resolve_facts_with_ids(silver, warehouse, last_id)
            table.append_if_any(
                facts, as_many_as=silver if is_stored(silver) else facts
            )
    return table.read().where(F.col("request_id") > last_id).selectExpr(*FACT.names)


def _resolve_new_case_facts(
    silver: DataFrame, existing_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Build facts for the silver rows whose case id is not in ``existing_df``.

    Silver rows are several times wider than facts, so this filter never shuffles them. It is
    applied during the scan or, if there are too many ids to broadcast, after conversion to facts.
    """
    case_ids, join_type = _plan_new_case_join(
        silver.select(CASE_ID), existing_df.select(CASE_ID).distinct()
    )
    # A null id never matches an existing case, so it counts as new and needs a null-safe semi join.
    nullable = [CASE_ID] if join_type == "left_semi" else []

    def filter_new_cases(df: DataFrame) -> DataFrame:
        return lookup(
            df, case_ids, [CASE_ID], join_type, nullable=nullable, drawn_from=silver
        )

    if can_broadcast(case_ids):
        return resolve_facts(filter_new_cases(silver), warehouse, drawn_from=silver)
    return filter_new_cases(resolve_facts(silver, warehouse))


def _plan_new_case_join(
    incoming_ids: DataFrame, existing_ids: DataFrame
) -> tuple[DataFrame, str]:
    """Return the case ids to join against and the join type that keeps only new rows.

    Uses the existing ids if they can be broadcast. Otherwise uses either the matched or the new
    subset of the incoming ids, so the result does not grow with the fact table.
    """
    if can_broadcast(existing_ids):
        return existing_ids, "left_anti"
    distinct_ids = incoming_ids.distinct()
    matched_ids = materialize(
        distinct_ids.join(
            prefilter_by_keys(existing_ids, incoming_ids), CASE_ID, "left_semi"
        )
    )
    if not can_broadcast(matched_ids):
        new_ids = materialize(distinct_ids.join(matched_ids, CASE_ID, "left_anti"))
        if estimate_size_bytes(new_ids) < estimate_size_bytes(matched_ids):
            return new_ids, "left_semi"
    return matched_ids, "left_anti"
