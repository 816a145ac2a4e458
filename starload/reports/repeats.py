"""Reports on recurring, reopened and duplicate requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import measures
from starload.cases import has_case_id, state_changes
from starload.functions.temporal import SECONDS_PER_DAY, from_epoch_seconds
from starload.operators.chains import resolve_chains
from starload.operators.lookup import lookup
from starload.operators.ordered import OrderedGroups
from starload.schemas import CASE_ID, NOT_AVAILABLE, STAGED_AT
from starload.sources.scratch import materialize
from starload.sources.silver import as_typed
from starload.star import Star

# Text that precedes the referenced case ID in a duplicate's closure reason.
DUPLICATE_NOTE_PREFIX = "Duplicate: see case "


def find_recurrences(star: Star, within_days: int = 30) -> DataFrame:
    """For each closed request, find when the same type was next reported at the same location.

    This is an as-of join. Open and close events are ordered by time within each location and type,
    and each close event is matched to the next open event, which avoids a self-join of requests.
    """
    facts_df = star.facts_with("type").where(measures.is_located_problem())
    closed_at = measures.closed_epoch_seconds()
    opened_at = measures.opened_epoch_seconds()
    event_times = F.array(opened_at, F.when(closed_at >= opened_at, closed_at))
    closure = F.when(
        F.col("closes") == 1, F.struct("request_id", CASE_ID, "close_date")
    )
    events_df = (
        facts_df.select("*", F.posexplode(event_times).alias("closes", "second"))
        .where("second IS NOT NULL")
        .select("location_key", "type", "second", "closes", closure.alias("closure"))
    )
    # Open events sort first within the same second, so a closure only matches strictly later ones.
    closures_df = (
        OrderedGroups.of(events_df, ["location_key", "type"], ["second", "closes"])
        .with_following("next_second", F.when(F.col("closes") == 0, F.col("second")))
        .rows()
        .where("closes = 1")
    )
    is_within_window = (
        F.col("next_second") - F.col("second") <= within_days * SECONDS_PER_DAY
    )
    return closures_df.select(
        "closure.request_id",
        f"closure.{CASE_ID}",
        "location_key",
        "type",
        "closure.close_date",
        from_epoch_seconds(F.col("next_second")).alias("next_opened"),
        is_within_window.eqNullSafe(True).alias("recurred"),
    )


def summarize_reopenings(silver_df: DataFrame) -> DataFrame:
    """Compute each department's reopen rate and mean days from closure to reopening.

    A closed case is staged as open again when its resolution is rejected or an old extract arrives
    late. Either way, a case previously counted as closed shows as open in the current state.
    """
    status = F.col("case_status")
    staged_seconds = F.unix_seconds(STAGED_AT)
    known_status_df = as_typed(silver_df).where(status.isin("OPEN", "CLOSED"))
    status_changes = state_changes(
        known_status_df, ["case_status"], carrying=["department"]
    )
    closures_df = (
        status_changes.with_following("reopened_at", staged_seconds)
        .rows()
        .where(status == "CLOSED")
    )
    return (
        closures_df.fillna({"department": NOT_AVAILABLE})
        .groupBy("department")
        .agg(
            F.count("*").alias("closures"),
            F.count("reopened_at").alias("reopened"),
            (F.count("reopened_at") / F.count("*")).alias("reopened_share"),
            (F.avg(F.col("reopened_at") - staged_seconds) / SECONDS_PER_DAY).alias(
                "mean_days_closed"
            ),
        )
    )


def resolve_duplicate_roots(facts_df: DataFrame) -> DataFrame:
    """Resolve each duplicate case to its root case by following closure reason references.

    ``state`` is ``found``, ``missing`` if no fact has the root case ID, or ``circular``.
    """
    closure_reason = F.col("closure_reason")
    referenced_id = F.nullif(
        F.regexp_extract(closure_reason, rf"\A{DUPLICATE_NOTE_PREFIX}([0-9]+)", 1),
        F.lit(""),
    )
    edges_df = materialize(
        facts_df.where(has_case_id() & closure_reason.startswith(DUPLICATE_NOTE_PREFIX))
        .groupBy(F.col(CASE_ID).alias("node"))
        .agg(F.min(referenced_id).alias("next"))
        .where("next IS NOT NULL")
    )
    existing_cases_df = (
        facts_df.select(F.col(CASE_ID).alias("end"))
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    state = (
        F.when(F.col("end").isNull(), "circular")
        .when(F.col("stored"), "found")
        .otherwise("missing")
    )
    return lookup(resolve_chains(edges_df), existing_cases_df, ["end"]).select(
        F.col("node").alias(CASE_ID),
        F.col("next").alias("duplicate_of"),
        F.col("end").alias("root_case"),
        "hops",
        state.alias("state"),
    )
