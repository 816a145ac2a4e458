"""Repair a star schema populated by append-only loads that reset their key sequences.

Each job rewrites the warehouse tables in place, or writes to a ``target`` so the result can be
inspected first. All jobs are idempotent.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starload.cases import last_versions
from starload.dimensions import DIMENSIONS, LOCATION
from starload.functions.text import or_default
from starload.operators.extremes import least_rows
from starload.operators.lookup import lookup
from starload.operators.numbering import max_key, with_sequence
from starload.operators.ordered import OrderedGroups
from starload.plans.keys import with_member_keys
from starload.schemas import CASE_ID, FACT, UNKNOWN_KEY, fields
from starload.sources.scratch import materialize
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse
from starload.star import Star

MEMBER_KEYS = tuple(
    name for name in FACT.names if name in {dim.key for dim in DIMENSIONS}
)
KEY_MAP = StructType(fields(LongType(), "location_key surviving_key"))
KEY_MAP_TABLE = "location_key_map"


def repair_keys(
    silver: DataFrame, warehouse: Warehouse, target: Table | None = None
) -> DataFrame:
    """Re-resolve foreign keys that are unknown or missing from their dimension.

    The lookup uses the latest version of the fact's case. Returns the changed facts with their
    repaired keys and a ``keys_changed`` count.
    """
    table, star = warehouse.facts(), warehouse.star()
    join_keys = [CASE_ID, *MEMBER_KEYS]
    broken = materialize(
        _find_facts_with_broken_keys(
            table.read_for_update().select(*join_keys), star
        ).distinct()
    )

    versions = lookup(silver, broken.select(CASE_ID).distinct(), [CASE_ID], "left_semi")
    resolved = with_member_keys(materialize(last_versions(versions)), star)
    resolved_keys = resolved.select(CASE_ID, F.struct(*MEMBER_KEYS).alias("fresh"))
    new_keys = F.struct(
        *(F.coalesce(f"sound_{key}", f"fresh.{key}").alias(key) for key in MEMBER_KEYS)
    )
    corrections = materialize(
        lookup(broken, resolved_keys, [CASE_ID], "inner")
        .select(*join_keys, new_keys.alias("new"))
        .where(F.col("new") != F.struct(*MEMBER_KEYS))
    )

    def apply_corrections(facts: DataFrame) -> DataFrame:
        keys = {key: F.coalesce(f"new.{key}", key) for key in MEMBER_KEYS}
        n_changed = reduce(
            add, ((value != F.col(key)).cast("long") for key, value in keys.items())
        )
        return lookup(facts, corrections, join_keys).withColumns(
            {**keys, "keys_changed": n_changed}
        )

    is_changed = F.col("keys_changed") > 0
    repaired = table.rewrite(apply_corrections, is_changed, into=target).where(
        is_changed
    )
    return repaired.select("request_id", CASE_ID, *MEMBER_KEYS, "keys_changed")


def repair_ids(warehouse: Warehouse, target: Table | None = None) -> DataFrame:
    """Deduplicate identical facts and make ``request_id`` unique.

    When distinct facts share an ID, the first in sort order keeps it and the rest get new IDs.
    Returns the repaired table with each row's ``old_request_id``, ``copies`` count and
    ``renumbered`` flag.
    """
    table = warehouse.facts()
    stored = table.read_for_update()
    # Shuffle full rows only for the few duplicate IDs; all other rows pass through unchanged.
    duplicate_ids = materialize(
        stored.groupBy("request_id").count().where("count > 1").drop("count")
    )
    colliding_rows = lookup(stored, duplicate_ids, ["request_id"], "left_semi")
    distinct_rows = materialize(
        colliding_rows.groupBy(*FACT.names).agg(F.count("*").alias("copies"))
    )
    id_groups = OrderedGroups.of(distinct_rows, ["request_id"], FACT.names[1:])
    ranked = id_groups.with_total_before("lesser_rows", F.lit(1)).rows()

    def add_report_columns(
        facts: DataFrame, copies_expr: str, renumbered_expr: str
    ) -> DataFrame:
        report_exprs = (
            "request_id AS old_request_id",
            f"{copies_expr} AS copies",
            f"{renumbered_expr} AS renumbered",
        )
        return facts.selectExpr(*FACT.names, *report_exprs)

    flagged = materialize(add_report_columns(ranked, "copies", "lesser_rows > 0"))
    renumbered_rows = with_sequence(
        flagged.where("renumbered"), "request_id", max_key(stored, "request_id")
    )

    def apply_repairs(facts: DataFrame) -> DataFrame:
        unique_rows = add_report_columns(
            lookup(facts, duplicate_ids, ["request_id"], "left_anti"), "1L", "false"
        )
        return unique_rows.union(flagged.where("NOT renumbered")).unionByName(
            renumbered_rows
        )

    return table.rewrite(
        apply_repairs, changed=F.expr("renumbered OR copies > 1"), into=target
    )


def compact_locations(
    warehouse: Warehouse, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild ``dim_location`` with one row and one key per member, and remap the facts' keys.

    Each stored key is assigned to the member of its first row in sort order. A member keeps its
    smallest assigned key (``kept_key``), or gets a new one if it has none. Returns the members with
    their original ``stored_rows`` and ``facts`` counts.

    The map from old to surviving keys is written first, then the facts, then the dimension.
    Surviving keys also exist in the old dimension, so an interrupted run cannot orphan a fact.
    """
    target = target or warehouse
    fact_table = warehouse.facts()
    facts = fact_table.read_for_update()
    stored = warehouse.dimension(LOCATION).read_for_update()

    fact_counts = materialize(
        facts.groupBy(LOCATION.key).agg(F.count("*").alias("facts"))
    )
    key_owners = materialize(
        least_rows(stored, [LOCATION.key], LOCATION.attributes).join(
            fact_counts, LOCATION.key, "left"
        )
    )
    members = materialize(_location_members(stored, key_owners))
    keyed_members = members.where(F.col("kept_key").isNotNull()).withColumn(
        LOCATION.key, F.col("kept_key")
    )
    max_used_key = max_key(
        fact_counts.select(LOCATION.key).union(key_owners.select(LOCATION.key)),
        LOCATION.key,
    )
    rekeyed_members = with_sequence(
        members.where(F.col("kept_key").isNull()), LOCATION.key, max_used_key
    )
    members = keyed_members.unionByName(rekeyed_members)

    surviving_keys = keyed_members.select(
        *LOCATION.member_columns, F.col("kept_key").alias("surviving_key")
    )
    mappings = lookup(
        key_owners,
        surviving_keys,
        LOCATION.member_columns,
        nullable=LOCATION.nullable_columns,
    )
    key_map = _extend_key_map(target, mappings.select(*KEY_MAP.names))
    mapped_facts = lookup(
        facts, key_map.where("location_key != surviving_key"), [LOCATION.key]
    )
    target.facts(fact_table.partitioning).replace(
        mapped_facts.withColumn(LOCATION.key, F.coalesce("surviving_key", LOCATION.key))
    )
    target.dimension(LOCATION).replace(members)
    return members.select(
        LOCATION.key, *LOCATION.member_columns, "kept_key", "stored_rows", "facts"
    )


def _find_facts_with_broken_keys(facts: DataFrame, star: Star) -> DataFrame:
    """Return facts with an unknown or orphaned key. ``sound_<key>`` is the key if valid, else null."""
    joined = facts
    for dimension in DIMENSIONS:
        key = dimension.key
        valid_keys = (
            star.stored(dimension)
            .where(F.col(key) != UNKNOWN_KEY)
            .select(key)
            .distinct()
        )
        valid_keys = valid_keys.withColumn(f"sound_{key}", F.col(key))
        joined = lookup(joined, valid_keys, [key], drawn_from=facts)
    return joined.where(" OR ".join(f"sound_{key} IS NULL" for key in MEMBER_KEYS))


def _location_members(stored: DataFrame, key_owners: DataFrame) -> DataFrame:
    """Aggregate per member: row count from ``stored``, key and fact count from ``key_owners``."""
    descriptive_columns = [
        name for name in LOCATION.attributes if name not in LOCATION.member_columns
    ]
    return least_rows(
        stored.drop(LOCATION.key).unionByName(key_owners, allowMissingColumns=True),
        LOCATION.member_columns,
        descriptive_columns,
        F.min(LOCATION.key).alias("kept_key"),
        F.count_if(F.col(LOCATION.key).isNull()).alias("stored_rows"),
        or_default(F.sum("facts"), 0).alias("facts"),
    )


def _extend_key_map(warehouse: Warehouse, mappings: DataFrame) -> DataFrame:
    """Upsert the key mappings, keeping earlier ones for consumers that still use removed keys."""
    table = Table(warehouse.spark, warehouse.path(KEY_MAP_TABLE), KEY_MAP)
    previous_mappings = table.read_for_update().join(
        mappings, LOCATION.key, "left_anti"
    )
    table.replace(mappings.unionByName(previous_mappings))
    return table.read()
