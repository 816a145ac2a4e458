"""Surrogate key lookups that resolve silver rows to the fact table's ten foreign keys.

Every lookup is a left join to a table deduplicated on the join key, so rows are never dropped or
duplicated. Unmatched rows get the unknown key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.dimensions import DIMENSIONS, Dimension
from starload.functions.temporal import SECONDS_PER_HOUR
from starload.functions.text import or_default
from starload.operators.lookup import lookup
from starload.schemas import UNKNOWN_KEY
from starload.star import Star

# Maps each role of the role-playing date and time dimensions to its silver column prefix.
CALENDAR_ROLES = {"open": "open", "sla": "sla_target", "close": "closed"}


class AmbiguousKeyError(ValueError):
    """Raised when multiple dimension members have the same values in all lookup columns."""


def with_date_keys(silver: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add the three date keys to typed silver rows."""
    lookup_df = dim_date.groupBy(F.col("date").alias("_day")).agg(
        F.min("date_key").alias("_key")
    )
    for role, prefix in CALENDAR_ROLES.items():
        probe_df = silver.withColumn("_day", F.col(f"{prefix}_date"))
        silver = _lookup_key(probe_df, lookup_df, ["_day"], f"{role}_date_key")
    return silver


def with_time_keys(silver: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add the three time keys, each resolved independently of its date."""
    second = F.col("hour") * SECONDS_PER_HOUR + F.col("minute") * 60 + F.col("second")
    lookup_df = dim_time.groupBy(second.alias("_second")).agg(
        F.min("time_key").alias("_key")
    )
    for role, prefix in CALENDAR_ROLES.items():
        probe_df = silver.withColumn("_second", F.floor(F.col(f"{prefix}_time") / 1000))
        silver = _lookup_key(probe_df, lookup_df, ["_second"], f"{role}_time_key")
    return silver


def with_member_key(
    silver: DataFrame,
    dimension: Dimension,
    dim_df: DataFrame,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Add the surrogate key of each row's dimension member, taking the smallest if duplicated."""
    lookup_df = dim_df.groupBy(*dimension.member_columns).agg(
        F.min(dimension.key).alias("_key")
    )
    return _lookup_member_key(silver, dimension, lookup_df, drawn_from)


def with_member_keys(
    silver: DataFrame, star: Star, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Add the surrogate keys of all four attribute dimensions.

    The location dimension is joined last. It is the only one likely to need a shuffle, and by then
    the other attributes have been reduced to their keys.
    """
    drawn_from = silver if drawn_from is None else drawn_from
    for dimension in sorted(DIMENSIONS, key=lambda dim: dim.grows):
        silver = with_member_key(silver, dimension, star.stored(dimension), drawn_from)
    return silver


def with_partial_match_key(
    silver: DataFrame,
    dimension: Dimension,
    dim_df: DataFrame,
    ignored_column: str,
    strict: bool = False,
) -> DataFrame:
    """Look up a key on all member columns except ``ignored_column``, for feeds that lack it.

    Adds the key and ``<key name>_matches``, the number of matching members. The key is -1 for no
    match and null for multiple matches. If ``strict``, raises :class:`AmbiguousKeyError` when the
    dimension could produce multiple matches.
    """
    join_keys = [name for name in dimension.member_columns if name != ignored_column]
    count_column = dimension.key.removesuffix("_key") + "_matches"
    lookup_df = dim_df.groupBy(*join_keys).agg(
        F.min(dimension.key).alias("_key"),
        F.count_distinct(F.struct(ignored_column)).alias(count_column),
    )
    if strict and (
        ambiguous_row := lookup_df.where(F.col(count_column) > 1)
        .select(*join_keys)
        .first()
    ):
        raise AmbiguousKeyError(
            f"{dimension.name} has several members like {ambiguous_row}"
        )

    joined_df = _lookup_member_key(silver, dimension, lookup_df).fillna(
        {count_column: 0}
    )
    return joined_df.withColumn(
        dimension.key, F.when(F.col(count_column) <= 1, F.col(dimension.key))
    )


def _lookup_member_key(
    silver: DataFrame,
    dimension: Dimension,
    lookup_df: DataFrame,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join on the member columns present in ``lookup_df``, leaving silver's columns unchanged."""
    member = dimension.form_member()
    aliases = {name: f"_member_{name}" for name in member if name in lookup_df.columns}
    join_columns = {alias: member[name] for name, alias in aliases.items()}
    return _lookup_key(
        silver.withColumns(join_columns),
        lookup_df.withColumnsRenamed(aliases),
        list(join_columns),
        dimension.key,
        nullable=[
            alias
            for name, alias in aliases.items()
            if name in dimension.nullable_columns
        ],
        drawn_from=None if drawn_from is None else drawn_from.withColumns(join_columns),
    )


def _lookup_key(
    probe_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], name: str, **options
) -> DataFrame:
    joined_df = lookup(probe_df, lookup_df, on, **options)
    return joined_df.withColumn(name, or_default(F.col("_key"), UNKNOWN_KEY)).drop(
        "_key", *on
    )
