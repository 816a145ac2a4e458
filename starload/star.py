"""Read the star schema by joining facts to their dimension attributes."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.dimensions import DIMENSIONS, Dimension
from starload.functions.text import or_default
from starload.operators.extremes import required_order_columns, least_rows
from starload.operators.lookup import lookup
from starload.schemas import FACT

FACT_TABLE = "fact_request"
ATTRIBUTES = tuple(name for dimension in DIMENSIONS for name in dimension.attributes)

# Join locations first: they grow with the data and may need a shuffle, which is cheapest while
# rows are still narrow.
_JOIN_ORDER = sorted(DIMENSIONS, key=lambda dimension: not dimension.grows)


class Star:
    """Reader for the fact table and its attribute dimensions, loaded by name via ``read_table``.

    Parquet does not enforce key constraints, so a warehouse populated by other tools may contain
    duplicate keys. Each key resolves to its first dimension row in ascending attribute order, and
    unmatched keys resolve to the unknown member, so joins never drop or duplicate facts.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read_table = cache(read_table)

    @property
    def facts(self) -> DataFrame:
        return self._read_table(FACT_TABLE)

    def stored(self, dimension: Dimension) -> DataFrame:
        """Return the dimension table as stored, without deduplication."""
        return self._read_table(dimension.name)

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return one row per dimension key, with the given attributes."""
        order_columns = required_order_columns(dimension.attributes, attributes)
        deduplicated_df = least_rows(
            self.stored(dimension), [dimension.key], order_columns
        )
        return deduplicated_df.select(dimension.key, *attributes)

    def facts_with(self, *attributes: str) -> DataFrame:
        """Return all facts joined to the given dimension attributes."""
        return self.with_attributes(self.facts, *attributes)

    def with_attributes(
        self, df: DataFrame, *attributes: str, aggregated: bool = False
    ) -> DataFrame:
        """Join dimension attributes onto a DataFrame that has the corresponding foreign keys.

        Input already ``aggregated`` by those keys has no hot keys, so skew detection is skipped.
        """
        joined_df = df
        for dimension in _JOIN_ORDER:
            requested_attributes = [
                name for name in dimension.attributes if name in attributes
            ]
            if not requested_attributes:
                continue
            members_df = self.members(dimension, *requested_attributes)
            if aggregated:
                joined_df = joined_df.join(members_df, dimension.key, "left")
            else:
                joined_df = lookup(
                    joined_df, members_df, [dimension.key], drawn_from=df
                )
            joined_df = joined_df.withColumns(
                {
                    name: or_default(F.col(name), dimension.unknown[name])
                    for name in requested_attributes
                    if dimension.unknown.get(name) is not None
                }
            )
        return joined_df

    def denormalized(self, facts_df: DataFrame) -> DataFrame:
        """Return facts with dimension attributes in place of generated ids and surrogate keys."""
        surrogate_keys = {"request_id", *(dimension.key for dimension in DIMENSIONS)}
        fact_columns = [name for name in FACT.names if name not in surrogate_keys]
        return self.with_attributes(facts_df, *ATTRIBUTES).selectExpr(
            *fact_columns, *ATTRIBUTES
        )
