"""A denormalized data mart for dashboard tools that import a single table instead of joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.dimensions import DIMENSIONS
from starload.functions.temporal import key_parts
from starload.schemas import FACT
from starload.sources.tables import overwrite_table
from starload.sources.warehouse import BY_YEAR
from starload.star import Star


def build_request_mart(star: Star) -> DataFrame:
    """Return one row per fact, with keys replaced by dimension attributes and date/time parts."""
    fact_columns = [name for name in FACT.names if not name.endswith("_key")]
    attributes = [name for dimension in DIMENSIONS for name in dimension.member_columns]
    year, month, _ = key_parts(F.col("open_date_key"))
    hour, _, _ = key_parts(F.col("open_time_key"))
    calendar_columns = [
        year.alias("open_year"),
        month.alias("open_month"),
        hour.alias("open_hour"),
    ]
    return star.facts_with(*attributes).select(
        *fact_columns, *calendar_columns, *attributes
    )


def export_mart(star: Star, path: str) -> DataFrame:
    """Write the mart partitioned by year opened, overwriting any previous export."""
    return overwrite_table(build_request_mart(star), path, BY_YEAR)
