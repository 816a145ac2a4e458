"""Request density and hotspots on a spatial grid."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import measures
from starload.functions.geo import POINT, has_usable_point, grid_cell
from starload.operators.components import with_component
from starload.operators.extremes import least_rows
from starload.operators.lookup import lookup
from starload.sources.scratch import materialize
from starload.star import Star


def join_valid_coordinates(star: Star, counts: DataFrame) -> DataFrame:
    """Join coordinates to counts by ``location_key``, dropping rows without valid coordinates."""
    return star.with_attributes(counts, *POINT, aggregated=True).where(
        has_usable_point()
    )


def compute_density(star: Star, cell_degrees: Decimal = Decimal("0.005")) -> DataFrame:
    """Return the request count, overdue count and most frequent type for each grid cell."""
    by_location = (
        star.facts_with("type")
        .groupBy("location_key", "type")
        .agg(measures.requests(), measures.overdue_requests())
    )
    totals = measures.sum_measures("requests", "overdue_requests")
    by_type = (
        join_valid_coordinates(star, by_location)
        .groupBy(*grid_cell(cell_degrees), "type")
        .agg(*totals)
    )
    return by_type.groupBy("cell_y", "cell_x").agg(
        *totals,
        F.min(F.struct(-F.col("requests"), "type"))["type"].alias("top_type"),
        F.max("requests").alias("top_type_requests"),
    )


def find_hotspots(star: Star, cell_degrees: Decimal = Decimal("0.001")) -> DataFrame:
    """Find cells with at least the mean request count and group adjacent ones into regions.

    A region is identified by its smallest ``(cell_y, cell_x)``.
    """
    by_location = star.facts.groupBy("location_key").agg(measures.requests())
    cells = materialize(
        join_valid_coordinates(star, by_location)
        .groupBy(*grid_cell(cell_degrees))
        .agg(*measures.sum_measures("requests"))
    )
    threshold = cells.agg(
        F.expr("(sum(requests) + count(*) - 1) DIV nullif(count(*), 0)")
    ).scalar()

    # Cell IDs are row-major, padded so that adjacency does not wrap around between rows.
    row_length = math.ceil(360 / cell_degrees) + 3
    dense_cells = cells.where(F.col("requests") >= threshold).withColumn(
        "cell", F.col("cell_y") * row_length + F.col("cell_x")
    )
    offsets = F.explode(F.lit([1, row_length - 1, row_length, row_length + 1])).alias(
        "step"
    )
    edges = (
        dense_cells.select("cell", offsets)
        .selectExpr("cell", "cell + step AS neighbor")
        .join(dense_cells.selectExpr("cell AS neighbor"), "neighbor", "left_semi")
    )

    dense_cells = materialize(with_component(dense_cells, "cell", edges))
    regions = least_rows(
        dense_cells,
        ["component"],
        ["cell_y", "cell_x"],
        F.count("*").alias("cells"),
        *measures.sum_measures("requests"),
    ).toDF("component", "region_y", "region_x", "region_cells", "region_requests")
    return lookup(dense_cells, regions, ["component"]).drop("cell", "component")
