"""Geospatial expressions for coordinates, grid cells and distances."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schemas import COORDINATE

EARTH_RADIUS_METRES = 6_371_000.0
POINT = ("latitude", "longitude")


def stored_coordinate(degrees: Column) -> Column:
    """Round degrees to seven decimal places, half away from zero; null if non-finite or too large.

    The cast uses the double's decimal string, so 42.35940005 rounds as a tie even though its
    nearest binary representation is slightly smaller.
    """
    return degrees.try_cast("decimal(36,7)").cast(COORDINATE)


def has_usable_point() -> Column:
    """Check that a row's coordinates are in range and are not the (0, 0) placeholder."""
    latitude, longitude = (F.col(name) for name in POINT)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def grid_cell(cell_size: Decimal) -> list[Column]:
    """Compute ``cell_y`` and ``cell_x`` on a ``cell_size``-degree grid using exact decimals."""
    return [
        F.floor(F.col(name).cast("decimal(12,9)") / F.lit(cell_size))
        .cast("long")
        .alias(cell_col)
        for name, cell_col in zip(POINT, ("cell_y", "cell_x"))
    ]


def point_in_degrees() -> Column:
    """Return a row's coordinates as a struct of two doubles for distance calculations."""
    return F.struct(*(F.col(name).cast("double").alias(name) for name in POINT))


def haversine_metres(start: Column, end: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term, lon_term = (
        F.sin(F.radians(end[name] - start[name]) / 2) for name in POINT
    )
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = lat_term * lat_term + cos_lat_product * lon_term * lon_term
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_ecef(point: Column) -> list[Column]:
    """Convert a point to Earth-centred (ECEF) x, y and z in metres, assuming a spherical Earth."""
    latitude, longitude = (F.radians(point[name]) for name in POINT)
    xy_radius = EARTH_RADIUS_METRES * F.cos(latitude)
    z = EARTH_RADIUS_METRES * F.sin(latitude)
    return [xy_radius * F.cos(longitude), xy_radius * F.sin(longitude), z]
