"""Crew zone assignment using k-means on points weighted by request count."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload import measures
from starload.functions.geo import POINT
from starload.sources.scratch import materialize
from starload.spatial.maps import join_valid_coordinates
from starload.star import Star

# Maximum distance, in degrees, between a centre and the weighted mean of its zone.
TOLERANCE = 0.0001


@dataclass(frozen=True)
class _ZoneModel:
    """Cluster centres as (latitude, longitude), on a plane with longitude scaled by ``scale``."""

    centres: tuple[tuple[float, float], ...]
    scale: float

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's nearest centre: ``squared_distance``, ``zone`` and its coordinates."""
        candidates = [
            F.struct(
                self._squared_distance(latitude, longitude).alias("squared_distance"),
                F.lit(zone).cast("long").alias("zone"),
                F.lit(latitude).alias("centre_latitude"),
                F.lit(longitude).alias("centre_longitude"),
            )
            for zone, (latitude, longitude) in enumerate(self.centres, start=1)
        ]
        nearest = F.array_min(F.array(*candidates))
        return points.withColumn("nearest", nearest).select(
            *points.columns, "nearest.*"
        )

    def _squared_distance(self, latitude: float, longitude: float) -> Column:
        dy = F.col("y") - latitude
        dx = (F.col("x") - longitude) * self.scale
        return dy * dy + dx * dx


def assign_crew_zones(star: Star, num_zones: int = 12, seed: int = 0) -> DataFrame:
    """Assign each point with requests to the ``zone`` with the nearest centre.

    No zone is empty. There are fewer than ``num_zones`` zones only if there are fewer points.
    """
    by_location = star.facts.groupBy("location_key").agg(measures.requests())
    points = materialize(
        join_valid_coordinates(star, by_location)
        .groupBy(*POINT)
        .agg(*measures.sum_measures("requests"))
        .withColumns(
            {
                "y": F.col("latitude").cast("double"),
                "x": F.col("longitude").cast("double"),
            }
        )
    )
    num_points, latitude, longitude = (
        points.agg(F.count("*"), _weighted_mean("y"), _weighted_mean("x"))
        .fillna(0)
        .first()
    )
    model = _ZoneModel(((latitude, longitude),), math.cos(math.radians(latitude)))
    if 1 < num_zones < num_points:
        model = _fit_kmeans(points, model, num_zones, seed)
    model = _refine_centres(points, model, min(num_zones, num_points))
    return model.assign(points).drop("y", "x", "squared_distance")


def _fit_kmeans(
    points: DataFrame, base_model: _ZoneModel, num_zones: int, seed: int
) -> _ZoneModel:
    ((latitude, longitude),), scale = base_model.centres, base_model.scale
    offsets = F.array(F.col("y") - latitude, (F.col("x") - longitude) * scale)
    # The block solver fails when it finds fewer than k distinct initial centres.
    kmeans = KMeans(
        k=num_zones,
        weightCol="requests",
        solver="row",
        tol=TOLERANCE / 2,
        maxIter=100,
        seed=seed,
    )
    model = kmeans.fit(
        points.select(array_to_vector(offsets).alias("features"), "requests")
    )
    centres = [
        (latitude + float(y), longitude + float(x) / scale)
        for y, x in model.clusterCenters()
    ]
    return replace(base_model, centres=tuple(sorted(centres)))


def _refine_centres(points: DataFrame, model: _ZoneModel, num_zones: int) -> _ZoneModel:
    """Run Lloyd iterations until the centres converge, reseeding any empty clusters.

    The k-means fit guarantees neither convergence nor non-empty clusters. Each iteration reduces
    the sum of squared distances, so the loop terminates.
    """
    while True:
        clusters = (
            model.assign(points)
            .groupBy("zone")
            .agg(
                F.struct(_weighted_mean("y"), _weighted_mean("x")).alias("mean"),
                F.max(F.struct("squared_distance", "y", "x")).alias("farthest"),
            )
            .collect()
        )
        shift = max(
            (math.dist(row.mean, model.centres[row.zone - 1]) for row in clusters),
            default=0,
        )
        if not clusters or (
            len(clusters) == len(model.centres) == num_zones and shift <= TOLERANCE
        ):
            return model
        outliers = sorted((row.farthest for row in clusters), reverse=True)[
            : num_zones - len(clusters)
        ]
        centres = {tuple(row.mean) for row in clusters} | {
            (point.y, point.x) for point in outliers
        }
        model = replace(model, centres=tuple(sorted(centres)))


def _weighted_mean(axis: str) -> Column:
    return (F.sum(F.col(axis) * F.col("requests")) / F.sum("requests")).alias(axis)
