"""Geospatial radius and nearest-neighbor searches, run as equi-joins on a hierarchical grid.

Each probe is first joined to the few coarse cells around it. A sparse cell yields its individual
targets. A dense cell yields only its child cells, each with the bounding box of its targets. Most
boxes are entirely inside or outside the radius, and only the remaining cells are expanded. This
avoids an all-pairs join in dense areas.

The grid uses 3D earth-centred (ECEF) coordinates, so the poles and the antimeridian need no special
handling. Deduplicate input points first: aggregate duplicates into a count instead of joining them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.geo import EARTH_RADIUS_METRES, to_ecef, haversine_metres
from starload.operators.lookup import lookup
from starload.sources.scratch import materialize

_AXES = ("x", "y", "z")
# Coarsest cell width, in search radii. Wider cells replicate each probe less but add grid levels.
_COVER_CELL_RADII, _NEAREST_CELL_RADII = 8, 2
_REFINEMENT_FACTOR = 4
_MAX_TARGETS_PER_CELL = _REFINEMENT_FACTOR**2
_MIN_CELL_METRES = 0.01
# Prevents floating-point error at a boundary from dropping a pair exactly at the search radius.
_TOLERANCE_METRES = 1e-3


@dataclass(frozen=True)
class RadiusMatches:
    """The result of a radius search, as matches between probes and groups of targets.

    ``members`` maps each target to every ``group`` it belongs to. ``reached`` maps each probe to
    disjoint groups that together contain exactly the targets within its radius. All members of a
    group are within the radius of each other.
    """

    reached: DataFrame
    members: DataFrame


def find_within_radius(
    probes: DataFrame, targets: DataFrame, radius_metres: float, on: Sequence[str] = ()
) -> RadiusMatches:
    """Find the targets whose ``near_point`` is within the radius of each probe's ``point``.

    The radius is inclusive. Probes and targets must also match on the join keys ``on``, as must
    the members of a group.
    """
    chord_radius = _chord_length(radius_metres)
    min_distance, max_distance, diagonal = _bounding_box_distances()
    is_full_match = (
        F.greatest(max_distance, diagonal) <= chord_radius - _TOLERANCE_METRES
    )
    is_within_radius = (
        haversine_metres(F.col("point"), F.col("_sample")) <= radius_metres
    )
    is_match = F.when(F.col("_is_cell"), is_full_match).otherwise(is_within_radius)
    should_expand = (
        F.col("_is_cell")
        & ~is_full_match
        & (min_distance <= chord_radius + _TOLERANCE_METRES)
    )

    width = radius_metres * _COVER_CELL_RADII
    frontier = _explode_neighbor_cells(probes, radius_metres, width)
    match_dfs = []
    member_dfs = [targets.withColumn("group", _point_group_id())]
    for level in _iter_grid_levels(targets, width, on):
        candidates_df = lookup(frontier, level.contents(), [*on, "_cell"], "inner")
        match_dfs.append(candidates_df.where(is_match).select(*probes.columns, "group"))
        if not level.is_last:
            member_dfs.append(level.crowded.select(*targets.columns, "group"))
            frontier = materialize(
                _expand_to_child_cells(candidates_df.where(should_expand), probes)
            )
    return RadiusMatches(
        reduce(DataFrame.union, match_dfs), reduce(DataFrame.union, member_dfs)
    )


def find_nearest_within_radius(
    probes: DataFrame, targets: DataFrame, label: str, radius_metres: float
) -> DataFrame:
    """Add the nearest target's ``label`` and ``distance_m`` to each distinct probe.

    Ties are broken by the smallest label. Both columns are null if no target is within the radius.
    A sample target from each cell gives an upper bound on the nearest distance, and cells that
    cannot improve on that bound are pruned.
    """
    targets = materialize(targets.groupBy("near_point").agg(F.min(label).alias(label)))
    min_distance, _, _ = _bounding_box_distances()
    upper_bound = F.least(
        F.min("distance_m").over(Window.partitionBy(*probes.columns)),
        F.lit(radius_metres),
    )

    width = radius_metres * _NEAREST_CELL_RADII
    frontier = _explode_neighbor_cells(probes, radius_metres, width)
    match_dfs = []
    for level in _iter_grid_levels(targets, width, on=()):
        candidates_df = lookup(frontier, level.contents(label), ["_cell"], "inner")
        candidates_df = candidates_df.withColumn(
            "distance_m", haversine_metres(F.col("point"), F.col("_sample"))
        )
        if not level.is_last:
            lower_bound = F.when(F.col("_is_cell"), min_distance).otherwise(
                F.col("distance_m")
            )
            candidate_columns = (
                *probes.columns,
                "group",
                "_is_cell",
                "distance_m",
                label,
            )
            candidates_df = materialize(
                candidates_df.select(
                    *candidate_columns,
                    (lower_bound - _TOLERANCE_METRES).alias("_at_best"),
                )
                .where(F.col("_at_best") <= radius_metres)
                .withColumn("_bound", upper_bound)
                .where("_at_best <= _bound")
            )
            frontier = _expand_to_child_cells(candidates_df.where("_is_cell"), probes)
        matched_df = candidates_df.where(
            ~F.col("_is_cell") & (F.col("distance_m") <= radius_metres)
        )
        match_dfs.append(
            matched_df.select(
                *probes.columns, F.struct("distance_m", label).alias("_best")
            )
        )
    return (
        reduce(DataFrame.union, match_dfs)
        .unionByName(probes, allowMissingColumns=True)
        .groupBy(*probes.columns)
        .agg(F.min("_best").alias("_best"))
        .select(*probes.columns, f"_best.{label}", "_best.distance_m")
    )


@dataclass(frozen=True)
class _GridLevel:
    """Targets indexed by ``_cell``. Those in dense cells also have their child cell in ``group``."""

    on: Sequence[str]
    sparse: DataFrame
    crowded: DataFrame
    is_last: bool

    def contents(self, *extra_columns: str) -> DataFrame:
        """Return each cell's points or, if dense, its child cells' bounding boxes and samples."""
        cell_keys = [*self.on, "_cell"]
        point = F.col("near_point")
        points_df = self.sparse.select(
            *cell_keys,
            *extra_columns,
            _point_group_id().alias("group"),
            point.alias("_sample"),
        )
        axes = dict(zip(_AXES, to_ecef(point)))
        boxes_df = self.crowded.groupBy(*cell_keys, "group").agg(
            F.min(point).alias("_sample"),
            F.struct(*(F.min(axis).alias(name) for name, axis in axes.items())).alias(
                "_low"
            ),
            F.struct(*(F.max(axis).alias(name) for name, axis in axes.items())).alias(
                "_high"
            ),
        )
        entries_df = points_df.unionByName(boxes_df, allowMissingColumns=True)
        return entries_df.withColumn("_is_cell", F.col("_low").isNotNull())


def _iter_grid_levels(
    targets: DataFrame, width: float, on: Sequence[str]
) -> Iterator[_GridLevel]:
    """Yield successively finer grid levels, each subdividing the previous level's dense cells."""
    cell_keys = [*on, "_cell"]
    width = max(width, _MIN_CELL_METRES)
    targets = targets.withColumn("_cell", _cell_at(to_ecef(F.col("near_point")), width))
    while True:
        dense_cells_df = (
            targets.groupBy(*cell_keys)
            .count()
            .where(F.col("count") > _MAX_TARGETS_PER_CELL)
        )
        dense_cells_df = materialize(dense_cells_df.drop("count"))
        is_last = width <= _MIN_CELL_METRES or dense_cells_df.isEmpty()
        width /= _REFINEMENT_FACTOR
        refined_df = targets.withColumn(
            "group", _cell_at(to_ecef(F.col("near_point")), width)
        )
        if is_last:
            yield _GridLevel(on, targets, refined_df.limit(0), is_last)
            return
        dense_targets_df = materialize(
            lookup(refined_df, dense_cells_df, cell_keys, "left_semi")
        )
        yield _GridLevel(
            on,
            lookup(targets, dense_cells_df, cell_keys, "left_anti"),
            dense_targets_df,
            is_last,
        )
        targets = dense_targets_df.drop("_cell").withColumnRenamed("group", "_cell")


def fine_grid_cell(point: Column, radius_metres: float) -> Column:
    """Return a point's grid cell, sized so that all its points are within the radius of each other."""
    if radius_metres < _MIN_CELL_METRES:
        return point
    return _cell_at(
        to_ecef(point),
        (_chord_length(radius_metres) - _TOLERANCE_METRES) / math.sqrt(len(_AXES)),
    )


def _explode_neighbor_cells(
    probes: DataFrame, radius_metres: float, width: float
) -> DataFrame:
    padded_radius = radius_metres + _TOLERANCE_METRES
    width = max(width, _MIN_CELL_METRES)
    exploded_df = probes
    for name, axis in zip(_AXES, to_ecef(F.col("point"))):
        cell_indices = F.sequence(
            F.floor((axis - padded_radius) / width),
            F.floor((axis + padded_radius) / width),
        )
        exploded_df = exploded_df.withColumn(f"_{name}", F.explode(cell_indices))
    cell = _cell_id(width, [F.col(f"_{name}") for name in _AXES])
    return exploded_df.select(*probes.columns, cell.alias("_cell"))


def _expand_to_child_cells(candidates_df: DataFrame, probes: DataFrame) -> DataFrame:
    return candidates_df.select(*probes.columns, F.col("group").alias("_cell"))


def _cell_at(axes: Sequence[Column], width: float) -> Column:
    return _cell_id(width, [F.floor(axis / width) for axis in axes])


def _point_group_id() -> Column:
    """Return the group id of a single target, encoded as a zero-width cell."""
    return _cell_id(
        0, [F.col("near_point.latitude"), F.col("near_point.longitude"), F.lit(0)]
    )


def _cell_id(width: float, coordinates: Sequence[Column]) -> Column:
    fields = zip(("width", *_AXES), (F.lit(width), *coordinates))
    return F.struct(*(field.cast("double").alias(name) for name, field in fields))


def _bounding_box_distances() -> tuple[Column, Column, Column]:
    """Return a bounding box's min and max Euclidean distance from ``point``, and its diagonal."""
    axis_offsets = [
        (F.col("_low")[name] - axis, axis - F.col("_high")[name])
        for name, axis in zip(_AXES, to_ecef(F.col("point")))
    ]
    return (
        reduce(
            F.hypot,
            (F.greatest(below, above, F.lit(0.0)) for below, above in axis_offsets),
        ),
        reduce(F.hypot, (F.least(below, above) for below, above in axis_offsets)),
        reduce(F.hypot, (F.col("_high")[name] - F.col("_low")[name] for name in _AXES)),
    )


def _chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to a straight-line chord length."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(arc_metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )
