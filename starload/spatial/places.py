"""Location dimension cleaning: entity resolution and neighborhood imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.dimensions import LOCATION
from starload.functions.addresses import streets_in_order
from starload.functions.geo import POINT, has_usable_point, point_in_degrees
from starload.operators.components import with_component
from starload.operators.lookup import lookup
from starload.operators.proximity import find_nearest_within_radius
from starload.schemas import NOT_AVAILABLE, UNKNOWN
from starload.sources.scratch import materialize
from starload.star import Star


def places(star: Star) -> DataFrame:
    """Resolve each location key to the physical place it represents.

    Keys are linked if they share coordinates, or a zipcode and street names. Each connected
    component is one place: ``place_key`` is its smallest key and ``place_size`` its key count.
    """
    key = LOCATION.key
    members = materialize(
        star.members(LOCATION, "street_name1", "street_name2", "zipcode", *POINT)
    )
    has_address = F.col("zipcode").isNotNull() & (F.col("street_name1") != UNKNOWN)
    addresses = members.where(has_address).select(
        key, "zipcode", *streets_in_order(F.col("street_name1"), F.col("street_name2"))
    )
    edges = _link_to_min_key(members.where(has_usable_point()), POINT).union(
        _link_to_min_key(addresses, ["zipcode", "street_a", "street_b"])
    )
    components = materialize(with_component(members.select(key), key, edges))
    component_stats = components.groupBy("component").agg(
        F.min(key).alias("place_key"), F.count("*").alias("place_size")
    )
    return lookup(components, component_stats, ["component"]).drop("component")


def impute_neighborhoods(star: Star, radius_metres: float = 500) -> DataFrame:
    """Impute each point's missing neighborhood from the nearest location that has one."""
    geolocated = star.stored(LOCATION).where(has_usable_point())
    is_missing = F.col("neighborhood") == NOT_AVAILABLE
    missing = geolocated.where(is_missing).select(*POINT).distinct()
    known = geolocated.where(~is_missing).select(
        point_in_degrees().alias("near_point"), "neighborhood"
    )
    probes = missing.withColumn("point", point_in_degrees())
    return find_nearest_within_radius(
        probes, known.distinct(), "neighborhood", radius_metres
    ).drop("point")


def _link_to_min_key(members: DataFrame, match_columns: Sequence[str]) -> DataFrame:
    """Link each key to the smallest key with matching values, so n keys need only n - 1 edges."""
    min_keys = (
        members.groupBy(*match_columns)
        .agg(F.min(LOCATION.key).alias("smallest_key"), F.count("*").alias("keys"))
        .where("keys > 1")
    )
    linked = lookup(members, min_keys, match_columns, "inner", nullable=match_columns)
    return linked.select(LOCATION.key, "smallest_key")
