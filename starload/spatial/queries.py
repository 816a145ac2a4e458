"""Entry points that run the spatial analyses on a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.sources.snapshot import Snapshot, output_path
from starload.sources.tables import overwrite_table
from starload.spatial import incidents, maps, places, streets, zones


def map_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return request counts and the most frequent type for each 0.005-degree grid cell."""
    return maps.compute_density(Snapshot(spark, folder).star())


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous regions of high request density."""
    return maps.find_hotspots(Snapshot(spark, folder).star())


def nearby_duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests whose type was also reported within 50 metres in the preceding 24 hours."""
    return incidents.find_probable_duplicates(Snapshot(spark, folder).star())


def incident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-type reports by transitively linking those within 50 metres and 24 hours."""
    return incidents.cluster_incidents(Snapshot(spark, folder).star())


def resolve_location_members(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the mapping from location keys to physical places."""
    return overwrite_table(
        places.places(Snapshot(spark, folder).star()), output_path(spark, "places")
    )


def fill_missing_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing neighborhoods from the nearest known location within 500 metres."""
    return places.impute_neighborhoods(Snapshot(spark, folder).star())


def service_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point with requests to one of twelve crew zones."""
    return zones.assign_crew_zones(Snapshot(spark, folder).star())


def match_street_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map each street spelling to a proposed standard spelling."""
    return streets.standardize_spellings(Snapshot(spark, folder).star())
