"""Spatiotemporal matching of reports of the same type.

To avoid pairwise comparisons, requests are first aggregated into *buckets* by type, point and
period, where a period is as long as the time window. This limits skew: even the busiest address
contributes one row per type and period. Each bucket is then matched to the *groups* of buckets
within the search radius, in the same or the previous period, and joined to per-group aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload import measures
from starload.dimensions import LOCATION
from starload.functions.geo import POINT, has_usable_point, point_in_degrees
from starload.functions.temporal import SECONDS_PER_DAY, from_epoch_seconds
from starload.operators.components import with_component
from starload.operators.lookup import lookup
from starload.operators.proximity import (
    RadiusMatches,
    find_within_radius,
    fine_grid_cell,
)
from starload.schemas import CASE_ID, NOT_AVAILABLE
from starload.sources.scratch import materialize
from starload.star import Star

_STACK_KEYS = ("type", "point", "period")
_GROUP_KEYS = ("type", "near_period", "group")


def find_probable_duplicates(
    star: Star, radius_metres: float = 50, seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return requests with prior nearby reports, plus those reports' count and earliest time."""
    reports = materialize(_select_geolocated_reports(star, seconds))
    # Pre-aggregate by second so each collected array is bounded by the period length in seconds.
    buckets = materialize(
        reports.groupBy(*_STACK_KEYS, "second")
        .agg(F.count("*").alias("reports"))
        .groupBy(*_STACK_KEYS)
        .agg(F.collect_list(F.struct("second", "reports")).alias("moments"))
    )
    prior_counts = materialize(
        _count_prior_nearby_reports(
            _find_nearby_groups(buckets, radius_metres), seconds
        )
        .groupBy("type", "point", "second")
        .agg(
            *measures.sum_measures("earlier_reports"),
            F.min("first_second").alias("first_second"),
        )
    )
    return lookup(reports, prior_counts, ["type", "point", "second"], "inner").select(
        "request_id",
        CASE_ID,
        "type",
        from_epoch_seconds(F.col("second")).alias("opened"),
        "earlier_reports",
        from_epoch_seconds(F.col("first_second")).alias("first_reported"),
    )


def cluster_incidents(
    star: Star, radius_metres: float = 50, seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return one row per connected component of two or more reports.

    All reports in a group are linked to each other, so a bucket needs only one edge per group.
    It links to the group's latest report, which is within the time window if any of them is.
    """
    reports = _select_geolocated_reports(star, seconds).withColumns(
        {"first": F.col("second"), "last": F.col("second"), "reports": F.lit(1)}
    )
    buckets = reports.groupBy(*_STACK_KEYS).agg(*_summary())
    buckets = materialize(
        buckets.withColumn("spot", fine_grid_cell(F.col("point"), radius_metres))
    )
    cell_keys = ["type", "spot", "period"]
    cells = materialize(
        _with_run_id(buckets.groupBy(*cell_keys).agg(*_summary()), seconds)
    )
    buckets = materialize(
        lookup(buckets, cells.select(*cell_keys, "run"), cell_keys).select(
            *_STACK_KEYS, "first", "last", "run"
        )
    )

    matches = _find_nearby_groups(buckets, radius_metres)
    latest = matches.members.groupBy(*_GROUP_KEYS).agg(
        F.max("last").alias("near_last"), F.max_by("run", "last").alias("near_run")
    )
    edges = lookup(materialize(matches.reached), latest, _GROUP_KEYS, "inner")
    edges = edges.where(F.col("first") - F.col("near_last") <= seconds).select(
        "run", "near_run"
    )
    return (
        with_component(cells.groupBy("type", "run").agg(*_summary()), "run", edges)
        .groupBy("type", "component")
        .agg(*_summary())
        .where("reports > 1")
        .select(
            "type",
            from_epoch_seconds(F.col("first")).alias("first_opened"),
            from_epoch_seconds(F.col("last")).alias("last_opened"),
            F.col("request_id").alias("min_request_id"),
            "reports",
        )
    )


def _select_geolocated_reports(star: Star, seconds: int) -> DataFrame:
    """Select facts with a known type, valid coordinates and an open time (epoch ``second``)."""
    points = star.members(LOCATION, *POINT).where(has_usable_point())
    points = points.select(LOCATION.key, point_in_degrees().alias("point"))
    with_date = star.facts.where("open_date IS NOT NULL")
    with_type = star.with_attributes(with_date, "type").where(
        F.col("type") != NOT_AVAILABLE
    )
    return (
        lookup(with_type, points, [LOCATION.key], "inner", drawn_from=with_date)
        .select(
            "request_id",
            CASE_ID,
            "type",
            "point",
            measures.opened_epoch_seconds().alias("second"),
        )
        .withColumn("period", F.floor(F.col("second") / seconds))
    )


def _summary() -> list[Column]:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("request_id").alias("request_id"),
        *measures.sum_measures("reports"),
    ]


def _find_nearby_groups(buckets: DataFrame, radius_metres: float) -> RadiusMatches:
    probes = buckets.withColumn(
        "near_period", F.explode(F.array(F.col("period") - 1, "period"))
    )
    targets = buckets.withColumnsRenamed(
        {"point": "near_point", "period": "near_period"}
    )
    return find_within_radius(
        probes, targets, radius_metres, on=["type", "near_period"]
    )


def _count_prior_nearby_reports(matches: RadiusMatches, seconds: int) -> DataFrame:
    """For each bucket timestamp, count each nearby group's reports in the preceding ``seconds``.

    Counts are running totals looked up at a cutoff. In the same period, the cutoff is the timestamp
    and reports before it count. In the previous period, it is ``seconds`` earlier and reports at or
    after it count. A group has at most one row per second, however many buckets probe or form it.
    """
    is_same_period = F.col("near_period") == F.col("period")
    cutoff = F.col("second") - F.when(is_same_period, 0).otherwise(seconds)
    probes = materialize(
        matches.reached.withColumn("second", F.explode("moments.second"))
        .drop("moments")
        .withColumn("place", cutoff)
    )
    counts = matches.members.select(
        *_GROUP_KEYS, F.inline("moments")
    ).withColumnRenamed("second", "place")

    def summarize_reports(frame: WindowSpec) -> Column:
        first = F.min(F.when(F.col("reports") > 0, F.col("place"))).over(frame)
        total = F.sum("reports").over(frame)
        return F.struct(total.alias("earlier_reports"), first.alias("first_second"))

    group_window = Window.partitionBy(*_GROUP_KEYS)
    before_cutoff = group_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    from_cutoff = group_window.orderBy(F.desc("place")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals = (
        counts.unionByName(
            probes.select(*_GROUP_KEYS, "place", F.lit(0).alias("reports"))
        )
        .groupBy(*_GROUP_KEYS, "place")
        .agg(*measures.sum_measures("reports"))
        .withColumns(
            {
                "before": summarize_reports(before_cutoff),
                "rest": summarize_reports(from_cutoff),
            }
        )
    )
    return (
        lookup(probes, running_totals, [*_GROUP_KEYS, "place"], "inner")
        .withColumn(
            "answer", F.when(is_same_period, F.col("before")).otherwise(F.col("rest"))
        )
        .select("type", "point", "second", "answer.*")
        .where("earlier_reports > 0")
    )


def _with_run_id(cells: DataFrame, seconds: int) -> DataFrame:
    """Sessionize each fine grid cell: periods with gaps of at most ``seconds`` share a ``run`` ID.

    This collapses dense areas and the long chains at busy addresses before the graph is built,
    leaving only a few edges per cell.
    """
    cell_window = Window.partitionBy("type", "spot").orderBy("period")
    continues_run = F.col("first") - F.lag("last").over(cell_window) <= seconds
    return (
        cells.withColumn("continues", continues_run.eqNullSafe(True))
        .withColumn("run", F.when(~F.col("continues"), F.monotonically_increasing_id()))
        .withColumn("run", F.last("run", ignorenulls=True).over(cell_window))
        .drop("continues")
    )
