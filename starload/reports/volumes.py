"""Request volume and outcome reports by channel, area, department and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starload import measures
from starload.cases import has_case_id
from starload.functions.temporal import key_parts
from starload.functions.text import blank_to_null, or_default, trimmed
from starload.operators.series import fill_gaps
from starload.plans.calendar import in_calendar
from starload.schemas import CASE_ID, NOT_AVAILABLE, UNKNOWN_KEY
from starload.sources.scratch import materialize
from starload.star import Star

_COUNTS = ("requests", "open_requests", "overdue_requests")
_HOURS_PER_WEEK = 7 * 24


def count_by_channel(silver: DataFrame) -> DataFrame:
    """Count staged requests, and those labelled overdue, per intake channel."""
    return (
        silver.groupBy(or_default(F.col("source"), NOT_AVAILABLE).alias("source"))
        .agg(measures.requests(), measures.overdue_requests())
        .select("*", measures.overdue_share())
    )


def count_by_channel_and_neighborhood(star: Star) -> DataFrame:
    """Count total, open and overdue requests per intake channel and neighborhood."""
    counts_by_key = _counted(star.facts.groupBy("source_key", "location_key"))
    enriched = star.with_attributes(
        counts_by_key, "source", "neighborhood", aggregated=True
    )
    return enriched.groupBy("source", "neighborhood").agg(
        *measures.sum_measures(*_COUNTS)
    )


def count_by_district(star: Star) -> DataFrame:
    """Roll up requests by precinct (``level`` 3), ward (2), council district (1) and city (0)."""
    area_cols = ("city_council_district", "ward", "precinct")
    counts_by_key = _counted(star.facts.groupBy("location_dtl_key"))
    level = (len(area_cols) - F.bit_count(F.grouping_id())).cast("long")
    rolled_up = (
        star.with_attributes(counts_by_key, *area_cols, aggregated=True)
        .rollup(*area_cols)
        .agg(level.alias("level"), *measures.sum_measures(*_COUNTS))
    )
    # A rollup of empty input has no grand total row, so union in a row of zeros.
    zeros = (F.col("id").alias(name) for name in ("level", *_COUNTS))
    return (
        rolled_up.unionByName(
            counts_by_key.sparkSession.range(1).select(*zeros), allowMissingColumns=True
        )
        .groupBy("level", *area_cols)
        .agg(*measures.sum_measures(*_COUNTS))
        .select("*", measures.overdue_share())
    )


def build_summary_cube(star: Star) -> DataFrame:
    """Cube request and distinct case counts by year, channel and department; null means all values.

    An exact distinct count over the cube would shuffle each case eight times. Nearly all cases fall
    in a single cell, so their counts are additive; only multi-cell cases need a distinct count.
    """
    cube_cols = ("open_year", "source", "department")
    year = F.when(in_calendar(F.col("open_date")), measures.open_year()).otherwise(
        UNKNOWN_KEY
    )
    facts = star.facts_with("source", "department").withColumn("open_year", year)
    case_cells = _counted(facts.groupBy(CASE_ID, *cube_cols)).withColumn(
        "cells", F.when(has_case_id(), F.count("*").over(Window.partitionBy(CASE_ID)))
    )
    multi_cell_case_id = F.when(F.col("cells") > 1, F.col(CASE_ID)).alias(
        "scattered_case"
    )
    cell_counts = case_cells.groupBy(*cube_cols, multi_cell_case_id).agg(
        *measures.sum_measures(*_COUNTS),
        F.count_if(F.col("cells") == 1).alias("whole_cases"),
    )
    distinct_cases = F.sum("whole_cases") + F.count_distinct("scattered_case")
    return (
        cell_counts.cube(*cube_cols)
        .agg(*measures.sum_measures(*_COUNTS), distinct_cases.alias("cases"))
        .select(*cube_cols, "requests", "cases", "open_requests", "overdue_requests")
    )


def count_by_hour_of_week(star: Star) -> DataFrame:
    """Count requests per channel for all 168 hours of the week. ``weekday`` 1 is Monday."""
    hour, _, _ = key_parts(F.col("open_time_key"))
    counts_by_key = star.facts.groupBy(
        "source_key", "open_date_key", hour.alias("hour")
    ).agg(measures.requests())
    open_date = F.concat_ws("-", *key_parts(F.col("open_date_key"))).try_cast("date")
    hour_of_week = F.when(F.col("hour") < 24, F.weekday(open_date) * 24 + F.col("hour"))
    counts = materialize(
        star.with_attributes(counts_by_key, "source", aggregated=True)
        .groupBy("source", hour_of_week.alias("slot"))
        .agg(*measures.sum_measures("requests"))
        .where("slot IS NOT NULL")
    )
    hour_range = F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1).cast("long"))
    return fill_gaps(counts, ["source"], "slot", hour_range).select(
        "source",
        (F.floor(F.col("slot") / 24) + 1).alias("weekday"),
        (F.col("slot") % 24).alias("hour"),
        "requests",
        (
            F.col("requests") / F.sum("requests").over(Window.partitionBy("source"))
        ).alias("share"),
    )


def count_by_outcome(star: Star) -> DataFrame:
    """Count closed requests by department and outcome, parsed from notes like ``Resolved: ...``."""
    closure_reason = F.col("closure_reason")
    prefix = trimmed(F.substring_index(closure_reason, ":", 1))
    outcome = (
        F.when(
            closure_reason.contains(":") & prefix.rlike(r"\A[A-Za-z ]+\z"),
            F.upper(prefix),
        )
        .when(blank_to_null(closure_reason).isNull(), NOT_AVAILABLE)
        .otherwise("Other")
    )
    closed = star.with_attributes(
        star.facts.where(F.col("status") == "CLOSED"), "department"
    )
    counts = closed.groupBy("department", outcome.alias("outcome")).agg(
        measures.requests()
    )
    department_total = F.sum("requests").over(Window.partitionBy("department"))
    return counts.withColumn("share", F.col("requests") / department_total)


def _counted(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        measures.requests(), measures.open_requests(), measures.overdue_requests()
    )
