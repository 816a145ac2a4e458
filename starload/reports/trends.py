"""Time series reports. Facts are pre-aggregated, so windows run over daily or monthly rows only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import measures
from starload.functions.text import or_default
from starload.operators.series import fill_gaps
from starload.plans.calendar import in_calendar
from starload.sources.scratch import materialize
from starload.star import Star


def compute_monthly_trend(star: Star) -> DataFrame:
    """Compute monthly requests, year-to-date totals and year-over-year growth per department."""
    counts = materialize(
        _facts_in_calendar(star, "department")
        .groupBy("department", F.trunc("open_date", "month").alias("month"))
        .agg(measures.requests())
    )
    monthly = fill_gaps(
        counts, ["department"], "month", _period_range(counts, "month", "1 MONTH")
    )
    ytd_window = Window.partitionBy("department", F.year("month")).orderBy("month")
    prior_year = F.lag("requests", 12).over(
        Window.partitionBy("department").orderBy("month")
    )
    return monthly.select(
        "*",
        F.sum("requests").over(ytd_window).alias("year_to_date"),
        prior_year.alias("requests_year_before"),
        F.try_divide(F.col("requests") - prior_year, prior_year).alias("yearly_growth"),
    )


def compute_daily_backlog(star: Star) -> DataFrame:
    """Compute the end-of-day backlog of open requests per department.

    The backlog is a running sum of open (+1) and close (-1) events, so the cost does not depend on
    how long requests stay open.
    """
    end = F.when(
        F.col("close_date").isNotNull(),
        F.greatest("open_date", F.to_date("close_date")),
    )
    events = _facts_in_calendar(star, "department").select(
        "department", F.posexplode(F.array("open_date", end)).alias("is_end", "day")
    )
    daily_counts = materialize(
        events.groupBy("department", "day").agg(
            F.count_if(F.col("is_end") == 0).alias("opened"),
            F.sum("is_end").alias("closed"),
        )
    )
    date_range = _period_range(daily_counts.where("opened > 0"), "day", "1 DAY")
    cumulative_window = Window.partitionBy("department").orderBy("day")
    return fill_gaps(daily_counts, ["department"], "day", date_range).withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    )


def detect_spikes(
    star: Star, days: int = 28, deviations: int = 3, min_requests: int = 5
) -> DataFrame:
    """Flag spikes in daily requests per type using a rolling mean and standard deviation.

    The window covers the preceding ``days`` days, including those with no requests.
    """
    counts = materialize(
        _facts_in_calendar(star, "type")
        .groupBy("type", F.col("open_date").alias("day"))
        .agg(measures.requests())
    )
    trailing_window = (
        Window.partitionBy("type").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    )
    count = F.col("requests").cast("decimal(13,0)")
    total = or_default(F.sum("requests").over(trailing_window), 0).cast("decimal(16,0)")
    sum_of_squares = or_default(F.sum(count * count).over(trailing_window), 0)

    # Scale the excess by days and the variance by days squared to compare exact integers.
    excess = count * days - total
    variance = sum_of_squares * days - total * total
    is_spike = (
        (count >= min_requests)
        & (excess > 0)
        & (excess * excess > variance * deviations**2)
    )
    return counts.select(
        "*",
        (total.cast("double") / days).alias("usual"),
        (F.sqrt(variance.cast("double")) / days).alias("spread"),
        is_spike.alias("is_spike"),
    ).where(F.col("day") >= counts.agg(F.date_add(F.min("day"), days)).scalar())


def calendar_activity(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count the requests ``opened``, ``due`` and ``closed`` on each calendar date.

    The role-playing date dimension has three roles here, but needs only one fact scan and one join.
    """
    roles = {
        "open_date_key": "opened",
        "sla_date_key": "due",
        "close_date_key": "closed",
    }
    counts = (
        facts.unpivot([], list(roles), "role", "date_key")
        .groupBy("date_key")
        .agg(
            *(
                F.count_if(F.col("role") == key).alias(name)
                for key, name in roles.items()
            )
        )
    )
    return dim_date.join(counts, "date_key", "left").fillna(0)


def _facts_in_calendar(star: Star, attribute: str) -> DataFrame:
    return star.with_attributes(
        star.facts.where(in_calendar(F.col("open_date"))), attribute
    )


def _period_range(counts: DataFrame, period_col: str, step: str) -> Column:
    """Build an array of all periods from the earliest to the latest in ``counts``."""
    bounds = counts.agg(F.min(period_col), F.max(period_col)).first()
    return F.sequence(
        *(F.lit(day).cast("date") for day in bounds), F.expr(f"INTERVAL {step}")
    )
