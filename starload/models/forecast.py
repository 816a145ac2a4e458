"""Forecast daily request volume per department several weeks ahead.

The forecast multiplies the mean level of the last eight weeks by the day-of-week seasonality of
the last year. Spikes, such as those after a storm, are unpredictable, so they are clipped before
either is estimated. The baseline is the unclipped mean of the same weekday in those eight weeks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.text import or_default
from starload.models.store import ModelStore
from starload.operators.series import fill_gaps
from starload.sources.scratch import materialize
from starload.star import Star

_LEVEL_WEEKS = 8
_PATTERN_WEEKS = 52
# Clip daily counts this many Poisson standard deviations above the upper quartile of the same
# weekday in their eight-week period.
_SURGE_DEVIATIONS = 3


def build_and_store_forecast(
    star: Star, store: ModelStore, first_day: date
) -> DataFrame:
    """Save the forecast starting at ``first_day`` and its metrics, and return the forecast."""
    stored = store.save_table("forecast", forecast(star, first_day))
    store.save_quality(quality(stored))
    return stored.drop("baseline")


def forecast(star: Star, first_day: date, days: int = 28) -> DataFrame:
    """Return the ``forecast``, ``baseline`` and ``actual`` count per department and ``day``.

    Both estimates use only facts opened before ``first_day``.
    """
    day, actual = F.col("day"), F.col("actual")
    start = first_day - timedelta(weeks=_PATTERN_WEEKS)
    end = first_day + timedelta(days - 1)
    counts = materialize(
        star.facts_with("department")
        .groupBy("department", F.col("open_date").alias("day"))
        .agg(F.count("*").alias("actual"))
    )
    with_history = counts.join(
        counts.where(day < F.lit(first_day)), "department", "left_semi"
    )
    series = fill_gaps(
        with_history, ["department"], "day", F.sequence(F.lit(start), F.lit(end))
    )

    # Period 0 is the eight weeks before first_day. Forecast days fall in negative periods.
    period = F.floor((F.datediff(F.lit(first_day), day) - 1) / (7 * _LEVEL_WEEKS))
    p75 = F.percentile(actual, 0.75).over(
        Window.partitionBy("department", period, F.weekday(day))
    )
    clipped = F.least(actual, p75 + _SURGE_DEVIATIONS * F.sqrt(p75 + 1))
    series = series.withColumns(
        {"calm": F.when(period >= 0, clipped), "is_recent": period == 0}
    )

    by_department = Window.partitionBy("department")
    by_weekday = Window.partitionBy("department", F.weekday(day))
    level = F.avg(F.when(F.col("is_recent"), F.col("calm"))).over(by_department)
    seasonality = F.try_divide(
        F.avg("calm").over(by_weekday), F.avg("calm").over(by_department)
    )
    return series.select(
        "department",
        "day",
        "actual",
        (level * or_default(seasonality, 0)).alias("forecast"),
        F.avg(F.when(F.col("is_recent"), actual)).over(by_weekday).alias("baseline"),
    ).where(day >= F.lit(first_day))


def quality(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and the baseline."""
    return (
        forecasts.withColumnRenamed("forecast", "model")
        .unpivot("actual", ["model", "baseline"], "predictor", "estimate")
        .groupBy("predictor")
        .agg(F.avg(F.abs(F.col("estimate") - F.col("actual"))).alias("absolute_error"))
    )
