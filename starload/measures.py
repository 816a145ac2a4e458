"""Fact table measures and time expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import temporal
from starload.schemas import NOT_AVAILABLE, UNKNOWN_KEY


def requests() -> Column:
    return F.count("*").alias("requests")


def open_requests() -> Column:
    return F.count_if(F.col("status") == "OPEN").alias("open_requests")


def overdue_requests() -> Column:
    """Count the requests that the source system labels overdue."""
    return F.count_if(F.col("on_time") == "OVERDUE").alias("overdue_requests")


def overdue_share() -> Column:
    return F.try_divide("overdue_requests", "requests").alias("overdue_share")


def sum_measures(*names: str) -> list[Column]:
    """Return sum expressions that roll up pre-aggregated measures."""
    return [F.sum(name).alias(name) for name in names]


def open_year() -> Column:
    return F.year("open_date").cast("long").alias("open_year")


def opened_epoch_seconds() -> Column:
    """Return the open time in wall-clock epoch seconds, using midnight if the time is unknown."""
    epoch_day = F.unix_date("open_date").cast("long")
    return epoch_day * temporal.SECONDS_PER_DAY + temporal.seconds_of_time_key(
        F.col("open_time_key")
    )


def closed_epoch_seconds() -> Column:
    """Return the close time in wall-clock epoch seconds."""
    return temporal.epoch_seconds(F.col("close_date"))


def with_time_to_close(facts: DataFrame) -> DataFrame:
    """Add ``elapsed_seconds``, keeping only facts closed at or after their open time."""
    elapsed = facts.withColumn(
        "elapsed_seconds", closed_epoch_seconds() - opened_epoch_seconds()
    )
    return elapsed.where("elapsed_seconds >= 0")


def is_located_problem() -> Column:
    """Return whether a fact has a known open date, location and problem ``type``."""
    has_location = F.col("location_key") != UNKNOWN_KEY
    return (
        F.col("open_date").isNotNull() & has_location & (F.col("type") != NOT_AVAILABLE)
    )
