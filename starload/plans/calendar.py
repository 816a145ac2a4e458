"""The date and time dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import temporal
from starload.session import run_concurrently
from starload.sources.tables import LoadTarget
from starload.sources.warehouse import Warehouse

# Inclusive range of the date dimension. Facts outside it get the unknown date key.
FIRST_DAY = date(2015, 1, 1)
LAST_DAY = date(2040, 12, 31)


def in_calendar(day: Column) -> Column:
    """Return whether a date is within the range of the date dimension."""
    return day.between(F.lit(FIRST_DAY), F.lit(LAST_DAY))


def dates(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Build ``dim_date`` with one row per day."""
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(0, (last - first).days + 1, numPartitions=1).select(
        temporal.date_key(day).alias("date_key"),
        day.alias("date"),
        F.year(day).cast("long").alias("year"),
        F.month(day).cast("long").alias("month"),
        F.dayofmonth(day).cast("long").alias("day"),
    )


def build_dim_time(spark: SparkSession) -> DataFrame:
    """Build ``dim_time`` with one row per second of the day."""
    second_of_day = F.col("id")
    hour, minute, second = temporal.time_parts(second_of_day)
    return spark.range(0, temporal.SECONDS_PER_DAY, numPartitions=1).select(
        temporal.time_key(second_of_day).alias("time_key"),
        temporal.clock_text(second_of_day * 1000).alias("time"),
        hour.alias("hour"),
        minute.alias("minute"),
        second.alias("second"),
    )


def load_dates(
    table: LoadTarget, first: date = FIRST_DAY, last: date = LAST_DAY
) -> None:
    """Append any missing days to a date dimension."""
    _append_missing(table, dates(table.spark, first, last), "date_key")


def load_times(table: LoadTarget) -> None:
    """Append any missing seconds to a time dimension."""
    _append_missing(table, build_dim_time(table.spark), "time_key")


def load_calendar(
    warehouse: Warehouse, first: date = FIRST_DAY, last: date = LAST_DAY
) -> None:
    """Load the date and time dimensions idempotently, appending only missing rows."""
    loads = [
        lambda: load_dates(warehouse.table("dim_date"), first, last),
        lambda: load_times(warehouse.table("dim_time")),
    ]
    run_concurrently(warehouse.spark, loads)


def _append_missing(table: LoadTarget, df: DataFrame, key: str) -> None:
    table.append_if_any(df.join(table.read_for_update(), key, "left_anti"))
