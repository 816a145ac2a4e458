"""Run the models on a snapshot folder, saving each model and its metrics to scratch space."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starload.models import forecast, holdout, topics
from starload.models.store import ModelStore
from starload.sources.snapshot import Snapshot, output_path

HELD_OUT_SINCE = date(2025, 7, 1)
FIRST_FORECAST_DAY = date(2023, 12, 4)


def predict_overdue(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent case's overdue risk from its intake features."""
    return holdout.overdue_risks(
        Snapshot(spark, folder).silver(), _store(spark), HELD_OUT_SINCE
    )


def predict_resolution_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent case's resolution time in hours from its intake features."""
    return holdout.resolution_hours(
        Snapshot(spark, folder).silver(), _store(spark), HELD_OUT_SINCE
    )


def predict_request_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the type of each recent or unclassified case from its title."""
    return holdout.request_types(
        Snapshot(spark, folder).silver(), _store(spark), HELD_OUT_SINCE
    )


def forecast_daily_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return four weeks of forecast and actual daily request counts per department."""
    star = Snapshot(spark, folder).star()
    return forecast.build_and_store_forecast(star, _store(spark), FIRST_FORECAST_DAY)


def closure_note_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each closed request with the topic of its closure note."""
    return topics.tag_closed_requests(Snapshot(spark, folder).facts(), _store(spark))


def _store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, output_path(spark, "model"))
