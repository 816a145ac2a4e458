"""Train a model on cases opened before a cutoff date and score the held-out cases."""

from __future__ import annotations

from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.cases import first_versions
from starload.models import intake, overdue, request_type, resolution
from starload.models.store import ModelStore
from starload.schemas import CASE_ID
from starload.sources.scratch import materialize
from starload.sources.silver import as_typed


def overdue_risks(silver: DataFrame, store: ModelStore, since: date) -> DataFrame:
    """Return the ``risk`` and actual ``overdue`` label for cases opened on or after ``since``."""
    scored = _train_and_score(overdue, *_split_by_date(silver, since), store)
    return scored.select(CASE_ID, "overdue", "risk")


def resolution_hours(silver: DataFrame, store: ModelStore, since: date) -> DataFrame:
    """Return ``predicted_hours`` and ``actual_hours`` for cases opened on or after ``since``."""
    scored = _train_and_score(resolution, *_split_by_date(silver, since), store)
    return scored.select(CASE_ID, "actual_hours", "predicted_hours")


def request_types(silver: DataFrame, store: ModelStore, since: date) -> DataFrame:
    """Return ``predicted_type`` for cases opened on or after ``since``, or with no date or type."""
    cases = materialize(
        first_versions(as_typed(silver), ["open_date", "case_title", "source", "type"])
    )
    is_train = (
        (F.col("open_date") < F.lit(since)) & F.col("type").isNotNull()
    ).eqNullSafe(True)
    scored = _train_and_score(
        request_type, cases.where(is_train), cases.where(~is_train), store
    )
    return scored.select(CASE_ID, "case_title", "type", "predicted_type")


def _split_by_date(silver: DataFrame, since: date) -> tuple[DataFrame, DataFrame]:
    cases = materialize(intake.cases_with_outcomes(silver))
    is_train = F.col("open_date") < F.lit(since)
    return cases.where(is_train), cases.where(~is_train)


def _train_and_score(
    model: ModuleType, train_df: DataFrame, holdout_df: DataFrame, store: ModelStore
) -> DataFrame:
    """Train the model, score the holdout set with the saved model, and save its metrics."""
    model.train(train_df, store)
    scored = model.score(holdout_df, store)
    store.save_quality(model.quality(scored))
    return scored
