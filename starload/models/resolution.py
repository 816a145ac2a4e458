"""Predict at intake how many hours a request will take to resolve.

The baseline is the median for the request's type. The model is a ridge regression on log-scale
residuals that learns multiplicative adjustments for channel, neighborhood and weekday.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.models import intake
from starload.models.store import ModelStore
from starload.operators.quantiles import compute_exact_distribution
from starload.sources.scratch import scratch_scope

# Regularization strength: a category with this many cases has its effect shrunk by half.
_PRIOR_CASES = 15.0
# Clip residuals (in log hours) to limit the influence of outliers, such as cases open for years.
_MAX_RESIDUAL = 2.0


@scratch_scope()
def train(cases: DataFrame, store: ModelStore) -> None:
    """Train on the cases with non-null ``actual_hours``."""
    closed = cases.where("actual_hours IS NOT NULL")
    baselines = store.save_table(
        "baselines", intake.compute_baselines(closed, _median_hours)
    )
    residual = F.log1p("actual_hours") - F.log1p("baseline")
    clipped = F.least(F.greatest(residual, F.lit(-_MAX_RESIDUAL)), F.lit(_MAX_RESIDUAL))
    rows = intake.with_baseline(closed, baselines, untrained=0.0)
    examples = intake.weighted_examples(rows, clipped, by_label=False)
    if count := examples.agg(F.sum("cases")).first()[0]:
        regression = LinearRegression(
            regParam=_PRIOR_CASES / count, **intake.FIT_OPTIONS
        )
        store.save_pipeline(
            Pipeline(stages=[intake.feature_hasher(), regression]).fit(examples)
        )


def score(cases: DataFrame, store: ModelStore) -> DataFrame:
    """Add the saved model's ``predicted_hours`` and the ``baseline``."""
    rows = intake.with_baseline(cases, store.load_table("baselines"), untrained=0.0)
    pipeline = store.load_pipeline()
    if pipeline is None:
        return rows.withColumn("predicted_hours", F.col("baseline"))
    hours = F.greatest(F.expm1(F.log1p("baseline") + F.col("prediction")), F.lit(0.0))
    scored = pipeline.transform(intake.with_features(rows))
    return scored.select(*rows.columns, hours.alias("predicted_hours"))


def quality(scored: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ln(1 + hours) for the model and the baseline."""
    return (
        scored.withColumnRenamed("predicted_hours", "model")
        .unpivot("actual_hours", ["model", "baseline"], "predictor", "hours")
        .groupBy("predictor")
        .agg(
            F.avg(F.abs(F.log1p("hours") - F.log1p("actual_hours"))).alias("log_error")
        )
    )


def _median_hours(rows: DataFrame, keys: list[str]) -> DataFrame:
    return compute_exact_distribution(rows, keys, "actual_hours", {"baseline": 0.5})
