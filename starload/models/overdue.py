"""Predict at intake the risk that a request will become overdue.

The model is a ridge logistic regression. The baseline is the overdue rate of the request's type.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.models import intake
from starload.models.store import ModelStore
from starload.sources.scratch import scratch_scope

# Precision of the prior on each category's coefficient. Rare categories shrink toward zero.
_PRIOR_PRECISION = 2.0
_RISK_DECIMALS = 5


@scratch_scope()
def train(cases: DataFrame, store: ModelStore) -> None:
    """Train on the cases with a non-null ``overdue`` label."""
    labelled = cases.where("overdue IS NOT NULL")
    store.save_table("baselines", intake.compute_baselines(labelled, _overdue_rate))
    examples = intake.weighted_examples(
        labelled, F.col("overdue").cast("int"), by_label=True
    )
    count, has_both_labels = examples.agg(
        F.sum("cases"), F.min("label") < F.max("label")
    ).first()
    if has_both_labels:
        regression = LogisticRegression(
            regParam=_PRIOR_PRECISION / count, **intake.FIT_OPTIONS
        )
        store.save_pipeline(
            Pipeline(stages=[intake.feature_hasher(), regression]).fit(examples)
        )


def score(cases: DataFrame, store: ModelStore) -> DataFrame:
    """Add the saved model's predicted ``risk`` and the ``baseline``."""
    rows = intake.with_baseline(cases, store.load_table("baselines"), untrained=0.5)
    pipeline = store.load_pipeline()
    if pipeline is None:
        return rows.withColumn("risk", F.col("baseline"))
    scored = pipeline.transform(intake.with_features(rows))
    return scored.select(
        *rows.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and the baseline from label counts per risk bucket."""
    buckets = (
        scored.where("overdue IS NOT NULL")
        .withColumnRenamed("risk", "model")
        .unpivot("overdue", ["model", "baseline"], "predictor", "risk")
        .groupBy("predictor", F.round("risk", _RISK_DECIMALS).alias("risk"))
        .agg(
            F.count_if("overdue").cast("double").alias("late"),
            F.count_if(~F.col("overdue")).cast("double").alias("timely"),
        )
    )
    cumulative_negatives = F.sum("timely").over(
        Window.partitionBy("predictor").orderBy("risk")
    )
    ranked = buckets.withColumn("outranked", cumulative_negatives - F.col("timely") / 2)
    auc = F.try_divide(
        F.sum(F.col("late") * F.col("outranked")), F.sum("late") * F.sum("timely")
    )
    return ranked.groupBy("predictor").agg(auc.alias("area_under_roc"))


def _overdue_rate(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.avg(F.col("overdue").cast("int")).alias("baseline")
    )
