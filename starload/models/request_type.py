"""Predict a request's type from its title.

The baseline is the most frequent type for the exact title. The model uses the baseline when that
type accounts for a majority of the title's cases. For unseen or ambiguous titles it falls back to
a naive Bayes classifier over the title's words, the channel and the month.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.text import words
from starload.models.store import ModelStore
from starload.operators.extremes import least_rows
from starload.operators.lookup import lookup
from starload.operators.numbering import with_sequence
from starload.sources.scratch import materialize, scratch_scope

_HASHED_TERMS = 2**13
_SMOOTHING = 0.01


@scratch_scope()
def train(cases: DataFrame, store: ModelStore) -> None:
    """Train on the cases with a type, aggregating identical examples into weighted rows."""
    counts = materialize(
        cases.where("type IS NOT NULL")
        .groupBy(
            "case_title",
            "source",
            F.trunc("open_date", "month").alias("open_date"),
            "type",
        )
        .agg(F.count("*").alias("cases"))
    )
    rarity = (-F.sum("cases")).alias("rarity")
    has_majority = (F.min("rarity") * 2 < F.sum("rarity")).alias("is_clear")
    by_title = counts.groupBy("case_title", F.col("type").alias("usual_type")).agg(
        rarity
    )
    titles = least_rows(
        by_title, ["case_title"], ["rarity", "usual_type"], has_majority
    )
    store.save_table("titles", titles.drop("rarity"))

    by_frequency = counts.groupBy("type").agg(rarity).orderBy("rarity", "type")
    types = store.save_table(
        "types", with_sequence(by_frequency, "label", after=-1).drop("rarity")
    )
    if types.count() > 1:
        hasher = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_HASHED_TERMS
        )
        pipeline = Pipeline(
            stages=[hasher, NaiveBayes(smoothing=_SMOOTHING, weightCol="cases")]
        )
        store.save_pipeline(pipeline.fit(_with_terms(lookup(counts, types, ["type"]))))


def score(cases: DataFrame, store: ModelStore) -> DataFrame:
    """Add the saved model's ``predicted_type`` and the ``baseline``."""
    types = store.load_table("types")
    most_frequent_type = types.where("label = 0").agg(F.max("type")).scalar()
    rows = lookup(
        cases, store.load_table("titles"), ["case_title"], nullable=["case_title"]
    )
    rows = rows.withColumn("baseline", F.coalesce("usual_type", most_frequent_type))

    prediction = F.col("baseline")
    if pipeline := store.load_pipeline():
        label_to_type = types.selectExpr(
            "CAST(label AS DOUBLE) AS prediction", "type AS guess"
        )
        rows = lookup(
            pipeline.transform(_with_terms(rows)), label_to_type, ["prediction"]
        )
        prediction = F.when(F.col("is_clear"), prediction).otherwise(F.col("guess"))
    return rows.select(*cases.columns, "baseline", prediction.alias("predicted_type"))


def quality(scored: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and the baseline on cases with a known type."""
    return (
        scored.withColumnRenamed("predicted_type", "model")
        .unpivot("type", ["model", "baseline"], "predictor", "suggestion")
        .groupBy("predictor")
        .agg(
            F.avg((F.col("suggestion") == F.col("type")).cast("double")).alias(
                "accuracy"
            )
        )
    )


def _with_terms(rows: DataFrame) -> DataFrame:
    context_terms = F.array(
        F.concat_ws("=", F.lit("source"), "source"),
        F.concat_ws("=", F.lit("month"), F.month("open_date")),
    )
    return rows.withColumn("terms", F.concat(words(F.col("case_title")), context_terms))
