"""Intake-time features and outcome labels for cases.

Features come only from the ``INTAKE_COLUMNS`` of a case's first version. Labels, status, closure
notes and audit timestamps are excluded to prevent target leakage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.cases import first_versions, event_timestamp, version_order
from starload.functions.temporal import SECONDS_PER_HOUR, epoch_seconds
from starload.functions.text import or_default
from starload.operators.lookup import lookup
from starload.schemas import NOT_AVAILABLE
from starload.sources.scratch import materialize
from starload.sources.silver import as_typed

INTAKE_COLUMNS = (
    "open_date",
    "sla_target_date",
    "case_title",
    "type",
    "department",
    "neighborhood",
    "source",
)

# Without standardization the penalty is the same for every category, so rare ones shrink most.
FIT_OPTIONS = {
    "weightCol": "cases",
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-4,
}

_CATEGORIES = ("type", "department", "neighborhood", "source")
_FEATURES = [f"feature_{name}" for name in (*_CATEGORIES, "weekday", "target")]
_HASHED_FEATURES = 2**13


def cases_with_outcomes(silver: DataFrame) -> DataFrame:
    """Return one row per case with intake columns and latest ``overdue`` and ``actual_hours``."""
    seconds = epoch_seconds(event_timestamp("closed")) - epoch_seconds(
        event_timestamp("open")
    )
    label = F.col("on_time")
    outcome = F.struct(
        *version_order(["on_time"]),
        F.when(label.isin("OVERDUE", "ONTIME"), label == "OVERDUE").alias("overdue"),
        F.when(seconds >= 0, seconds / SECONDS_PER_HOUR).alias("actual_hours"),
    )
    cases = first_versions(as_typed(silver), INTAKE_COLUMNS, last=F.max(outcome))
    return cases.select("*", "last.overdue", "last.actual_hours").drop("last")


def with_features(cases: DataFrame) -> DataFrame:
    """Add the categorical features, treating missing values as their own category."""
    sla_days = F.datediff("sla_target_date", "open_date")
    values = [
        *(F.col(name) for name in _CATEGORIES),
        F.weekday("open_date").cast("string"),
        F.when(sla_days > 365, "distant").when(sla_days.isNotNull(), "set"),
    ]
    return cases.withColumns(
        {
            name: or_default(value, NOT_AVAILABLE)
            for name, value in zip(_FEATURES, values)
        }
    )


def weighted_examples(cases: DataFrame, label: Column, by_label: bool) -> DataFrame:
    """Return one row per feature combination with its mean ``label`` and count of ``cases``.

    A linear model gets the same fit from these weighted rows as from individual cases, so the cost
    of an iteration does not grow with the data. Set ``by_label`` for classifiers, which need a
    separate row per class.
    """
    groups = with_features(cases).groupBy(*_FEATURES, *([label] if by_label else []))
    examples = groups.agg(F.avg(label).alias("label"), F.count("*").alias("cases"))
    return materialize(examples.select(*_FEATURES, "label", "cases"))


def feature_hasher() -> FeatureHasher:
    """Create the feature hasher. Hashing avoids an indexing pass and handles unseen categories."""
    return FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )


def compute_baselines(
    train_df: DataFrame, agg_fn: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Compute a ``baseline`` per type, plus a global one in a row flagged ``is_overall``.

    ``agg_fn`` takes a DataFrame and the columns to group by.
    """
    is_overall = F.col("is_overall")
    exploded = train_df.withColumn("is_overall", F.explode(F.lit([False, True])))
    keys = ["is_overall", "type"]
    grouped = agg_fn(
        exploded.withColumn("type", F.when(~is_overall, F.col("type"))), keys
    )
    return grouped.select(*keys, "baseline")


def with_baseline(
    cases: DataFrame, baselines: DataFrame, untrained: float
) -> DataFrame:
    """Add the per-type ``baseline``, falling back to the global one and then to ``untrained``."""
    overall = baselines.where("is_overall").agg(F.max("baseline")).scalar()
    by_type = baselines.where("NOT is_overall").drop("is_overall")
    joined = lookup(cases, by_type, ["type"], nullable=["type"])
    return joined.withColumn(
        "baseline", F.coalesce("baseline", overall, F.lit(untrained))
    )
