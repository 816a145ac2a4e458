"""Distribution drift between a new extract and the existing cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.cases import last_versions, project_versions
from starload.plans import cleaning
from starload.sources.scratch import materialize

# Source columns for the dimension members.
WATCHED_COLUMNS = (
    *("case_title", "subject", "reason", "type", "queue", "department"),
    *("neighborhood", "location_street_name", "location_zipcode", "source"),
)


def extract_drift(
    bronze: DataFrame, silver: DataFrame, columns: Sequence[str] = WATCHED_COLUMNS
) -> DataFrame:
    """Compare the cleaned extract to the latest case versions using :func:`compute_value_drift`."""
    incoming_df = cleaning.build_silver_rows(cleaning.validate_bronze(bronze))
    baseline_df = last_versions(project_versions(silver, columns), columns)
    return compute_value_drift(baseline_df, incoming_df, columns)


def compute_value_drift(
    baseline_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row of drift metrics per column, treating null as a regular value.

    ``new_values`` and ``new_rows`` count the values found only in the incoming data and their rows.
    ``absent_values`` counts values found only in the baseline, so a renamed label is both new and
    absent. ``distance`` is the total variation distance (0 to 1): the fraction of rows that would
    have to change for the distributions to match. ``top_value`` is the value whose share changed
    most, from ``known_share`` to ``incoming_share``. These last four are null if either input is
    empty.
    """

    def unpivot_values(df: DataFrame, is_baseline: bool) -> DataFrame:
        unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
        return unpivoted_df.withColumn("known", F.lit(int(is_baseline)))

    value_counts = materialize(
        unpivot_values(baseline_df, True)
        .union(unpivot_values(incoming_df, False))
        .groupBy("column_name", "value")
        .agg(F.sum("known").alias("known"), F.sum(1 - F.col("known")).alias("incoming"))
    )
    first_column_counts = value_counts.where(F.col("column_name") == columns[0])
    totals = first_column_counts.agg(F.sum("known"), F.sum("incoming")).first()
    baseline_total, incoming_total = (
        F.lit(n or None).cast("decimal(18, 0)") for n in totals
    )

    baseline_count = F.col("known")
    incoming_count = F.col("incoming")
    # Cross-multiply to compare shares without rounding error.
    delta = F.abs(baseline_count * incoming_total - incoming_count * baseline_total)
    top_change = F.min(
        F.when(delta.isNotNull(), F.struct(-delta, "value", "known", "incoming"))
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.when(
            F.lit(all(totals)), numerator.cast("double") / denominator.cast("double")
        )

    column_names_df = baseline_df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns)))
    )
    return (
        value_counts.unionByName(
            column_names_df.toDF("column_name"), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.count_if(baseline_count == 0).alias("new_values"),
            F.sum(F.when(baseline_count == 0, incoming_count).otherwise(0)).alias(
                "new_rows"
            ),
            F.count_if(incoming_count == 0).alias("absent_values"),
            safe_divide(F.sum(delta), 2 * baseline_total * incoming_total).alias(
                "distance"
            ),
            top_change["value"].alias("top_value"),
            safe_divide(top_change["known"], baseline_total).alias("known_share"),
            safe_divide(top_change["incoming"], incoming_total).alias("incoming_share"),
        )
    )
