"""Column profiling for raw extracts and data quality rules for silver rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.cases import event_timestamp
from starload.functions.geo import has_usable_point
from starload.functions.text import or_default, trimmed
from starload.plans.calendar import in_calendar
from starload.schemas import CASE_ID, SILVER_DATETIME_PREFIXES
from starload.sources.silver import as_typed


def profile(df: DataFrame) -> DataFrame:
    """Return one row per string column with null and blank counts and trimmed-value statistics.

    All columns are profiled in one scan. Grouping by column and value distributes each column
    across all tasks, and yields both the exact distinct count and the most frequent value.
    """
    columns = df.columns
    unpivoted_df = df.unpivot([], columns, "column_name", "value").select(
        "column_name",
        trimmed(F.col("value")).alias("value"),
        F.lit(1).alias("occurrences"),
    )
    placeholder_df = df.sparkSession.range(1).select(
        F.explode(F.lit(columns)), F.lit(None), F.lit(0)
    )
    value_counts = (
        unpivoted_df.union(placeholder_df)
        .groupBy("column_name", "value")
        .agg(F.sum("occurrences").alias("occurrences"))
    )

    value = F.col("value")
    occurrences = F.col("occurrences")
    is_non_blank = value != ""
    most_frequent = F.min(F.when(is_non_blank, F.struct(-occurrences, value)))
    return value_counts.groupBy("column_name").agg(
        F.sum(occurrences).alias("row_count"),
        or_default(F.sum(F.when(value.isNull(), occurrences)), 0).alias("null_values"),
        or_default(F.sum(F.when(~is_non_blank, occurrences)), 0).alias("blank_values"),
        F.count_if(is_non_blank).alias("distinct_values"),
        F.max(F.when(is_non_blank, F.length(value))).cast("long").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        or_default(F.max(F.when(is_non_blank, occurrences)), 0).alias("top_count"),
    )


def quality_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a typed silver row violates it."""
    opened_at, due_at, closed_at = (
        event_timestamp(prefix) for prefix in SILVER_DATETIME_PREFIXES
    )
    status = F.col("case_status")
    sla_label = F.col("on_time")
    has_closed_date = F.col("closed_date").isNotNull()
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    dates = [F.col(f"{prefix}_date") for prefix in SILVER_DATETIME_PREFIXES]
    return {
        "blank_id": trimmed(F.col(CASE_ID)) == "",
        "no_open_date": F.col("open_date").isNull(),
        "outside_calendar": reduce(or_, (~in_calendar(date) for date in dates)),
        "closed_before_open": closed_at < opened_at,
        "status_conflict": F.when(has_closed_date, status == "OPEN").otherwise(
            status == "CLOSED"
        ),
        "label_conflict": F.when(closed_at > due_at, sla_label == "ONTIME").when(
            closed_at <= due_at, sla_label == "OVERDUE"
        ),
        "no_point": ~has_coordinates,
        "bad_point": has_coordinates & ~has_usable_point(),
    }


def offending_rows(silver: DataFrame) -> DataFrame:
    """Return typed silver rows that violate any rule, with the rule names in ``broken_rules``."""
    rules = quality_rules()
    violations = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in rules.items()))
    )
    return (
        as_typed(silver)
        .where(reduce(or_, rules.values()))
        .withColumn("broken_rules", violations)
    )


def count_rule_violations(silver: DataFrame) -> DataFrame:
    """Return one row per rule with the count and share of silver rows that violate it."""
    rules = quality_rules()
    counts = as_typed(silver).agg(
        F.count("*").alias("total"),
        *(F.count_if(predicate).alias(name) for name, predicate in rules.items()),
    )
    return counts.unpivot("total", list(rules), "rule", "violations").select(
        "rule", "violations", F.try_divide("violations", "total").alias("share")
    )
