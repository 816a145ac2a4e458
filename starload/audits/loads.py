"""Load audits: row counts, arrival lag and silver-to-fact reconciliation."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.audits.integrity import FOREIGN_KEYS
from starload.cases import has_case_id, last_versions, event_timestamp
from starload.functions.temporal import utc_date
from starload.operators.extremes import least_rows
from starload.schemas import CASE_ID, STAGED_AT
from starload.sources.silver import as_typed
from starload.sources.warehouse import GOLD_TABLES, Warehouse


def audit_load(load_fn: Callable[[], DataFrame], warehouse: Warehouse) -> DataFrame:
    """Run ``load_fn``, which must return the appended facts, and report metrics per gold table.

    Reports row counts before and after the load, and the distinct key count and maximum key after
    it. ``used_keys`` is the number of a dimension's keys referenced by the appended facts.
    """
    counts_before = {
        name: warehouse.table(name).read_or_empty().count() for name in GOLD_TABLES
    }
    appended_df = load_fn()

    def compute_table_metrics(name: str) -> DataFrame:
        table_df = warehouse.table(name).read()
        key = table_df.columns[0]
        foreign_keys = [fk for fk in FOREIGN_KEYS if fk.endswith(key)]
        keys_df = table_df.select(key, F.lit(1).alias("rows"))
        if foreign_keys:
            keys_df = keys_df.union(
                appended_df.select(F.explode(F.array(*foreign_keys)), F.lit(0))
            )
        is_used = (F.min("rows") == 0).alias("is_used")
        key_counts = (
            keys_df.groupBy(key)
            .agg(F.sum("rows").alias("stored"), is_used)
            .where("stored > 0")
        )
        return key_counts.agg(
            F.lit(warehouse.target(name)).alias("table_name"),
            F.lit(counts_before[name]).cast("long").alias("rows_before"),
            F.coalesce(F.sum("stored"), F.lit(0)).alias("rows_after"),
            F.count(key).alias("distinct_keys"),
            F.max(key).alias("largest_key"),
            F.when(F.lit(bool(foreign_keys)), F.count_if("is_used")).alias("used_keys"),
        )

    return reduce(DataFrame.union, map(compute_table_metrics, GOLD_TABLES))


def reconcile(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per case in either table, with its row count in each and a ``finding``.

    A case in both is ``current`` if any of its facts matches its latest version, else ``outdated``.
    Grouping the union by case and state finds matches without a join, so a case with many facts
    does not cause skew.
    """
    state_columns = ["open_date", "close_date", "status", "on_time"]
    latest_df = last_versions(
        as_typed(silver),
        ["open_date", "closed_date", "closed_time", "case_status", "on_time"],
        silver_rows=F.count("*"),
    ).withColumns(
        {"close_date": event_timestamp("closed"), "status": F.col("case_status")}
    )
    union_df = latest_df.selectExpr(
        CASE_ID, *state_columns, "silver_rows", "0 AS fact_rows"
    ).union(facts.where(has_case_id()).selectExpr(CASE_ID, *state_columns, "0", "1"))

    totals = [F.sum(name).alias(name) for name in ("silver_rows", "fact_rows")]
    in_silver = F.col("silver_rows") > 0
    in_facts = F.col("fact_rows") > 0
    cases_df = (
        union_df.groupBy(CASE_ID, *state_columns)
        .agg(*totals)
        .groupBy(CASE_ID)
        .agg(*totals, F.bool_or(in_silver & in_facts).alias("agrees"))
    )
    finding = (
        F.when(~in_facts, "only_silver")
        .when(~in_silver, "only_fact")
        .when(F.col("agrees"), "current")
        .otherwise("outdated")
    )
    return cases_df.select(
        CASE_ID, "silver_rows", "fact_rows", finding.alias("finding")
    )


def summarize_daily_loads(silver: DataFrame, allowed_lag_days: int = 2) -> DataFrame:
    """Return row counts, case counts and the arrival lag of new cases per UTC load date."""
    typed_df = as_typed(silver).withColumn("load_date", utc_date(F.col(STAGED_AT)))
    daily_df = least_rows(
        typed_df,
        [CASE_ID, "load_date"],
        [STAGED_AT, "open_date"],
        F.count("*").alias("row_count"),
    )
    # Each case has one row per load date at this point, regardless of its version count.
    first_load_date = F.min("load_date").over(Window.partitionBy(CASE_ID))
    daily_df = daily_df.withColumn(
        "is_new", has_case_id() & (F.col("load_date") == first_load_date)
    )
    lag_days = F.when(F.col("is_new"), F.datediff("load_date", "open_date"))
    return daily_df.groupBy("load_date").agg(
        F.sum("row_count").alias("row_count"),
        F.count_if(has_case_id()).alias("cases"),
        F.count_if("is_new").alias("new_cases"),
        F.count_if(lag_days > allowed_lag_days).alias("late_cases"),
        F.max(lag_days).cast("long").alias("max_lag_days"),
    )
