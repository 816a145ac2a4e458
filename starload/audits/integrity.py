"""Audits of key uniqueness and referential integrity, which Parquet does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.dimensions import DIMENSIONS, Dimension
from starload.functions.text import or_default
from starload.operators.lookup import lookup
from starload.schemas import FACT, UNKNOWN_KEY
from starload.sources.scratch import materialize
from starload.star import Star

FOREIGN_KEYS = tuple(name for name in FACT.names if name.endswith("_key"))


def key_usage(star: Star, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Count ``facts`` per ``foreign_key`` and ``key``; ``is_stored`` flags existing keys."""
    dimensions = {"date_key": dim_date, "time_key": dim_time}
    dimensions |= {dimension.key: star.stored(dimension) for dimension in DIMENSIONS}

    usage_df = star.facts.unpivot([], list(FOREIGN_KEYS), "foreign_key", "key")
    usage_df = usage_df.withColumn("is_stored", F.lit(False))
    for key, dim_df in dimensions.items():
        foreign_key = F.explode(
            F.lit([name for name in FOREIGN_KEYS if name.endswith(key)])
        )
        usage_df = usage_df.union(dim_df.select(foreign_key, key, F.lit(True)))
    return usage_df.groupBy("foreign_key", "key").agg(
        F.count_if(~F.col("is_stored")).alias("facts"),
        F.bool_or("is_stored").alias("is_stored"),
    )


def audit_foreign_keys(usage_df: DataFrame) -> DataFrame:
    """Count unknown, matched and dangling facts per foreign key from :func:`key_usage` output."""
    is_matched = _is_known() & F.col("is_stored")

    def count_facts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("facts")).otherwise(0))

    return usage_df.groupBy("foreign_key").agg(
        count_facts_where(~_is_known()).alias("unknown_facts"),
        count_facts_where(is_matched).alias("matched_facts"),
        count_facts_where(_is_dangling()).alias("dangling_facts"),
        F.count_if(_is_dangling()).alias("dangling_keys"),
        F.count_if(is_matched & (F.col("facts") == 0)).alias("unused_keys"),
    )


def dangling_facts(facts: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Return facts with a key missing from its dimension, listing those columns in ``dangling``."""
    dangling_keys_df = materialize(
        usage_df.where(_is_dangling()).select("foreign_key", "key")
    )
    affected_columns = dangling_keys_df.agg(F.collect_set("foreign_key")).first()[0]
    flagged_df = facts.withColumn("dangling", F.array().cast("array<string>"))
    for name in (name for name in FOREIGN_KEYS if name in affected_columns):
        keys_df = dangling_keys_df.where(
            F.col("foreign_key") == name
        ).withColumnRenamed("key", name)
        flagged_df = (
            lookup(flagged_df, keys_df, [name], drawn_from=facts)
            .withColumn("dangling", F.array_append("dangling", F.col("foreign_key")))
            .drop("foreign_key")
        )
    return flagged_df.withColumn("dangling", F.array_compact("dangling")).where(
        "size(dangling) > 0"
    )


def audit_dimensions(star: Star) -> DataFrame:
    """Count duplicate rows and key/member conflicts, returning one row per attribute dimension."""
    metrics_df = reduce(
        DataFrame.unionByName,
        (_audit_dimension(dim, star.stored(dim)) for dim in DIMENSIONS),
    )
    totals_df = metrics_df.groupBy("dimension").agg(
        *(or_default(F.sum(name), 0).alias(name) for name in metrics_df.columns[1:])
    )
    violation_count = (
        F.col("repeated_rows") + F.col("shared_keys") + F.col("split_members")
    )
    return totals_df.withColumn(
        "sound", (violation_count == 0) & (F.col("unknown_rows") == 1)
    )


def _audit_dimension(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
    """Return two partial rows of metrics: one aggregated by key and one by member."""
    key = F.col(dimension.key)
    member = F.struct(*dimension.member_columns)
    key_metrics = (
        dim_df.groupBy(key)
        .agg(
            (F.min(member) != F.max(member)).alias("is_shared"),
            F.count("*").alias("copies"),
        )
        .agg(
            F.count("*").alias("distinct_keys"),
            F.count_if("is_shared").alias("shared_keys"),
            F.sum(F.when(key == UNKNOWN_KEY, F.col("copies"))).alias("unknown_rows"),
            F.sum("copies").alias("row_count"),
        )
    )
    member_metrics = (
        dim_df.groupBy(*dimension.schema.names)
        .agg((F.count("*") - 1).alias("repeats"))
        .groupBy(*dimension.member_columns)
        .agg(
            (F.min(key) != F.max(key)).alias("is_split"),
            F.sum("repeats").alias("repeats"),
        )
        .agg(
            F.count("*").alias("distinct_members"),
            F.count_if("is_split").alias("split_members"),
            F.sum("repeats").alias("repeated_rows"),
        )
    )
    return key_metrics.unionByName(member_metrics, allowMissingColumns=True).select(
        F.lit(dimension.name).alias("dimension"),
        "row_count",
        "repeated_rows",
        "distinct_keys",
        "distinct_members",
        "shared_keys",
        "split_members",
        "unknown_rows",
    )


def _is_known() -> Column:
    return F.col("key") != UNKNOWN_KEY


def _is_dangling() -> Column:
    return _is_known() & ~F.col("is_stored")
