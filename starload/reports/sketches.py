"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import measures
from starload.functions.temporal import SECONDS_PER_HOUR
from starload.schemas import UNKNOWN_KEY
from starload.star import Star

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Maximum quantile rank error, as a fraction of the group size.
_RANK_ERROR = 0.0005
# A frequent-items sketch with n counters has a maximum count error of this factor * rows / n.
_FREQUENCY_ERROR_FACTOR = 3.5
# Fan-in of the two-stage merge: the number of per-task sketches combined by each first-stage task.
_SKETCHES_PER_MERGE = 512


def build_monthly_location_sketches(star: Star) -> DataFrame:
    """Count requests and build a HyperLogLog ``sketch`` of locations per department and month."""
    has_date_and_location = F.col("open_date").isNotNull() & (
        F.col("location_key") != UNKNOWN_KEY
    )
    month = F.month("open_date").cast("long").alias("open_month")
    return (
        star.with_attributes(star.facts.where(has_date_and_location), "department")
        .groupBy("department", measures.open_year(), month)
        .agg(
            measures.requests(),
            F.hll_sketch_agg("location_key", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_locations(sketches_df: DataFrame) -> DataFrame:
    """Estimate each department's monthly, yearly and overall distinct locations from sketches."""
    group_columns = ["department", "open_year", "open_month"]
    return sketches_df.groupingSets(
        [group_columns, group_columns[:2], group_columns[:1]], *group_columns
    ).agg(
        *measures.sum_measures("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("locations"),
    )


def estimate_resolution_quantiles(star: Star) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times in hours per neighborhood and year."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    quantile_seconds = F.percentile_approx(
        "elapsed_seconds", probabilities, math.ceil(1 / _RANK_ERROR)
    )
    hour_columns = [
        (quantile_seconds[index] / SECONDS_PER_HOUR).alias(f"p{percentile}_hours")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        star.with_attributes(measures.with_time_to_close(star.facts), "neighborhood")
        .groupBy("neighborhood", measures.open_year())
        .agg(F.count("*").alias("closed_requests"), *hour_columns)
    )


def estimate_frequent_problems(
    silver_df: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find (address, type) pairs that make up at least ``min_support`` of the rows, in one scan.

    Only one sketch per task is shuffled, not the pairs. Count error is at most ``min_support / 5``
    of the rows, so every qualifying pair is returned and none below ``min_support / 2``.
    """
    num_counters = math.ceil(_FREQUENCY_ERROR_FACTOR / (min_support / 5))
    threshold = min_support * 3 / 4
    problems_df = silver_df.dropna(subset=["location_street_name", "type"]).select(
        F.to_json(F.array("location_street_name", "type")).alias("problem"),
        F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge_group"),
    )
    sketches_df = problems_df.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(problem, {num_counters}) AS sketch"),
        F.count("*").alias("total_rows"),
    )
    # Without a grouping key, an empty partition would merge zero sketches, which fails in Spark.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        *measures.sum_measures("total_rows"),
    )
    # At most 2 / min_support pairs can each reach half of min_support, so this k covers them all.
    top_items = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    problem = F.from_json("item", "array<string>")
    return (
        merged_df.select(F.inline(top_items), "total_rows")
        .where(F.col("count") >= F.col("total_rows") * threshold)
        .select(
            problem[0].alias("location_street_name"),
            problem[1].alias("type"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
