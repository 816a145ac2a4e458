"""Top-N rankings of request types and addresses, and request type co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import measures
from starload.cases import has_case_id
from starload.functions.addresses import streets_in_order
from starload.operators.lookup import lookup
from starload.schemas import CASE_ID, UNKNOWN
from starload.sources.scratch import materialize
from starload.star import Star


def rank_top_types(star: Star, top_n: int = 5) -> DataFrame:
    """Rank each neighborhood's most frequent types. ``lift`` is local share over citywide share."""
    location_counts_df = (
        star.facts_with("type").groupBy("location_key", "type").agg(measures.requests())
    )
    counts_df = materialize(
        star.with_attributes(location_counts_df, "neighborhood", aggregated=True)
        .groupBy("neighborhood", "type")
        .agg(*measures.sum_measures("requests"))
    )
    city_total = counts_df.agg(F.sum("requests")).scalar()
    share = F.col("requests") / F.sum("requests").over(
        Window.partitionBy("neighborhood")
    )
    city_share = F.sum("requests").over(Window.partitionBy("type")) / city_total
    shares_df = counts_df.withColumns({"share": share, "lift": share / city_share})
    return _top_n_per_neighborhood(shares_df, top_n, F.desc("requests"), F.asc("type"))


def rank_top_addresses(star: Star, top_n: int = 10) -> DataFrame:
    """Rank each neighborhood's top addresses and intersections by distinct case count."""
    addresses_df = (
        star.facts_with("street_name1", "street_name2", "neighborhood")
        .where(F.col("street_name1") != UNKNOWN)
        .groupBy(
            "neighborhood",
            *streets_in_order(F.col("street_name1"), F.col("street_name2")),
        )
        .agg(
            F.count_distinct(F.when(has_case_id(), F.col(CASE_ID))).alias("cases"),
            measures.requests(),
            F.max("open_date").alias("last_opened"),
        )
    )
    return _top_n_per_neighborhood(
        addresses_df, top_n, F.desc("cases"), F.asc("street_a"), F.asc("street_b")
    )


def mine_type_associations(star: Star, min_baskets: int = 2) -> DataFrame:
    """Mine association rules between request types, with one basket per location and month.

    A basket is a set of types, so it stays small regardless of request volume. Identical baskets
    are aggregated before being exploded into pairs.
    """
    baskets_df = materialize(
        star.facts_with("type")
        .where(measures.is_located_problem())
        .groupBy("location_key", F.trunc("open_date", "month"))
        .agg(F.sort_array(F.collect_set("type")).alias("types"))
        .groupBy("types")
        .agg(F.count("*").alias("baskets"))
    )
    items_df = baskets_df.withColumn("type_a", F.explode("types"))
    support_df = materialize(
        items_df.groupBy("type_a").agg(F.sum("baskets").alias("with_a"))
    )
    pairs_df = (
        items_df.withColumn(
            "type_b", F.explode(F.array_remove("types", F.col("type_a")))
        )
        .groupBy("type_a", "type_b")
        .agg(*measures.sum_measures("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    pairs_df = lookup(
        lookup(pairs_df, support_df, ["type_a"]),
        support_df.toDF("type_b", "with_b"),
        ["type_b"],
    )
    confidence = F.col("baskets") / F.col("with_a")
    consequent_support = F.col("with_b") / baskets_df.agg(F.sum("baskets")).scalar()
    return pairs_df.select(
        "type_a",
        "type_b",
        "baskets",
        confidence.alias("confidence"),
        (confidence / consequent_support).alias("lift"),
    )


def _top_n_per_neighborhood(df: DataFrame, top_n: int, *order_by: Column) -> DataFrame:
    """Return the top N rows per neighborhood. Each task applies the limit before the shuffle."""
    position = F.row_number().over(
        Window.partitionBy("neighborhood").orderBy(*order_by)
    )
    top_df = df.withColumn("position", position).where(F.col("position") <= top_n)
    return top_df.select(
        "neighborhood", F.col("position").cast("long"), *df.columns[1:]
    )
