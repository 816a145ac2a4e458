"""Test generic operators against brute-force results on skewed data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starload.functions.geo import EARTH_RADIUS_METRES, point_in_degrees
from starload.operators import proximity, ties
from starload.operators.chains import resolve_chains
from starload.operators.components import with_component
from starload.operators.extremes import greatest_rows, least_rows
from starload.operators.lookup import lookup, prefilter_by_keys
from starload.operators.numbering import max_key, with_sequence
from starload.operators.ordered import OrderedGroups
from starload.operators.proximity import find_within_radius, find_nearest_within_radius
from starload.operators.quantiles import compute_exact_distribution
from starload.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys
from starload.operators.totals import with_group_totals
from starload.session import temporary_settings
from tests.building import make_df, values


def create_skewed_df(spark, num_rows=600):
    """Build a DataFrame where half the keys are 7, a sixth are null and the rest are unique."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN id END AS key"
    return spark.range(0, num_rows, numPartitions=12).selectExpr("id", key_expr)


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nullable", [[], ["key"]])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how, nullable):
    df = create_skewed_df(spark)
    dim_df = make_df(
        spark, "key long, label string", [(7, "hot"), (None, "none"), (11, "rare")]
    )
    condition = (
        df["key"].eqNullSafe(dim_df["key"]) if nullable else df["key"] == dim_df["key"]
    )
    expected_df = df.join(dim_df, condition, how).drop(dim_df["key"])
    actual_df = lookup(df, dim_df, ["key"], how, nullable=nullable)
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        dim_df = spark.range(600).selectExpr("id AS key", "-id AS label")
        assert (
            get_max_partition_size(
                lookup(create_skewed_df(spark), dim_df, ["key"]).where("label = -7")
            )
            <= 100
        )


def test_large_lookup_table_is_prefiltered_by_input_keys(spark):
    dim_df = spark.range(100_000).selectExpr("nullif(id, 0) AS key", "id AS label")
    df = make_df(spark, "key long", [(5,), (5,), (None,), (-1,)])
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert values(prefilter_by_keys(dim_df, df, ["key"]), "label") == [0, 5]
        assert values(lookup(df, dim_df, ["key"], nullable=["key"]), "label") == [
            None,
            0,
            5,
            5,
        ]


def test_sequence_preserves_sort_order_across_files(spark, as_if_large):
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "40"}):
        numbered_df = with_sequence(
            spark.range(300).orderBy(F.desc("id")), "number", after=2**40
        )
    assert values(numbered_df, "number", "id") == [
        (2**40 + 1 + n, 299 - n) for n in range(300)
    ]


def test_sequence_is_gapless_when_task_retries_reorder_rows(spark):
    def fail_once_and_shuffle(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is made up to be lost")

    flaky_df = spark.range(0, 90, numPartitions=3).mapInArrow(
        fail_once_and_shuffle, "id long"
    )
    numbered_df = with_sequence(flaky_df, "number", after=0)
    assert values(numbered_df, "number") == list(range(1, 91))
    assert values(numbered_df, "id") == list(range(90))
    assert values(numbered_df, "id", "number") == values(
        numbered_df.repartition(5), "id", "number"
    )


def test_sequence_handles_empty_input_and_max_key_defaults_to_zero(spark):
    assert with_sequence(spark.range(0), "number", after=3).collect() == []
    assert [max_key(spark.range(-1, end), "id") for end in (-1, 0, 9)] == [0, 0, 8]


def test_least_and_greatest_rows_return_full_rows_with_nulls_first(spark):
    df = make_df(
        spark, "key int, a string, b int", [(1, None, 9), (1, "z", None), (1, "é", 0)]
    )
    assert least_rows(df, ["key"], ["a", "b"]).collect() == [(1, None, 9)]
    assert greatest_rows(
        df, ["key"], ["a", "b"], F.count("*").alias("n")
    ).collect() == [(1, "é", 0, 3)]


def test_only_tied_rows_keep_tie_breakers(spark):
    df = create_skewed_df(spark).selectExpr("*", "id AS note")
    assert values(ties.nullify_unless_tied(df, ["key"], ["note"]), "id", "note") == [
        (row_id, row_id if key in (7, None) else None)
        for row_id, key in values(df, "id", "key")
    ]
    assert ties.nullify_unless_tied(df.limit(0), ["key"], ["note"]).collect() == []


def test_ties_exceeding_slot_count_cause_no_data_loss_or_duplicates(spark, monkeypatch):
    monkeypatch.setattr(ties, "_SLOTS", 4)
    df = spark.range(201).selectExpr("id DIV 2 AS key", "id AS note")
    assert values(ties.nullify_unless_tied(df, ["key"], ["note"]), "note") == list(
        range(201)
    )


def test_segmented_group_scans_match_brute_force(spark, as_if_large):
    df = create_skewed_df(spark).selectExpr(
        "*", "CASE WHEN id % 170 < 9 THEN id END AS value"
    )
    groups = OrderedGroups.of(df, ["key"], ["id"])
    assert groups.segmented.where("key = 7").select("_segment").distinct().count() > 1
    scanned = (
        groups.with_previous("previous", F.col("value"))
        .where(F.col("id") % 5 > 0)
        .with_following("following", F.col("value"))
        .with_total_before("total", F.col("value"))
    )

    all_rows = values(df, "id", "key", "value")
    expected = []
    for row_id, row_key, _ in (row for row in all_rows if row[0] % 5):
        non_null = [
            value for _, key, value in all_rows if key == row_key and value is not None
        ]
        previous = max((value for value in non_null if value < row_id), default=None)
        following = min(
            (value for value in non_null if value > row_id and value % 5), default=None
        )
        total = sum(value for value in non_null if value < row_id and value % 5)
        expected.append((row_id, previous, following, total))
    assert values(scanned.rows(), "id", "previous", "following", "total") == expected


def test_forward_and_backward_scans_share_one_sort_and_ignore_nulls(spark, capsys):
    rows = [
        (None, n, value)
        for n, value in enumerate([None, "a", None, None, "b", "b", None])
    ]
    groups = OrderedGroups.of(
        make_df(spark, "key int, n int, value string", rows), ["key"], ["n"]
    )
    value = F.col("value")
    scanned_df = (
        groups.with_previous("previous", value)
        .with_following("following", value)
        .rows()
    )
    following = [next_value for _, next_value in values(scanned_df, "n", "following")]
    assert following == ["a", "b", "b", "b", "b", None, None]
    scanned_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1


def test_group_of_exact_duplicates_is_segmented(spark, as_if_large):
    duplicates_df = spark.range(0, 300, numPartitions=6).selectExpr(
        "1 AS key", "2 AS value"
    )
    groups = OrderedGroups.of(duplicates_df, ["key"], ["value"])
    assert groups.segmented.select("_segment").distinct().count() == 3
    assert values(groups.with_total_before("n", F.lit(1)).rows(), "n") == list(
        range(300)
    )


def test_exact_quantiles_match_numpy(spark, as_if_large):
    df = create_skewed_df(spark, 200).selectExpr(
        "key", "nullif(id * id % 37, 1) AS value"
    )
    groups = defaultdict(list)
    for key, value in df.where("value IS NOT NULL").collect():
        groups[key].append(value)
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9}
    actual = {
        row.key: row[1:]
        for row in compute_exact_distribution(df, ["key"], "value", quantiles).collect()
    }
    assert actual == {
        key: pytest.approx(
            (len(group), np.mean(group), *np.quantile(group, [0, 0.5, 0.9]), max(group))
        )
        for key, group in groups.items()
    }


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark, as_if_large):
    ids = random.Random(1).sample(range(-(2**61), 2**61), 420)
    chain = ids[:300]
    star = ids[300:380]
    pairs = ids[380:410]
    isolated = ids[410:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    edges += [(dst, src) for src, dst in edges[::7]]

    nodes_df = make_df(spark, "node long", [(node,) for node in ids])
    labelled_df = with_component(
        nodes_df, "node", make_df(spark, "one long, other long", edges)
    )
    actual_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = [chain, star, *zip(pairs[::2], pairs[1::2]), *zip(isolated)]
    assert values(actual_df, "nodes") == sorted(map(sorted, expected))


def test_nodes_with_only_self_loops_are_singleton_components(spark):
    self_loops_df = spark.range(3).selectExpr("id AS one", "id AS other")
    assert values(with_component(spark.range(3), "id", self_loops_df), "component") == [
        0,
        1,
        2,
    ]


def test_resolve_chains_handles_long_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 103), (200, 200)]
    resolved_df = resolve_chains(make_df(spark, "node long, next long", chain + cycles))
    expected = [(n, 70, 70 - n) for n in range(70)] + [
        (n, None, None) for n, _ in cycles
    ]
    assert values(resolved_df, "node", "end", "hops") == expected


def distance_in_metres(point_a, point_b):
    def to_cartesian(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_METRES
        * math.asin(math.dist(to_cartesian(*point_a), to_cartesian(*point_b)) / 2)
    )


def create_points_df(spark, points, name):
    rows = [(index, *point) for index, point in enumerate(points)]
    coords_df = make_df(spark, "number long, latitude double, longitude double", rows)
    return coords_df.select(
        F.col("number").alias(f"{name}_no"), point_in_degrees().alias(name)
    )


def test_radius_search_matches_brute_force_including_pole_and_antimeridian(spark):
    jitter = random.Random(2).uniform
    points = [(44 + jitter(0, 0.002), -52 + jitter(0, 0.002)) for _ in range(40)]
    points += [(90 - jitter(0, 0.001), jitter(-180, 180)) for _ in range(20)]
    points += [
        (jitter(0, 0.0005), sign * (180 - jitter(0, 0.0005))) for sign in (1, -1) * 10
    ]
    points += [(45 + jitter(0, 0.0008), -52 + jitter(0, 0.001)) for _ in range(400)]
    matches = find_within_radius(
        create_points_df(spark, points, "point"),
        create_points_df(spark, points, "near_point"),
        50,
    )
    pairs_df = matches.reached.join(matches.members, "group")
    assert values(pairs_df, "point_no", "near_point_no") == [
        (a, b)
        for a, point_a in enumerate(points)
        for b, point_b in enumerate(points)
        if distance_in_metres(point_a, point_b) <= 50
    ]


def test_finds_nearest_neighbor_from_inside_and_outside_dense_cluster(spark):
    jitter = random.Random(3).uniform
    targets = [(44 + jitter(0, 0.0004), -52 + jitter(0, 0.0004)) for _ in range(5_000)]
    probes = [targets[17], *((44 + 1e-5 * 1.3**step, -52.0) for step in range(28))]
    nearest_df = find_nearest_within_radius(
        create_points_df(spark, probes, "point"),
        create_points_df(spark, targets, "near_point"),
        "near_point_no",
        500,
    )
    expected_nearest = [
        min((distance_in_metres(probe, point), n) for n, point in enumerate(targets))
        for probe in probes
    ]
    assert values(nearest_df, "point_no", "near_point_no", "distance_m") == [
        (
            (n, target, pytest.approx(metres, abs=1e-6))
            if metres <= 500
            else (n, None, None)
        )
        for n, (metres, target) in enumerate(expected_nearest)
    ]


@pytest.mark.parametrize("search", ["cover", "nearest"])
def test_proximity_join_size_grows_subquadratically_in_dense_cluster(
    spark, monkeypatch, search
):
    join_row_counts = []

    def counting_lookup(df, table, on, how):
        joined_df = lookup(df, table, on, how)
        join_row_counts[-1] += joined_df.count() if how == "inner" else 0
        return joined_df

    monkeypatch.setattr(proximity, "lookup", counting_lookup)
    jitter = random.Random(4).uniform
    for num_points in (500, 2_000):
        join_row_counts.append(0)
        cluster = [
            (44 + jitter(0, 0.0002), -52 + jitter(0, 0.0003)) for _ in range(num_points)
        ]
        targets_df = create_points_df(spark, cluster, "near_point")
        if search == "cover":
            find_within_radius(
                create_points_df(spark, cluster, "point"), targets_df, 50
            )
        else:
            shifted = [
                (latitude + 0.0027, longitude) for latitude, longitude in cluster
            ]
            find_nearest_within_radius(
                create_points_df(spark, shifted, "point"),
                targets_df,
                "near_point_no",
                500,
            )
    assert (
        join_row_counts[1] < 8 * join_row_counts[0]
        and join_row_counts[1] < 2_000**2 / 10
    )


def test_skew_handling_supports_many_hot_keys(spark, as_if_large):
    df = spark.range(60_000).selectExpr("if(id < 45000, id % 1500, id) AS key")
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "30"}):
        hot_df, regular_df = HotKeys.find(df, ["key"]).split(df)
        dim_df = spark.range(60_000).selectExpr("id AS key", "2 * id AS twice")
        assert lookup(df, dim_df, ["key"]).where("twice = 2 * key").count() == 60_000
    assert hot_df.where("key < 1500").count() == 45_000 and regular_df.count() > 14_900


def test_group_totals_cover_all_rows_for_hot_regular_and_null_keys(spark, as_if_large):
    df = create_skewed_df(spark)
    groups = defaultdict(list)
    for row_id, key in values(df, "id", "key"):
        groups[key].append(row_id)
    actual_df = with_group_totals(df, ["key"], size=F.count("*"), least=F.min("id"))
    expected = [(row_id, len(ids), ids[0]) for ids in groups.values() for row_id in ids]
    assert values(actual_df, "id", "size", "least") == sorted(expected)
