import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm.quality import fit_importance, gumbel_top_k
from starload.llm.queries import quality_selection
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs,
    max_partition_size,
    make_edge_case_docs,
    random_words,
    read_table_rows,
)


def test_weights_account_for_word_order_and_repetition(spark):
    rng = random.Random(5)
    ordered = [
        " ".join(f"w{n % 40}" for n in range(start, start + 60)) for start in range(300)
    ]
    randomized = [" ".join(random_words(rng, 60, 40)) for _ in range(290)]
    repetitive = [f"w{n} " * 60 for n in range(10)]
    raw = make_docs(spark, ordered + randomized + repetitive)
    weighted = fit_importance(make_docs(spark, ordered[:100]), raw, bits=12).weigh(raw)
    assert values(gumbel_top_k(weighted, 300).where("selected"), "doc_id") == list(
        range(300)
    )


def test_sampling_is_proportional_to_weight_and_reproducible(spark):
    is_high_weight = F.col("doc_id") % 2 == 0
    weighted = spark.range(40_000).toDF("doc_id")
    weighted = weighted.withColumn(
        "log_weight", F.when(is_high_weight, math.log(3)).otherwise(0.0)
    )

    def sample_ids(df, seed):
        return values(gumbel_top_k(df, 1_000, seed).where("selected"), "doc_id")

    selected_ids = sample_ids(weighted, seed=1)
    assert len(selected_ids) == 1_000
    assert np.mean([doc_id % 2 == 0 for doc_id in selected_ids]) == pytest.approx(
        0.75, abs=0.04
    )
    assert (
        selected_ids
        == sample_ids(weighted.repartition(5), seed=1)
        != sample_ids(weighted, seed=2)
    )


def test_ranks_edge_case_rows_and_selects_exactly_k(spark):
    docs = make_edge_case_docs(spark)
    empty_docs = make_docs(spark, [])
    ranked = gumbel_top_k(
        fit_importance(docs.where("doc_id = 8"), docs).weigh(docs), k=5
    )
    assert values(ranked, "rank", "selected") == [
        (n + 1, n < 5) for n in range(len(EDGE_CASE_ROWS))
    ]
    assert (
        values(ranked.where("doc_id <= 3"), "n_words", "log_weight") == [(0, 0.0)] * 3
    )

    empty_target_model = fit_importance(empty_docs, docs)
    assert empty_target_model.log_ratios == pytest.approx(0)
    assert gumbel_top_k(
        fit_importance(empty_docs, empty_docs).weigh(empty_docs), k=5
    ).isEmpty()


def test_ranking_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    ranked = gumbel_top_k(
        spark.range(9_000).selectExpr("7L AS doc_id", "0D AS log_weight"), k=10
    )
    assert values(ranked, "rank", "selected") == [(n + 1, n < 10) for n in range(9_000)]
    assert max_partition_size(ranked) < 4_500


def test_weights_rank_held_out_good_documents_above_bad_ones(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    labels = read_table_rows(sample, "labels")
    good_ids, bad_ids = (
        [row["doc_id"] for row in labels if row["quality"] == label] for label in (1, 0)
    )
    held_out_ids = good_ids[::3]
    train_ids = good_ids[1::3] + good_ids[2::3]
    weighted = collect_by_id(
        fit_importance(docs.where(F.col("doc_id").isin(train_ids)), docs).weigh(docs)
    )
    correctly_ranked = [
        weighted[a].log_weight > weighted[b].log_weight
        for a in held_out_ids
        for b in bad_ids
    ]
    assert np.mean(correctly_ranked) > 0.95


def test_sample_selection_matches_quality_labels(spark, sample):
    selection = collect_by_id(quality_selection(spark, sample))
    labels = [
        row for row in read_table_rows(sample, "labels") if row["quality"] is not None
    ]
    assert (
        np.mean([selection[row["doc_id"]].selected == row["quality"] for row in labels])
        > 0.95
    )
