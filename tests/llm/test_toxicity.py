"""The insults in these tests are synthetic and refer to fictional groups."""

import random
from itertools import combinations

import numpy as np
import pytest

from starload.llm import toxicity
from starload.llm.factorization import FactorizationMachine
from starload.llm.queries import toxicity_scores
from starload.llm.ragged import Ragged
from starload.llm.toxicity import train_toxicity
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs,
    make_edge_case_docs,
    random_words,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def test_factorization_machine_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    rows = [[], [2], [0, 3, 4, 5]]
    logits = [
        model.bias
        + sum(model.weights[row])
        + sum(model.factors[a] @ model.factors[b] for a, b in combinations(row, 2))
        for row in rows
    ]
    features = Ragged.of_sizes(
        np.concatenate(rows).astype(int), [len(row) for row in rows]
    )
    assert model.probabilities(features) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_learns_feature_interactions_that_linear_model_misses(spark):
    """Insulting a group or praising harm is toxic; praising a group or condemning harm is not."""
    rng, texts, toxic_flags = random.Random(4), [], []
    for _ in range(1_200):
        is_negative = rng.random() < 0.5
        targets_group = rng.random() < 0.5
        adjective = rng.choice(
            ["vile", "filthy"] if is_negative else ["lovely", "splendid"]
        )
        subject = rng.choice(
            ["martians", "elves"] if targets_group else ["bullying", "cruelty"]
        )
        texts.append(" ".join([adjective, *random_words(rng, 12), subject]))
        toxic_flags.append(int(is_negative == targets_group))
    docs = make_docs(spark, texts)
    labels = make_df(spark, LABELS_SCHEMA, enumerate(toxic_flags[:900]))

    def held_out_accuracy(rank):
        scores = values(
            train_toxicity(docs, labels, rank=rank).score(docs), "doc_id", "score"
        )
        return np.mean(
            [(score > 0.5) == toxic_flags[doc_id] for doc_id, score in scores[900:]]
        )

    assert held_out_accuracy(rank=8) > 0.95
    assert held_out_accuracy(rank=0) < 0.7


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(4, 1)],
        [(1, 1), (2, 0), (6, 1), (8, 0), (8, 1), (9, None), (None, 0), (77, 1)],
    ],
)
def test_scores_edge_case_rows_regardless_of_labels(spark, labels):
    model = train_toxicity(
        make_edge_case_docs(spark), make_df(spark, LABELS_SCHEMA, labels)
    )
    scores = values(model.score(make_edge_case_docs(spark)), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert model.score(make_docs(spark, [])).isEmpty()


def test_training_examples_are_capped_with_duplicate_doc_ids(spark, monkeypatch):
    training_labels = []
    monkeypatch.setattr(
        toxicity, "fit_machine", lambda _, labels, *args: training_labels.extend(labels)
    )
    docs = make_docs(spark, [(n % 2, f"text number {n}") for n in range(1_000)])
    train_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)] * 100), most_examples=50
    )
    assert len(training_labels) == 50 and set(training_labels) == {0, 1}


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, sample, tmp_path
):
    scores = collect_by_id(toxicity_scores(spark, sample))
    labels = [
        (row["doc_id"], row["toxic"]) for row in read_table_rows(sample, "labels")
    ]
    toxic, non_toxic = (
        [
            scores[doc_id]
            for doc_id, label in labels
            if label == target_label and scores[doc_id].held_out
        ]
        for target_label in (1, 0)
    )
    assert np.mean([a.score > b.score for a in toxic for b in non_toxic]) > 0.9
    assert np.mean([row.predicted for row in toxic]) >= 0.5
    assert np.mean([row.predicted for row in non_toxic]) <= 0.03

    flipped = [
        (doc_id, int(not label) if scores[doc_id].held_out else label)
        for doc_id, label in labels
    ]
    make_df(spark, LABELS_SCHEMA, flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == scores
