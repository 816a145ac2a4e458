"""Score toxicity with a factorization machine over hashed terms.

Unlike a linear model, which only sums per-word weights, this model also learns pairwise
interactions, such as a word that is harmless about the weather but a slur next to a group's name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import ID, count_features, map_texts
from starload.llm.factorization import FactorizationMachine, fit_machine
from starload.llm.hashing import bucket_of
from starload.llm.ragged import Ragged
from starload.llm.selection import sampled_texts
from starload.llm.words import Words
from starload.sources.scratch import scratch_scope

_BUCKET_BITS = 22
# A term is a whole word or a byte prefix, which acts as a stem shared by inflected forms.
_TERM_BYTES = (None, 4, 6)


@dataclass(frozen=True)
class Terms:
    """The hash buckets of a model's selected terms, ordered by feature index."""

    buckets: np.ndarray

    def features(self, texts: pa.Array) -> Ragged:
        terms = _term_buckets(texts)
        feature_indices = self._numbers[terms.values]
        return terms.holding(feature_indices).where(feature_indices >= 0).distinct()

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_indices = np.full(2**_BUCKET_BITS, -1, np.int32)
        feature_indices[self.buckets] = np.arange(len(self.buckets))
        return feature_indices


@dataclass(frozen=True)
class ToxicityModel:
    terms: Terms
    machine: FactorizationMachine

    def score(self, docs: DataFrame, keep: Sequence[str] = ID) -> DataFrame:
        """Return each row's probability of being toxic as ``score``, assuming balanced classes.

        The score depends only on the text. Null and empty texts score as having no known terms.
        """
        terms, model = self.terms, self.machine
        return map_texts(
            docs,
            lambda texts: [model.probabilities(terms.features(texts))],
            "score DOUBLE",
            keep,
        )


@scratch_scope()
def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = 20_000,
    telling_terms: int = 2048,
    common_terms: int = 256,
    rank: int = 8,
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1, joined on ``doc_id``.

    At most ``most_examples`` labelled rows are used, even with duplicate IDs, and duplicate texts
    count once. Term counts are computed in Spark. Feature selection keeps the ``telling_terms``
    most discriminative terms and the ``common_terms`` most frequent, which may matter only in
    interactions. Only the selected features of the sampled examples are collected to the driver.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    examples = sampled_texts(
        docs, valid_labels, most_examples, columns=["toxic", "text"]
    )
    counts = count_features(
        examples.select("toxic", "text"),
        lambda texts: _term_buckets(texts).distinct().values,
        classes=2,
        buckets=2**_BUCKET_BITS,
    )
    buckets, scales = _select_terms(counts, telling_terms, common_terms)
    terms = Terms(buckets)

    encoded = map_texts(
        examples,
        lambda texts: [terms.features(texts).to_lists()],
        "terms ARRAY<INT>",
        ["toxic"],
    ).toArrow()
    features = Ragged.from_lists(encoded["terms"].combine_chunks())
    targets = encoded["toxic"].to_numpy()
    # Sort the examples so that training is deterministic regardless of partitioning.
    order = sorted(
        range(len(targets)), key=lambda row: (targets[row], features[row].tobytes())
    )
    order = np.array(order, np.int64)
    return ToxicityModel(
        terms, fit_machine(features.take(order), targets[order], scales, rank)
    )


def _term_buckets(texts: pa.Array) -> Ragged:
    words = Words.normalized(texts)
    hashes = np.column_stack(
        [words.hashes(prefix_bytes).values for prefix_bytes in _TERM_BYTES]
    )
    return Ragged(
        bucket_of(hashes.ravel(), _BUCKET_BITS), words.starts.offsets * len(_TERM_BYTES)
    )


def _select_terms(
    counts: np.ndarray, n_discriminative: int, n_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select hash buckets by per-class document frequency and return them with their scales.

    The scale grows with a term's log odds ratio, but only if its log-likelihood ratio exceeds what
    the top terms would reach by chance, given the number of candidates.
    """
    candidates = np.flatnonzero(counts.sum(axis=0) >= 2)
    n_clean, n_toxic = counts[:, candidates]
    prior = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    toxic_rate = (n_toxic + 2 * prior) / (n_toxic + n_clean + 2)
    toxic_log_ratio = np.log(toxic_rate / prior)
    clean_log_ratio = np.log((1 - toxic_rate) / (1 - prior))
    llr = n_toxic * toxic_log_ratio + n_clean * clean_log_ratio

    selected = np.union1d(
        np.argsort(-llr)[:n_discriminative], np.argsort(-(n_toxic + n_clean))[:n_common]
    )
    llr_threshold = np.log(1 + 8 * len(candidates) / max(n_discriminative, 1))
    confidence = np.exp(-np.logaddexp(0, llr_threshold - llr[selected]))
    return (
        candidates[selected],
        0.1 + (confidence * (toxic_log_ratio - clean_log_ratio)[selected] / 2) ** 2,
    )
