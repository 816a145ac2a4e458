"""Select documents that resemble a target corpus using importance resampling (DSIR).

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023).
The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models. Taking the top k by log weight plus Gumbel
noise samples without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import ID, count_features, map_texts
from starload.llm.hashing import bucket_of, ngram_hashes
from starload.llm.ragged import Ragged
from starload.llm.selection import bounded_sample
from starload.llm.words import Words
from starload.operators.numbering import with_sequence
from starload.sources.scratch import materialize

BUCKET_BITS = 14

# Per-bucket pseudocount that smooths towards equal probability under both models.
_PRIOR_OCCURRENCES = 32


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw probability."""

    log_ratios: np.ndarray

    def weigh(self, docs: DataFrame, keep: Sequence[str] = ID) -> DataFrame:
        """Compute ``n_words`` and ``log_weight`` per row. Text with no words has log weight 0."""
        bits = len(self.log_ratios).bit_length() - 1

        def compute_weights(texts: pa.Array) -> tuple:
            unigrams, bigrams = _feature_buckets(texts, bits)
            sums = (
                x.holding(self.log_ratios[x.values]).sums() for x in (unigrams, bigrams)
            )
            return unigrams.sizes, sum(sums)

        return map_texts(
            docs, compute_weights, "n_words BIGINT, log_weight DOUBLE", keep
        )


def labelled_target(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Return documents with ``quality`` 1, hash-sampled to at most ``max_examples`` ids."""
    target_ids = bounded_sample(
        labels.where("quality = 1").select("doc_id"), max_examples, by=ID
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(target_ids), "doc_id", "left_semi"
    )


def fit_importance(
    target: DataFrame, raw: DataFrame, bits: int = BUCKET_BITS
) -> ImportanceModel:
    """Fit on both full corpora using ``2 ** bits`` buckets. An empty target gives weights of 1."""

    def extract_features(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [buckets.values for buckets in _feature_buckets(texts, bits)]
        )

    combined = raw.select(F.lit(0), "text").union(target.select(F.lit(1), "text"))
    raw_tf, target_tf = count_features(combined, extract_features, 2, 2**bits)
    raw_probs = (raw_tf + 1) / (raw_tf + 1).sum()
    ratios = (target_tf + _PRIOR_OCCURRENCES) / (
        target_tf.sum() * raw_probs + _PRIOR_OCCURRENCES
    )
    return ImportanceModel(np.log(ratios / (ratios @ raw_probs)))


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``gumbel_key``, its 1-based ``rank``, and a ``selected`` flag for the top ``k`` rows.

    Noise is derived from the seed and ``doc_id``, so reruns and task retries are deterministic.
    Exactly ``k`` rows are selected, or all if there are fewer; duplicates at the cutoff may be only
    partly selected. Ranking uses a distributed sort, so ``k`` may be as large as the corpus.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    key = F.col("log_weight") - F.log(-F.log(uniform))
    keyed = materialize(weighted.drop("rank", "selected").withColumn("gumbel_key", key))
    # Break ties by file row index so the sort can spread duplicate rows across tasks.
    row_idx = keyed.metadataColumn("_metadata")["row_index"]
    ranked = with_sequence(
        keyed.orderBy(F.desc("gumbel_key"), "doc_id", row_idx), "rank", after=0
    )
    return ranked.withColumn("selected", F.col("rank") <= k)


def _feature_buckets(texts: pa.Array, bits: int) -> tuple[Ragged, Ragged]:
    """Return unigram and bigram hash buckets for unnormalized words and punctuation.

    Bigrams of a repeated token always map to bucket 0, so repetition is learned as one feature.
    """
    unigrams = Words.with_punctuation(texts).hashes()
    bigrams = ngram_hashes(unigrams, 2)
    bigram_starts = Ragged.ranges(unigrams.offsets[:-1], bigrams.sizes).values
    tokens_differ = unigrams.values[bigram_starts] != unigrams.values[bigram_starts + 1]
    return (
        unigrams.holding(bucket_of(unigrams.values, bits)),
        bigrams.holding(bucket_of(bigrams.values, bits) * tokens_differ),
    )
