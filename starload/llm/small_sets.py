"""Match small sets in the Jaccard join by enumerating their subsets.

Two sets match if they share a subset that meets the minimum overlap for their sizes. A set that
matches through a subset also matches every other set of the same size as that match containing it.
One representative therefore suffices, and the work is linear however many sets are similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.shingles import as_digests, digest_terms
from starload.operators.lookup import lookup
from starload.sources.scratch import materialize

# Number of omitted shingles held in memory at a time.
_BATCH_SIZE = 2**20


def link_small_sets(sets: DataFrame, threshold: Fraction, max_size: int) -> DataFrame:
    """Return ``set_id``, ``partner`` and ``links`` for matches among sets up to ``max_size``."""
    small_sets = sets.where(F.col("n_shingles") <= max_size)
    subsets = small_sets.select(
        "set_id", "n_shingles", "copies", "shingles"
    ).mapInArrow(
        partial(enumerate_subsets, threshold=threshold),
        "set_id BIGINT, n_shingles BIGINT, copies BIGINT, kept BIGINT, subset BINARY",
    )
    subset_stats = materialize(
        subsets.groupBy("subset", F.col("n_shingles").alias("their_size")).agg(
            F.min("set_id").alias("partner"), F.sum("copies").alias("holders")
        )
    )
    weights = sets.sparkSession.createDataFrame(_subset_weights(max_size, threshold))
    self_matches = F.when(
        F.col("their_size") == F.col("n_shingles"), F.col("copies")
    ).otherwise(0)
    return (
        lookup(subsets, subset_stats, ["subset"], "inner")
        .join(F.broadcast(weights), ["n_shingles", "their_size", "kept"])
        .groupBy("set_id", "partner")
        .agg(F.sum(F.col("weight") * (F.col("holders") - self_matches)).alias("links"))
    )


def subset_sizes(size: int, threshold: Fraction) -> range:
    """Return the possible intersection sizes between a set of this size and a matching set."""
    return range(ceil(threshold * size), size + 1)


def subset_count(size: int, threshold: Fraction) -> int:
    return sum(comb(size, subset_size) for subset_size in subset_sizes(size, threshold))


def enumerate_subsets(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the digests of each set's subsets for every size in :func:`subset_sizes`."""
    for batch in batches:
        for size in pc.unique(batch["n_shingles"]).to_pylist():
            size_group = batch.filter(pc.equal(batch["n_shingles"], size))
            for subset_size in subset_sizes(size, threshold):
                omitted = np.array(
                    list(combinations(range(size), size - subset_size)), np.int64
                )
                step = max(1, _BATCH_SIZE // max(omitted.size, 1))
                for start in range(0, len(size_group), step):
                    yield _subsets_without(
                        size_group.slice(start, step), omitted, subset_size
                    )


def _subsets_without(
    sets: pa.RecordBatch, omitted: np.ndarray, subset_size: int
) -> pa.RecordBatch:
    shingles = sets["shingles"].flatten().to_numpy().view(np.uint64)
    terms = digest_terms(shingles.reshape(len(sets), -1))
    digests = as_digests(
        terms.sum(axis=1, keepdims=True) - terms[:, omitted].sum(axis=2)
    )
    parent_sets = sets.select(["set_id", "n_shingles", "copies"])
    parent_sets = parent_sets.take(np.repeat(np.arange(len(sets)), len(omitted)))
    sizes = pa.array(np.full(len(parent_sets), subset_size))
    return parent_sets.append_column("kept", sizes).append_column("subset", digests)


def _subset_weights(max_size: int, threshold: Fraction) -> pa.Table:
    """Build a table of each shared subset's contribution to the link count, by set and subset size.

    A matching pair may share many subsets. By inclusion-exclusion, their weights sum to 1.
    """
    weights = []
    for left_size in range(1, max_size + 1):
        for right_size in range(1, max_size + 1):
            min_overlap = ceil(threshold * (left_size + right_size) / (1 + threshold))
            for k in range(min_overlap, min(left_size, right_size) + 1):
                weight = (-1) ** (k - min_overlap) * comb(k - 1, min_overlap - 1)
                weights.append((left_size, right_size, k, weight))
    return pa.table(list(zip(*weights)), ["n_shingles", "their_size", "kept", "weight"])
