"""Filter and sample a corpus by key without shuffling the text of unmatched rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.lookup import lookup
from starload.sources.scratch import materialize

# Composite key for per-text results; distinguishes rows even when ids are duplicated or null.
ROW_KEY = ("doc_id", "text_hash")

# Minimum and maximum number of 64-bit blocks in a Bloom filter (at most 32 MB).
_FEWEST_BLOCKS, _MOST_BLOCKS = 2**16, 2**22
# Shifts that extract the three bit positions from a hash.
_BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """A bounded-size Bloom filter of 64-bit hashes, with false positives but no false negatives.

    This is only an optimization: the exact join that follows is correct even if it is saturated.
    """

    size: int
    blocks: pa.Table

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        size = min(max(_FEWEST_BLOCKS, 1 << hashes.count().bit_length()), _MOST_BLOCKS)
        blocks = (
            hashes.toDF("hash")
            .groupBy(F.col("hash").bitwiseAND(size - 1).alias("block"))
            .agg(F.bit_or(_bloom_mask(F.col("hash"))).alias("bits"))
        )
        return cls(size, blocks.toArrow())

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows by hash into possible matches and definite non-matches."""
        packed = df.select(F.struct("*").alias("row"), hash_col.alias("hash"))
        join_condition = F.col("hash").bitwiseAND(self.size - 1) == F.col("block")
        blocks = df.sparkSession.createDataFrame(self.blocks)
        joined = packed.join(F.broadcast(blocks), join_condition, "left")
        mask = _bloom_mask(F.col("hash"))
        may_match = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.where(may_match).select("row.*"), joined.where(~may_match).select(
            "row.*"
        )

    def for_tasks(self, spark: SparkSession) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the filter and return a vectorized membership test for unsigned hashes."""
        blocks = np.zeros(self.size, np.int64)
        blocks[self.blocks["block"].to_numpy()] = self.blocks["bits"].to_numpy()
        broadcast_blocks = spark.sparkContext.broadcast(blocks.view(np.uint64))

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            masks = np.zeros_like(hashes)
            for shift in _BIT_SHIFTS:
                masks |= np.uint64(1) << (hashes >> shift & 63)
            block_indices = (hashes & (len(broadcast_blocks.value) - 1)).view(np.int64)
            return broadcast_blocks.value[block_indices] & masks == masks

        return might_contain


def _bloom_mask(hash_col: Column) -> Column:
    mask = F.lit(0).cast("long")
    for shift in _BIT_SHIFTS:
        bit_index = F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return mask


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on the columns of ``keys``."""
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in keys.schema)
    )
    return BloomFilter.of(keys.select(key_hash)).split(df, key_hash)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``, nesting all columns in ``row`` to avoid name collisions."""
    text_hash = F.xxhash64("text").alias("text_hash")
    return docs.select("doc_id", text_hash, "text", F.struct("*").alias("row"))


def exclude_rows(keyed: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join :func:`with_row_key` output with ``exclusions`` and return the original columns."""
    candidates, unmatched = split_by_keys(keyed, exclusions.select("doc_id"))
    retained = lookup(
        candidates, exclusions, exclusions.columns, "left_anti", nullable=["doc_id"]
    )
    return unmatched.select("row.*").union(retained.select("row.*"))


def bounded_sample(df: DataFrame, max_rows: int, by: Sequence[str]) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the smallest hash of the ``by`` columns.

    Intended for narrow rows. Hashes far above the expected cutoff are filtered out first;
    otherwise every task would send ``max_rows`` rows to the task that applies the global limit.
    """
    hash_col = F.xxhash64(*by)
    n_distinct = df.agg(F.approx_count_distinct(hash_col)).first()[0]
    candidates = df.where(
        hash_col / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(n_distinct, 1)
    )
    return materialize(
        candidates.distinct().orderBy(hash_col, *df.columns).limit(max_rows)
    )


def sampled_texts(
    docs: DataFrame, candidates: DataFrame, max_rows: int, columns: Sequence[str]
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows of ``columns`` from ``candidates`` and their text.

    Ids are sampled first, so only their texts are shuffled. An id may map to any number of texts,
    so the joined rows are sampled again if they exceed the limit.
    """
    sampled = bounded_sample(candidates, max_rows, by=["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    texts = materialize(texts.select(*columns).distinct())
    hash_col = F.xxhash64(*columns)
    if texts.count() <= max_rows:
        return texts
    hashes = bounded_sample(texts.select(hash_col.alias("hash")), max_rows, by=["hash"])
    return texts.join(F.broadcast(hashes), hash_col == F.col("hash"), "left_semi")
