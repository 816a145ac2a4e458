"""Pack documents into fixed-length token sequences using best-two-fit bin packing.

The algorithm (Friesen and Langston, 1991) depends only on piece lengths, and the number of distinct
lengths is bounded by the sequence capacity. It therefore runs on the length histogram of a corpus
of any size, producing patterns with repeat counts. Each piece is then assigned to a sequence by its
rank among pieces of the same length. The packing is global and independent of partitioning.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.batches import rebatch_by_bytes, map_batches, whole_text
from starload.llm.ragged import Ragged
from starload.llm.tokens import ENCODING_BATCH_BYTES, Vocabulary
from starload.operators.skew import HotKeys
from starload.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_PIECES_PER_BATCH = 1024
_SLOT_COLUMNS = ("length", "first_rank", "repeats", "first_sequence", "offset")


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split only documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece can be shorter than capacity.
    Null or empty text yields just the EOS token, and duplicate rows yield duplicate pieces.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODING_BATCH_BYTES):
            doc_ids = batch.column(0)
            encoded = vocabulary.ids(batch.column(1))
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
            sizes = encoded.sizes + 1
            piece_idx = Ragged.ranges(0, -(-sizes // capacity))
            ends = ((sizes - 1) % capacity + 1)[
                piece_idx.rows
            ] + piece_idx.values * capacity
            lengths = np.minimum(ends, capacity)
            pieces = {
                "doc_id": doc_ids.take(piece_idx.rows),
                "piece": piece_idx.values.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": Ragged.of_sizes(
                    ids.astype("<i4", copy=False), lengths
                ).to_bytes(),
            }
            yield from pa.table(pieces).to_batches(_PIECES_PER_BATCH)

    texts = docs.select("doc_id", whole_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(
        texts,
        tokenize_and_split,
        f"doc_id {id_type}, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; other
    columns pass through. Pieces of equal length are assigned in an order determined by their ids.
    Hot keys with too many pieces for one task are salted by file row index instead.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    row_index = materialized.metadataColumn("_metadata")["row_index"].alias("place")
    pieces = materialized.select(
        "doc_id", "piece", "length", row_index, F.struct("*").alias("row")
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    slots = pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    repeat_index = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(slots), "length")
        .where((repeat_index >= 0) & (repeat_index < F.col("repeats")))
        .select(
            "row.*",
            (F.col("first_sequence") + repeat_index).alias("sequence_id"),
            "offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, piece ``doc_ids`` and ``offsets``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), ordered)
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing patterns (lists of lengths) and repeat counts until all pieces are packed.

    Each sequence is filled greedily with the longest piece that fits. Its shortest piece is then
    replaced by the best-fitting pair of remaining pieces, if that reduces the unused space.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        prev_remaining = remaining.copy()
        lengths = np.flatnonzero(remaining).tolist()
        pattern, gap = [], capacity
        while n_candidates := bisect_right(lengths, gap):
            longest = lengths[n_candidates - 1]
            pattern.append(longest)
            gap -= longest
            remaining[longest] -= 1
            if not remaining[longest]:
                del lengths[n_candidates - 1]
        if gap and len(pattern) > 1:
            pair = _best_pair(remaining, gap + pattern[-1])
            if sum(pair) > pattern[-1]:
                pattern[-1:] = pair

        pattern_counts = np.bincount(pattern, minlength=capacity + 1)
        repeats = int((prev_remaining[pattern] // pattern_counts[pattern]).min())
        remaining = prev_remaining - repeats * pattern_counts
        yield pattern, repeats


def _best_pair(counts: np.ndarray, gap: int) -> list[int]:
    """Return the remaining pair of lengths that best fills ``gap``; ties favor balanced pairs."""
    lengths = np.flatnonzero(counts)
    lo = np.flatnonzero(lengths <= gap // 2)
    hi = np.searchsorted(lengths, gap - lengths[lo], side="right") - 1
    sums = (lengths[lo] + lengths[hi]) * ((hi > lo) | (counts[lengths[hi]] > 1))
    if not sums.any():
        return []
    best = np.flatnonzero(sums == sums.max())[-1]
    return [int(lengths[hi[best]]), int(lengths[lo[best]])]


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern slot, with the range of piece ranks assigned to it.

    Each pattern leaves too few pieces of one of its lengths for another repeat, so the row count
    is bounded by the capacity rather than the corpus size.
    """
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, next_rank[length], repeats, next_sequence_id, offset))
            next_rank[length] += repeats
            offset += length
        next_sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's 0-based ``rank`` among pieces of the same length.

    The n pieces of each length are salted into sqrt(n) groups, so partitions in both windows hold
    at most about sqrt(n) rows, even if nearly all pieces are full-length.
    """
    n_salts = [
        isqrt(histogram.get(length, 1))
        for length in range(max(histogram, default=0) + 1)
    ]
    n_salts = F.expr(f"array({', '.join(map(str, n_salts))})")[
        F.col("length").cast("int")
    ]
    hash_col = F.xxhash64("doc_id", "piece")
    if hot_keys := HotKeys.find(pieces, ["doc_id", "piece"]):
        pieces = hot_keys.with_tasks(pieces, "tasks")
        hash_col = F.when(F.col("tasks") > 1, F.xxhash64("place")).otherwise(hash_col)
    salted = pieces.withColumn("salt", F.pmod(hash_col, n_salts))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col(
        "count"
    )
    groups = salted.groupBy("length", "salt").count().withColumn("passed", offset)
    row_num = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    return salted.join(groups, ["length", "salt"]).withColumn(
        "rank", F.col("passed") + row_num - 1
    )
