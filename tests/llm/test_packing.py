import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from starload.llm.queries import VOCABULARY, encoded_pieces, packed_pieces
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs,
    max_partition_size,
    make_edge_case_docs,
    read_table_rows,
)
from tests.llm.test_tokens import load_cached_vocabulary, whole_encoder


def naive_best_two_fit(lengths, capacity):
    """Reference best-two-fit implementation that packs individual pieces and tries all pairs."""
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        gap = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= gap
        ]
        if pairs and len(sequence) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, sequence[-1]]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence[-1:] = pair
        sequences.append(sequence)
    return sequences


def as_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def assert_valid_packing(manifest, rows):
    """Assert that every token of every row is packed exactly once and sequences have no gaps."""
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*whole_encoder(VOCABULARY)(text or ""), 0]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected[
                doc_id,
                piece,
                start,
                end - start,
                zlib.crc32(as_bytes(token_ids[start:end])),
            ] += 1
    actual = manifest.collect()
    sequences = defaultdict(list)
    assert (
        Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in actual)
        == expected
    )

    for row in actual:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * math.ceil(sum(row.length for row in actual) / 2048)


def test_replaces_smallest_piece_with_better_fitting_pair():
    assert list(best_two_fit({4: 2_000, 3: 4_000}, capacity=10)) == [([4, 3, 3], 2_000)]


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None)
def test_histogram_packing_matches_naive_implementation(lengths):
    patterns = best_two_fit(Counter(lengths), capacity=30)
    assert [
        pattern for pattern, count in patterns for _ in range(count)
    ] == naive_best_two_fit(lengths, 30)


def test_assembled_sequences_preserve_document_token_ids(spark):
    texts = ["one two three four five six seven", "", "a b c " * 6, "eight nine"]
    packed = pack_pieces(
        split_into_pieces(
            make_docs(spark, texts), load_cached_vocabulary(VOCABULARY), 50256, 8
        ),
        8,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    restored = defaultdict(bytes)
    for row in packed.orderBy("doc_id", "piece").collect():
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        restored[row.doc_id] += sequence.ids[
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    encode = whole_encoder(VOCABULARY)
    assert list(restored.values()) == [
        as_bytes([*encode(text), 50256]) for text in texts
    ]
    assert values(packed.where("doc_id IN (0, 2)"), "doc_id", "piece", "length") == [
        (0, 0, 8),
        *((2, piece, length) for piece, length in enumerate([4, 8, 8])),
    ]


def test_packing_is_independent_of_partitioning_with_skewed_lengths(spark):
    pieces = spark.range(9_000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 1 + id % 64, 20) AS length",
        "'x' AS rank",
    )
    placements = values(
        pack_pieces(pieces, 64), "sequence_id", "offset", "doc_id", "rank"
    )
    assert len({placement[:2] for placement in placements}) == 9_000
    repacked = pack_pieces(pieces.repartition(5), 64)
    assert values(repacked, "sequence_id", "offset", "doc_id", "rank") == placements
    with pytest.raises(ValueError, match="from 1 to 63"):
        pack_pieces(pieces, 63)


def test_packing_spreads_skewed_doc_id_across_partitions(spark, as_if_large):
    pieces = spark.range(9_000).selectExpr(
        "BIGINT(NULL) AS doc_id", "0 AS piece", "20 AS length"
    )
    packed = pack_pieces(pieces, 64)
    assert values(packed, "sequence_id", "offset") == [
        (n // 3, n % 3 * 20) for n in range(9_000)
    ]
    assert max_partition_size(packed) < 4_500


def test_packs_edge_case_rows_and_empty_input(spark):
    assert_valid_packing(
        pack_pieces(encoded_pieces(make_edge_case_docs(spark))), EDGE_CASE_ROWS
    )
    assert_valid_packing(pack_pieces(encoded_pieces(make_docs(spark, []))), [])


def test_sample_packing_is_within_one_percent_of_optimal(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ]
    assert_valid_packing(packed_pieces(spark, sample), rows)
