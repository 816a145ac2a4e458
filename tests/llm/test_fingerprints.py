import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.llm.fingerprints import Anchors, Syncmers
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs,
    make_edge_case_docs,
    random_words,
)

SMALL_SYNCMERS = Syncmers(k=7, s=2)
TEXT = st.text("abcé ", max_size=40)


def closed_syncmers(text: str) -> list[int]:
    """Return the byte offsets of closed syncmers by checking each k-mer independently."""
    data, starts = text.encode(), []
    for start in range(len(data) - SMALL_SYNCMERS.k + 1):
        kmer = np.frombuffer(data[start : start + SMALL_SYNCMERS.k], np.uint8)
        order = SMALL_SYNCMERS.inner_order(kmer)[
            : SMALL_SYNCMERS.k - SMALL_SYNCMERS.s + 1
        ]
        starts += [start] * int(order.min() in (order[0], order[-1]))
    return starts or [0] * bool(data)


@given(st.lists(TEXT, max_size=6))
@settings(deadline=None)
def test_anchors_match_closed_syncmers_and_round_trip_through_encoding(texts):
    anchors = SMALL_SYNCMERS.anchors(pa.array(texts, pa.string()))
    starts = anchors.hashes.holding(anchors.starts).to_lists().to_pylist()
    assert starts == [closed_syncmers(text) for text in texts]

    decoded = Anchors.decoded(anchors.encoded())
    assert decoded.starts.tolist() == anchors.starts.tolist()
    assert decoded.hashes.to_lists() == anchors.hashes.to_lists()
    assert SMALL_SYNCMERS.match(anchors, decoded)[0].tolist() == [1.0] * len(texts)


@given(
    st.text("abcé ", min_size=2 * SMALL_SYNCMERS.k - SMALL_SYNCMERS.s - 1), TEXT, TEXT
)
@settings(deadline=None)
def test_passage_anchors_are_nonempty_and_context_independent(passage, prefix, suffix):
    anchors = SMALL_SYNCMERS.anchors(pa.array([passage, prefix + passage + suffix]))
    relative_starts = anchors.starts - len(prefix.encode()) * anchors.hashes.rows
    anchor_pairs = list(zip(relative_starts.tolist(), anchors.hashes.values.tolist()))
    n_standalone = len(anchors.hashes[0])
    assert n_standalone and set(anchor_pairs[:n_standalone]) <= set(
        anchor_pairs[n_standalone:]
    )


def test_reports_offsets_of_moved_passages(spark):
    rng = random.Random(7)
    first, second, third = (" ".join(random_words(rng, 300)) for _ in range(3))
    rows = [(0, first + second, second + first), (1, first + second, first + third)]
    rows += [(2, first, third)]
    pairs = make_df(spark, "doc_id BIGINT, text STRING, other STRING", rows)
    actual = collect_by_id(Syncmers().compare(pairs, ["other"]))
    assert [actual[n].near_other for n in range(3)] == pytest.approx(
        [1, 1 / 3, 0], abs=0.06
    )

    shifts = [match.other_start - match.start for match in actual[0].other_matches]
    assert shifts == [len(second), -len(first)]
    for doc_id, text, other in rows:
        for start, other_start, length in actual[doc_id].other_matches:
            assert length > 1_500
            assert (
                text[start : start + length]
                == other[other_start : other_start + length]
            )


def test_edge_case_rows_with_equal_texts_have_equal_fingerprints(spark):
    docs = make_edge_case_docs(spark)
    actual = values(Syncmers().fingerprints(docs), "doc_id", "fingerprint")
    assert (
        len(actual) == len(EDGE_CASE_ROWS) and dict(actual)[1] == dict(actual)[2] == ""
    )
    assert len({fp for _, fp in actual}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )

    pairs = docs.repartition(3).withColumns(
        {"same": F.col("text"), "none": F.lit(None)}
    )
    result = Syncmers().compare(pairs, ["same", "none"])
    assert values(result, "doc_id", "same_fingerprint") == actual
    assert (
        values(result, "near_none", "near_same")
        == [(0, 1)] * (len(actual) - 2) + [(1, 1)] * 2
    )
    assert Syncmers().fingerprints(make_docs(spark, [])).isEmpty()
