import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.llm.batches import rebatch_by_bytes, map_texts
from starload.llm.hashing import ngram_hashes
from starload.llm.ragged import Ragged
from starload.llm.selection import BloomFilter, bounded_sample, split_by_keys
from starload.llm.words import Words
from starload.session import temporary_settings
from tests.building import values

TEXTS = st.lists(st.text("ab \t\n\x00é 😀", max_size=40), max_size=8)


def has_same_equality_pattern(hashes, inputs) -> bool:
    """Return whether hashes are equal if and only if their inputs are equal."""
    pairs = set(zip(hashes, inputs, strict=True))
    return len(pairs) == len(set(hashes)) == len(set(inputs))


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_word_and_ngram_hashes_are_equal_iff_inputs_are_equal(texts, n):
    words = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    hashes = Words.spaced(pa.array(["sliced off", *texts]).slice(1)).hashes()
    assert hashes.sizes.tolist() == [len(doc) for doc in words]
    assert has_same_equality_pattern(
        hashes.values.tolist(), [word for doc in words for word in doc]
    )

    ngrams = [
        tuple(doc[start : start + n])
        for doc in words
        for start in range(max(len(doc) - n + 1, bool(doc)))
    ]
    assert has_same_equality_pattern(
        ngram_hashes(hashes, n, whole_if_short=True).values.tolist(), ngrams
    )


def test_normalized_words_ignore_unicode_case_and_punctuation():
    texts = pa.array(["“ÉTÉ”, it’s—X1! 漢字。", "été it s x1 漢 字"])
    hashes = Words.normalized(texts).hashes()
    assert hashes[0].tolist() == hashes[1].tolist() and len(hashes[0]) == 6


@given(st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6))
@settings(deadline=None)
def test_ragged_rows_behave_like_lists(lists):
    ragged = Ragged.from_lists(pa.array(lists, pa.list_(pa.int64())))
    assert ragged.sums().tolist() == [sum(row) for row in lists]
    assert ragged.distinct().to_lists().to_pylist() == [
        sorted(set(row)) for row in lists
    ]
    assert (
        ragged.take(np.arange(len(lists))[::-1]).to_lists().to_pylist() == lists[::-1]
    )
    odd_values = ragged.where(ragged.values % 2 == 1).to_lists().to_pylist()
    assert odd_values == [[value for value in row if value % 2] for row in lists]


def test_rebatches_by_byte_size_not_row_count():
    texts = ["x" * 84] * 25 + ["y" * 5_000] + ["z" * 484] * 3
    input_batches = pa.table({"text": texts}).to_batches(max_chunksize=7)
    batches = list(rebatch_by_bytes(input_batches, limit=1_000))
    assert [len(batch) for batch in batches] == [10, 10, 6, 2, 1]
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_map_texts_handles_invalid_utf8_and_large_arrow_types(spark):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS STRING) AS text"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.useLargeVarTypes": "true"}
    ):
        actual = map_texts(docs, lambda texts: [texts], "seen STRING")
        assert values(actual, "seen") == ["a�b"]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    candidates, unmatched = split_by_keys(df, spark.range(0, 20_000, 4))
    assert set(range(0, 20_000, 4)) <= set(values(candidates, "id"))
    assert (
        candidates.count() < 5_050 and candidates.count() + unmatched.count() == 20_000
    )

    might_contain = BloomFilter.of(df.where("id % 4 = 0").select("hash")).for_tasks(
        spark
    )
    hashes = np.array([key_hash for _, key_hash in values(df, "id", "hash")]).view(
        np.uint64
    )
    assert np.flatnonzero(might_contain(hashes)).tolist() == values(candidates, "id")

    int32_keys = spark.range(3).selectExpr("CAST(id AS INT) AS id")
    assert values(split_by_keys(df, int32_keys)[0], "id") == [0, 1, 2]


def test_bounded_sample_selects_rows_with_smallest_hashes(spark):
    expected = spark.range(5_000).orderBy(F.xxhash64("id")).limit(30)
    assert values(bounded_sample(spark.range(5_000), 30, ["id"]), "id") == values(
        expected, "id"
    )
    assert values(bounded_sample(spark.range(4), 30, ["id"]), "id") == [0, 1, 2, 3]
