"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.decontamination import Decontaminator
from starload.llm.queries import benchmark_contamination
from starload.llm.tiling import greedy_tiles
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs,
    make_edge_case_docs,
    random_words,
    read_table_rows,
)


def make_benchmark(spark, texts):
    return make_df(spark, "item_id BIGINT, text STRING", enumerate(texts))


def naive_tiles(item, text, min_match):
    """Compute greedy string tiling by brute force, repeatedly marking the longest match."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                length = 0
                while (
                    item[i + length :]
                    and item[i + length :][:1] == text[j + length :][:1]
                ):
                    length += 1
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return sorted(tiles)
        tiles.append(best)
        item[i : i + length], text[j : j + length] = [-1] * length, [-2] * length


TOKENS = st.lists(st.integers(1, 3), max_size=45)


@given(TOKENS, TOKENS, TOKENS, st.integers(1, 5))
@settings(deadline=None)
def test_running_karp_rabin_tiling_matches_brute_force(a, b, common, min_match):
    item, text = a + common, common + b
    actual = greedy_tiles(np.array(item, np.int64), np.array(text, np.int64), min_match)
    assert actual == naive_tiles(item, text, min_match)


def test_detects_and_locates_reordered_and_reformatted_passages(spark):
    item = "Ann has five red apples. Bob takes two of them. How many apples are left?"
    texts = [
        "Quiz: HOW MANY apples are left, if “Bob takes two of them” and Ann has five red apples",
        "Bob takes two of them. " * 9,
        " ".join(reversed(item.split())),
    ]
    actual = collect_by_id(
        Decontaminator().overlaps(
            make_docs(spark, texts), make_benchmark(spark, [item] * 2)
        )
    )
    assert [actual[n].contaminated for n in range(3)] == [True, False, False]
    assert (actual[0].n_items, actual[0].item_id, actual[0].coverage) == (1, 0, 1.0)
    assert actual[0].tiles == [(0, 13, 5), (5, 7, 5), (10, 1, 5)]


def test_join_matches_all_pairs_tiling(spark, as_if_large):
    rng = random.Random(2)
    prompt = random_words(rng, 7, 40)
    items = [
        prompt * (n % 2) + random_words(rng, rng.randint(2, 16), 40) for n in range(24)
    ]
    texts = []
    for _ in range(70):
        words = []
        for item in rng.choices(items, k=2) * 2:
            start = rng.randrange(len(item))
            words += item[start : start + rng.randint(2, 9)] + random_words(rng, 1, 40)
        texts.append(words)
    texts += [prompt] * 30

    expected = []
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(n for *_, n in naive_tiles(item, text, 3)) / len(item) for item in items
        ]
        best, hits = max(coverages), sum(coverage >= 0.6 for coverage in coverages)
        expected.append(
            (doc_id, hits, *((coverages.index(best), best) if hits else (None, 0.0)))
        )
    docs = make_docs(spark, map(" ".join, texts))
    benchmark = make_benchmark(spark, map(" ".join, items))
    actual = Decontaminator(min_match=3, min_coverage=0.6).overlaps(docs, benchmark)
    assert 20 < sum(hits > 0 for _, hits, *_ in expected) < 90
    assert values(actual, "doc_id", "n_items", "item_id", "coverage") == expected


def test_edge_case_rows_are_evaluated_independently(spark):
    items = [None, "", "x", "word50019 word50020 word0 word1"]
    items += ["has no id at", "one text under this"]
    docs = make_edge_case_docs(spark)
    benchmark = make_benchmark(spark, items)
    actual = Decontaminator().overlaps(docs, benchmark)
    assert actual.count() == len(EDGE_CASE_ROWS)
    assert values(actual.where("contaminated"), "doc_id", "item_id") == [
        (None, 4),
        (6, 3),
        (9, 5),
    ]

    clean_docs = Decontaminator().clean(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert values(clean_docs, "doc_id") == [1, 2, 3, 4, 5, 7, 8, 8, 9]


@pytest.mark.parametrize(("texts", "items"), [([], ["a b c d"]), (["a b c d"], [])])
def test_handles_empty_docs_or_benchmark(spark, texts, items):
    actual = Decontaminator().overlaps(
        make_docs(spark, texts), make_benchmark(spark, items)
    )
    assert values(actual, "contaminated") == [False] * len(texts)


def test_flags_all_verbatim_matches_in_sample_with_few_extras(spark, sample):
    items = [
        " ".join(row["text"].split()) for row in read_table_rows(sample, "benchmark")
    ]
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table_rows(sample, "documents")
    }
    normalized = {doc_id: " ".join(text.split()) for doc_id, text in texts.items()}
    verbatim = {
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in items)
    }
    flagged = set(
        values(benchmark_contamination(spark, sample).where("contaminated"), "doc_id")
    )
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.5 * len(verbatim)
