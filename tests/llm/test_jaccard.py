import random
import re
import string
from fractions import Fraction

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.expected_sql import expected_sql
from starload.llm import large_sets
from starload.llm.jaccard import JaccardJoin, choose_size_boundary
from starload.llm.large_sets import ChunkSize
from starload.llm.overlaps import count_overlaps
from starload.llm.queries import near_duplicate_components
from starload.llm.ragged import Ragged
from starload.session import temporary_settings
from tests.building import LARGE_DATA_SETTINGS, values
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    make_docs,
    make_edge_case_docs,
    random_words,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

JOINS = {
    "by cost": JaccardJoin(3, 0.9),
    "all large": JaccardJoin(5, 0.8, chunk=ChunkSize(shingles=500), boundary=0),
    "many small": JaccardJoin(1, 0.7, boundary=13),
    "tiny tiles": JaccardJoin(
        2, 0.8, spare_lists=0, spare_share=0, chunk=ChunkSize(4), boundary=9
    ),
    "equal only": JaccardJoin(3, 1.0),
}


def make_near_duplicate_texts() -> list[str]:
    """Generate clusters of near-duplicate texts of varying length, some sharing a passage."""
    rng, texts = random.Random(1), []
    shared_passage = random_words(rng, 40)
    for cluster_id in range(45):
        members = [random_words(rng, rng.choice([1, 3, 8, 11, 14, 22, 60, 250]), 300)]
        members[0] += shared_passage if cluster_id % 4 == 0 else []
        for _ in range(40 if cluster_id == 8 else rng.randrange(9)):
            words = list(rng.choice(members))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = random_words(rng, rng.randrange(3), 300)
            words[position : position + rng.randrange(2)] = inserted
            members.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in members]
    rng.shuffle(texts)
    return [text.upper() if n % 7 == 0 else text for n, text in enumerate(texts)]


def brute_force_jaccard(texts, join: JaccardJoin) -> list[tuple]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", text.translate(ASCII_LOWER))
        starts = range(max(len(words) - join.words + 1, bool(words)))
        sets.append({tuple(words[start : start + join.words]) for start in starts})
    threshold = Fraction(str(join.threshold))
    adjacency = [
        [j for j, b in enumerate(sets) if a and len(a & b) >= threshold * len(a | b)]
        for a in sets
    ]
    labels = list(range(len(sets)))
    for _ in sets:
        labels = [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (i, len(sets[i]), labels[i], max(len(adjacency[i]) - 1, 0))
        for i in range(len(sets))
    ]


@pytest.fixture(scope="module")
def joined(run_ahead):
    def run_join(spark, name):
        with temporary_settings(
            spark, LARGE_DATA_SETTINGS if name == "tiny tiles" else {}
        ):
            return values(
                JOINS[name].components(make_docs(spark, make_near_duplicate_texts())),
                *COLUMNS,
            )

    return run_ahead(test_components_and_link_counts_equal_brute_force, run_join)


@pytest.mark.parametrize("name", JOINS)
def test_components_and_link_counts_equal_brute_force(joined, name):
    expected = brute_force_jaccard(make_near_duplicate_texts(), JOINS[name])
    assert sum(n_links > 0 for *_, n_links in expected) > 50
    assert joined[(name,)].result() == expected


SETS = st.lists(st.sets(st.integers(-20, 20)).map(sorted), min_size=1, max_size=40)


@given(SETS, SETS)
@settings(deadline=None)
def test_counts_all_overlaps_across_light_and_heavy_posting_lists(probes, indexed):
    sides = (
        Ragged.from_lists(pa.array(sets, pa.list_(pa.int64())))
        for sets in (probes, indexed)
    )
    expected = [
        [len(set(probe) & set(candidate)) for candidate in indexed] for probe in probes
    ]
    assert count_overlaps(*sides).tolist() == expected


def test_size_boundary_increases_with_scan_cost():
    def get_boundary(scan_cost):
        return choose_size_boundary(
            {size: (1, scan_cost) for size in range(1, 60)}, Fraction(9, 10)
        )

    assert [get_boundary(cost) for cost in (0.5, 5, 100, 2_000)] == [0, 9, 19, 29]


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts set pairs across all scanned tiles."""
    pair_count = spark.sparkContext.accumulator(0)
    original_scan = large_sets.scan_tile

    def count_and_scan(tile, *args):
        pair_count.add(len(tile) ** 2)
        return original_scan(tile, *args)

    monkeypatch.setattr(large_sets, "scan_tile", count_and_scan)
    return pair_count


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, compared):
    words = random_words(random.Random(9), 150)
    texts = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(6_000)
    ]
    actual = JaccardJoin(3, 0.9).components(make_docs(spark, texts))
    assert values(actual, "component_id", "n_links") == [(0, 5_999)] * 6_000
    assert compared.value < 6_000**2 / 100


def test_duplicate_ids_do_not_cause_extra_comparisons(spark, compared):
    rng, rows = random.Random(3), []
    for doc_id in [None, 7] * 300:
        text = " ".join(random_words(rng, 100))
        rows += [(doc_id, text), (doc_id, f"{text} more")]
    actual = JaccardJoin(3, 0.9).components(make_docs(spark, rows))
    assert (
        values(actual, "component_id", "n_links") == [(None, 1)] * 600 + [(7, 1)] * 600
    )
    assert compared.value < 10 * len(rows)


def test_returns_one_result_per_edge_case_row(spark):
    edited = with_clashing_columns(
        make_docs(spark, [(0, LONG_TEXT.replace("word77 ", "other "))])
    )
    actual = values(
        JaccardJoin(3, 0.9).components(make_edge_case_docs(spark).union(edited)),
        *COLUMNS,
    )
    assert actual == [
        (None, 6, None, 0),
        (0, 50_021, 0, 1),
        *((doc_id, 0, doc_id, 0) for doc_id in (1, 2, 3)),
        (4, 1, 4, 0),
        (5, 1, 5, 0),
        (6, 50_021, 0, 1),
        (7, 1, 7, 0),
        (8, 5, 8, 1),
        (8, 5, 8, 1),
        (9, 3, 9, 0),
        (9, 4, 9, 0),
    ]


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    duplicates = [
        (0, "One text under this ID"),
        (20, "a row that has no id at all"),
        (21, ""),
    ]
    docs = make_edge_case_docs(spark).union(
        with_clashing_columns(make_docs(spark, duplicates))
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 20, 21]
    assert values(deduplicated.where("doc_id = 9"), "text") == [
        "and quite another one under it"
    ]


def test_empty_input_has_no_components(spark):
    actual = JaccardJoin().components(make_docs(spark, []))
    assert actual.columns == list(COLUMNS) and actual.isEmpty()


def test_sample_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = conn.sql(expected_sql("near_duplicate_components")).to_arrow_table()
    assert_same_rows(near_duplicate_components(spark, sample), expected)
