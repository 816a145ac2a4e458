"""The duplicates, benchmark contamination and secret in these tests are synthetic."""

import pytest

import corpus_pipeline
from starload.sources.scratch import materialize
from tests.building import make_df, values
from tests.llm.corpus import read_table_rows, with_clashing_columns
from tests.llm.test_packing import assert_valid_packing

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def collect_stage_outputs(spark, rows, data_dir):
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes
        docs = materialize(stage(spark, with_clashing_columns(docs), data_dir))
        outputs.append(docs)
    return outputs


@pytest.fixture
def prose(sample):
    """Build unrelated texts by distributing the sample's first English words round-robin."""
    texts = [
        row["text"] or ""
        for row in read_table_rows(sample, "documents")
        if row["lang"] == "en"
    ]
    words = [word for word in " ".join(texts[:40]).split() if word.isalpha()]
    return [" ".join(words[offset::7][:300]) for offset in range(7)]


def test_each_stage_changes_only_targeted_rows(spark, sample, prose):
    benchmark_words = max(
        (row["text"] for row in read_table_rows(sample, "benchmark")), key=len
    ).split()
    texts = {
        1: prose[0],
        2: None,
        3: "",
        4: "совсем другой язык, которого никто не учил",
        5: prose[0].upper(),
        6: prose[0] + " and the end",
        7: " ".join([*benchmark_words[20:], prose[1], *benchmark_words[:20]]),
        8: f"{prose[2]} password: not.a.real.one",
        9: " ".join([prose[3]] * 400),
        None: prose[4],
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    rows += [(10, prose[5], "en", "src1", 7)] * 2
    language_filtered, deduplicated, decontaminated, redacted, packed = (
        collect_stage_outputs(spark, rows, sample)
    )

    assert values(language_filtered, "doc_id") == [None, 1, 5, 6, 7, 8, 9, 10, 10]
    assert values(deduplicated, "doc_id") == [None, 1, 7, 8, 9, 10]
    assert values(decontaminated, "doc_id") == [None, 1, 8, 9, 10]
    texts |= {8: f"{prose[2]} password: [SECRET]", 10: prose[5]}
    expected = [(doc_id, texts[doc_id]) for doc_id in (None, 1, 8, 9, 10)]
    assert values(redacted, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    assert_valid_packing(packed, expected)


def test_all_stages_handle_empty_input(spark, sample):
    assert all(output.isEmpty() for output in collect_stage_outputs(spark, [], sample))


def test_keeps_most_sample_documents_and_removes_duplicates(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    retained_ids = values(
        corpus_pipeline.run(spark, sample).where("piece = 0"), "doc_id"
    )
    assert (
        0.75 * len(texts)
        < len(retained_ids)
        == len({texts[doc_id] for doc_id in retained_ids})
    )
