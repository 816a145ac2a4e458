import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starload.llm.queries import VOCABULARY, token_counts
from starload.llm.tokens import Vocabulary, count_tokens
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs,
    make_edge_case_docs,
    read_table_rows,
)

VOCABULARY_FILES = [VOCABULARY, "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *(" ", " ", " ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", " ", " ", "　", "▁"),
    *("a", "The", "'s", "'", "12", ".", "é", "à", "́", "Σ", "漢", "😀", "\x00", "\x7f"),
    *("<|endoftext|>", "<|", "</s>"),
]

load_cached_vocabulary = cache(Vocabulary.load)


@cache
def whole_encoder(name):
    """Return a reference encoder that passes unsplit text to the tokenizer library."""
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=12
    )
)
@settings(deadline=None, max_examples=300)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, texts):
    expected = [whole_encoder(name)(text) for text in texts]
    batch = pa.array(texts, pa.string())
    assert load_cached_vocabulary(name).ids(batch).to_lists().to_pylist() == expected
    assert load_cached_vocabulary(name).lengths(batch).tolist() == [
        len(token_ids) for token_ids in expected
    ]


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_long_text_is_split_before_encoding(name, monkeypatch):
    vocabulary = Vocabulary.load(name)
    seen_segments = []
    encode = vocabulary._encode
    monkeypatch.setattr(
        vocabulary,
        "_encode",
        lambda batch: seen_segments.extend(batch) or encode(batch),
    )
    vocabulary.lengths(pa.array(["one two three " * 50_000]))
    assert sum(len(segment.as_py()) for segment in seen_segments) < 300


def test_tokenizer_without_safe_boundaries_encodes_full_text_without_truncation(
    tmp_path,
):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "changed.json").write_text(json.dumps(config))
    token_ids = Vocabulary.load("changed.json", str(tmp_path)).ids(
        pa.array(["one\ntwo three"])
    )
    assert token_ids.values.tolist() == whole_encoder(VOCABULARY)(" one\ntwo three")


def expected_counts(rows):
    counts = [
        (doc_id, text or "", len(whole_encoder(VOCABULARY)(text or "")))
        for doc_id, text in rows
    ]
    counts = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, text, n_tokens in counts
    ]
    return sorted(counts, key=lambda row: (row[0] is not None, *row))


def test_counts_tokens_in_edge_case_rows(spark):
    actual = count_tokens(
        make_edge_case_docs(spark), load_cached_vocabulary(VOCABULARY)
    )
    assert values(actual, *actual.columns) == expected_counts(EDGE_CASE_ROWS)
    assert count_tokens(
        make_docs(spark, []), load_cached_vocabulary(VOCABULARY)
    ).isEmpty()
    assert values(
        count_tokens(make_docs(spark, [None]), load_cached_vocabulary(VOCABULARY)),
        "n_tokens",
    ) == [0]


def test_sample_token_counts_match_reference_encoder(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ]
    actual = token_counts(spark, sample)
    assert values(
        actual, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == expected_counts(rows)
