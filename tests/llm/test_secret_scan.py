"""All keys and passwords in these tests are fake and grant no access."""

import hashlib
import random
import re

import duckdb
import pyarrow as pa
import pytest

from starload.expected_sql import expected_sql
from starload.llm import markov
from starload.llm.queries import secret_findings
from starload.llm.secret_scan import SecretScanner, labelled_samples, train_scanner
from tests.building import make_df, values
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs,
    make_edge_case_docs,
    read_table_rows,
)

HEX = hashlib.md5(b"made up").hexdigest()
FAKE_ACCESS_KEY_ID = "AKIA" + "TESTONLY1234"
FAKE_SECRET_KEY = "q7Zx0Kp3Vw9LmT2bRf8YcN5h"

NON_SECRETS = """
getElementsByTagNameAndClass MAXIMUM_RETRY_ATTEMPTS_ALLOWED internationalization_helpers
com/example/photos/2024/holiday-snapshots AbstractSingletonProxyFactoryBean order_20240115_000123
counterrevolutionaries ------------------------ 12345678901234567890123 XMLHttpRequestEventTarget
the-quick-brown-fox-jumps-over-the-lazy-dog Donaudampfschifffahrtsgesellschaft
""".split()


@pytest.fixture(scope="module")
def scanner(spark):
    return train_scanner(make_docs(spark, []))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 Token = "{HEX}"', [("assign", 2, 43), ("hex", 11, 43)]),
        (f"API_KEY:{FAKE_ACCESS_KEY_ID}", [("assign", 0, 24), ("access", 8, 24)]),
        ("'passwd' : 'not.real' secret=short", [("assign", 1, 20)]),
        ("token=secret: skipped12", []),
        ("paſſword=not.real toKen=\tnot.real", []),
        (f"{FAKE_ACCESS_KEY_ID[:-1]} {HEX[:-1]}", [("random", 16, 47)]),
        (
            f"é{HEX}F é {FAKE_SECRET_KEY}",
            [("hex", 1, 33), ("random", 1, 34), ("random", 37, 61)],
        ),
    ],
)
def test_spans_use_code_point_offsets_and_sort_by_start_then_kind(
    scanner, text, expected
):
    assert scanner.spans(pa.array(["é", text, ""])) == [[], expected, []]


def test_distinguishes_unseen_keys_from_identifiers(scanner):
    rng = random.Random(3)
    keys = [
        key for key in (markov.random_key(rng) for _ in range(600)) if len(key) >= 20
    ]
    assert sum(map(bool, scanner.spans(pa.array(keys)))) >= 0.97 * len(keys)
    assert [
        name
        for name, spans in zip(NON_SECRETS, scanner.spans(pa.array(NON_SECRETS)))
        if spans
    ] == []


def test_randomness_model_learns_from_labels(spark):
    ascending = "abcdefghijklmnopqrstuvw"
    descending = "wvutsrqponmlkjihgfedcba"
    labelled = [(ascending, True), (descending, False)] * 20 + [
        (None, True),
        (descending, None),
    ]
    model = markov.train_randomness_model(
        make_df(spark, "sample STRING, is_secret BOOLEAN", labelled)
    )
    assert SecretScanner(model).spans(pa.array([ascending, descending])) == [
        [("random", 0, 23)],
        [],
    ]


def test_redaction_masks_each_secret_once_and_preserves_other_data(spark, scanner):
    docs = make_docs(
        spark,
        [
            f'token = "{HEX}" and é {FAKE_SECRET_KEY}.',
            f"{LONG_TEXT} {FAKE_ACCESS_KEY_ID}",
        ],
    )
    assert values(scanner.redact(docs), "doc_id", "text") == [
        (0, 'token = "[SECRET]" and é [SECRET].'),
        (1, f"{LONG_TEXT} [SECRET]"),
    ]
    edge_cases = make_edge_case_docs(spark)
    assert scanner.redact(edge_cases).columns == edge_cases.columns
    assert values(scanner.redact(edge_cases), *edge_cases.columns) == values(
        edge_cases, *edge_cases.columns
    )


def test_finds_no_secrets_in_edge_case_rows(spark, scanner):
    docs = make_edge_case_docs(spark)
    assert values(train_scanner(docs).scan(docs), "spans") == [[]] * len(EDGE_CASE_ROWS)
    assert scanner.scan(make_docs(spark, [])).isEmpty()


def test_sample_findings_match_reference_sql_and_source_text(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        expected = connection.sql(
            expected_sql("secret_pattern_counts")
        ).to_arrow_table()
    findings = secret_findings(spark, sample)
    assert_same_rows(findings.select(expected.column_names), expected)

    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    for row in findings.collect():
        assert row.n_random == 0
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for kind, start, end in (
            span.split(":") for span in row.spans.split(",") if span
        ):
            prefix = '(?i:token) = "' if kind == "assign" else ""
            assert re.fullmatch(
                f"{prefix}[A-Za-z0-9]+", texts[row.doc_id][int(start) : int(end)]
            )


def test_digest_covers_full_assignments_meeting_min_value_length(spark, tmp_path):
    texts = [
        f"😀 my_Secret' : '{HEX}' password=1234567 apikey={FAKE_ACCESS_KEY_ID}",
        None,
    ]
    make_docs(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "assign:5:48,hex:16:48,assign:67:90,access:74:90"
    findings = secret_findings(spark, str(tmp_path))
    assert values(
        findings, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    ) == [
        (0, 2, 1, 1, hashlib.sha256(expected_spans.encode()).hexdigest()),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest()),
    ]


def test_training_samples_are_capped_with_duplicate_doc_ids(spark):
    texts = [f"plain words of text number {n}" for n in range(500)]
    count_with_unique_ids, count_with_shared_id = (
        labelled_samples(make_docs(spark, rows), most_documents=10).count()
        for rows in (texts, [(7, text) for text in texts])
    )
    assert count_with_shared_id == count_with_unique_ids
