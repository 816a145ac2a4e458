"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starload.llm import chat
from starload.llm.chat import (
    HEADER_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    TurnFormat,
)
from starload.session import temporary_settings
from tests.building import make_df, values
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    read_table_rows,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "narrator",
    "-": None,
}


def expected_digests(rows, loss_suffix: str = "") -> dict:
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, digests = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(
            text + loss_suffix for role, text in turns if role == "assistant"
        )
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests[conv_id] = (
            len(turns),
            sha256_hex(serialized),
            len(loss_text),
            sha256_hex(loss_text),
        )
    return digests


def collect_digests(digests) -> dict:
    return {
        row[0]: row[1:] for row in digests.select("conv_id", *DIGEST_COLUMNS).collect()
    }


def assert_round_trip(spark, rows, template):
    turns = with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows))
    digests = chat.round_trip_digests(
        chat.format_conversations(turns, template), template
    )
    assistant_format = template.frames["assistant"]
    loss_suffix = assistant_format.closing if assistant_format.learn_closing else ""
    assert collect_digests(digests) == expected_digests(rows, loss_suffix)


def test_template_formats_turns_and_sets_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "Hi </s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "<[a]"),
    ]
    turns = make_df(spark, TURNS_SCHEMA, rows)
    formatted = chat.format_conversations(turns, INSTRUCTION_TEMPLATE).first()
    assert formatted.text == "<s>[SYS] Be brief [/SYS][INST] <[a] [/INST] Hi <␛/s></s>"
    assert [text for text, loss in formatted.segments if loss] == ["Hi <␛/s>"]

    with_headers = chat.format_conversations(turns, HEADER_TEMPLATE).first()
    assert [text for text, loss in with_headers.segments if loss] == [
        "Hi </s>",
        "<|end|>",
    ]


def test_state_machine_reports_first_out_of_order_turn(spark):
    errors = {
        "ua": None,
        "suaua": None,
        "uatta": None,
        "a": 0,
        "uua": 1,
        "uasua": 2,
        "uau": 3,
    }
    errors |= {"uxa": 1, "-ua": 0, "s": 1}
    rows = [
        (conv_id, turn, ROLES[role_code], "text")
        for conv_id, role_codes in enumerate(errors)
        for turn, role_code in enumerate(role_codes)
    ]
    formatted = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), INSTRUCTION_TEMPLATE
    )
    actual = collect_by_id(formatted, "conv_id")
    assert [actual[n].first_error for n in range(len(errors))] == list(errors.values())
    assert all(row.is_valid == (row.first_error is None) for row in actual.values())


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE])
def test_escaping_prevents_control_token_injection(spark, template):
    rng = random.Random(6)
    pieces = [
        part
        for token in template.controls
        for part in (token[:2], token[2:], token[:-1])
    ]
    parts = [
        *template.controls,
        *pieces,
        template.escape,
        " ",
        "\n",
        "\\",
        "$1",
        "😀",
        "{role}",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    roles = [*ROLES.values(), *(make_fuzz_text() for _ in range(6))]
    assert_round_trip(
        spark,
        [(n // 4, n, rng.choice(roles), make_fuzz_text()) for n in range(3_000)],
        template,
    )


def test_formats_edge_case_rows_and_large_conversation(spark, as_if_large):
    rows = [
        (None, 0, "user", "no id"),
        (1, None, "assistant", None),
        (1, 0, None, ""),
        *[(2, 0, "assistant", "twice")] * 2,
        (2, 0, "assistant", "a tie"),
        (3, 0, "assistant", LONG_TEXT),
        *((4, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(500)),
    ]
    assert_round_trip(spark, rows, INSTRUCTION_TEMPLATE)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        segments = chat.turn_segments(
            make_df(spark, TURNS_SCHEMA, rows[-500:]), HEADER_TEMPLATE
        )
        assert values(segments, "position", "is_allowed") == [
            (n, True) for n in range(500)
        ]
        assert (
            len(
                {
                    row[0]
                    for row in segments.select(F.spark_partition_id(), "*").collect()
                }
            )
            > 3
        )
    assert_round_trip(spark, [], INSTRUCTION_TEMPLATE)


@pytest.mark.parametrize("closing", ["\n", "##"])
def test_rejects_template_with_ambiguous_turn_delimiter(closing):
    with pytest.raises(ValueError, match="where a text ends"):
        ChatTemplate(
            {}, TurnFormat("<r>{role}<t>", closing), controls=("<r>", "<t>", "##")
        )


def test_sample_round_trips_without_python_udfs(spark, sample, capsys):
    turns = spark.read.parquet(f"{sample}/conversations.parquet")
    formatted = chat.format_conversations(turns, INSTRUCTION_TEMPLATE)
    digests = chat.round_trip_digests(formatted, INSTRUCTION_TEMPLATE)
    rows = [tuple(row.values()) for row in read_table_rows(sample, "conversations")]
    assert collect_digests(digests) == expected_digests(rows)
    digests.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
