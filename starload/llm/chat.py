"""Apply chat templates to training conversations using built-in Spark functions.

A state machine over the roles validates turn order. Each turn produces three segments, each with a
loss mask flag: the role's opening marker, the text, and the role's closing marker. Text is escaped
so it cannot be mistaken for a marker, and the formatted output can be parsed back losslessly.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.ordered import OrderedGroups

ROLE = "{role}"
START = None


@dataclass(frozen=True)
class TurnFormat:
    """A turn's opening and closing markers, and which segments contribute to the training loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class TurnOrder:
    """Allowed role transitions, beginning at ``START``, and the valid final roles."""

    transitions: Mapping[str | None, Collection[str]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final: Collection[str] = ("assistant",)

    def allows(self, state: Column, role: Column) -> Column:
        is_allowed = F.lit(False)
        for prev_role, next_roles in self.transitions.items():
            is_allowed |= state.eqNullSafe(F.lit(prev_role)) & role.isin(*next_roles)
        return is_allowed


@dataclass(frozen=True)
class ChatTemplate:
    """Turn formats by role. Unlisted roles use ``other``, whose opening contains ``{role}``.

    ``controls`` are the model's special tokens. Within a text or role name, they are escaped by
    inserting ``escape`` after their first character, and literal ``escape`` characters are doubled.
    Every closing marker must contain a special token, as must the text following ``{role}``.
    """

    frames: Mapping[str, TurnFormat]
    other: TurnFormat
    controls: tuple[str, ...]
    begin: str = ""
    order: TurnOrder = field(default_factory=TurnOrder)
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "the escape is one character; controls are longer, and do not hold it"
            )
        closings = [fmt.closing for fmt in (*self.frames.values(), self.other)]
        for marker in (*closings, self.other.opening.partition(ROLE)[2]):
            # Text ending in one of these prefixes would make the end marker match too early.
            prefixes = [
                marker[:n]
                for n in range(1, len(marker))
                if marker.startswith(marker[n:])
            ]
            if not all(
                any(c in part for c in self.controls) for part in (marker, *prefixes)
            ):
                raise ValueError(f"{marker!r} would not show where a text ends")

    def escaped(self, text: Column) -> Column:
        doubled = F.replace(text, F.lit(self.escape), F.lit(self.escape * 2))
        control_pattern = "(?s)(?=" + "|".join(map(_escape_regex, self.controls)) + ")."
        return F.regexp_replace(doubled, control_pattern, "$0\\" + self.escape)

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(
            text, f"{_escape_regex(self.escape)}({_escape_regex(self.escape)}?)", "$1"
        )

    def segments(self, role: Column, text: Column, is_first: Column) -> Column:
        """Build a turn's opening, text and closing segments as structs of ``text`` and ``loss``."""

        def to_struct(fmt: TurnFormat, opening: Column) -> Column:
            struct = F.struct(
                *(F.lit(value).alias(name) for name, value in asdict(fmt).items())
            )
            return struct.withField("opening", opening)

        prefix, _, suffix = self.other.opening.partition(ROLE)
        fmt = to_struct(
            self.other, F.concat(F.lit(prefix), self.escaped(role), F.lit(suffix))
        )
        for name, role_fmt in self.frames.items():
            fmt = F.when(
                role == name, to_struct(role_fmt, F.lit(role_fmt.opening))
            ).otherwise(fmt)
        parts = (
            (
                F.concat(F.when(is_first, self.begin).otherwise(""), fmt["opening"]),
                F.lit(False),
            ),
            (self.escaped(text), fmt["learn_text"]),
            (fmt["closing"], fmt["learn_closing"]),
        )
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parsed(self, formatted_text: Column) -> Column:
        """Parse a formatted conversation back into the ``role`` and ``text`` of each turn."""
        prefix, _, suffix = self.other.opening.partition(ROLE)
        role_formats = sorted(
            self.frames.items(), key=lambda item: -len(item[1].opening)
        )
        patterns = {
            role: f"{_escape_regex(fmt.opening)}(.*?){_escape_regex(fmt.closing)}"
            for role, fmt in role_formats
        }
        fallback = f"{_escape_regex(prefix)}(.*?){_escape_regex(suffix)}(.*?){_escape_regex(self.other.closing)}"

        def parse_turn(turn: Column) -> Column:
            def extract(pattern: str, group: int) -> Column:
                return self.unescaped(
                    F.regexp_extract(turn, rf"(?s)\A{pattern}\z", group)
                )

            result = F.struct(
                extract(fallback, 1).alias("role"), extract(fallback, 2).alias("text")
            )
            for role, fmt in reversed(role_formats):
                role_turn = F.struct(
                    F.lit(role).alias("role"), extract(patterns[role], 1).alias("text")
                )
                result = F.when(turn.startswith(fmt.opening), role_turn).otherwise(
                    result
                )
            return result

        turn_pattern = "(?s)" + "|".join([*patterns.values(), fallback])
        body = F.substr(formatted_text, F.lit(len(self.begin) + 1))
        return F.transform(
            F.regexp_extract_all(body, F.lit(turn_pattern), 0), parse_turn
        )


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches the text literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


INSTRUCTION_TEMPLATE = ChatTemplate(
    frames={
        "system": TurnFormat("[SYS] ", " [/SYS]"),
        "user": TurnFormat("[INST] ", " [/INST]"),
        "assistant": TurnFormat(" ", "</s>", learn_text=True),
    },
    other=TurnFormat("[ROLE]{role}[/ROLE] ", " [END]"),
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[/ROLE]",
        "[END]",
    ),
    begin="<s>",
)

HEADER_TEMPLATE = ChatTemplate(
    frames={
        "assistant": TurnFormat(
            "<|role|>assistant<|text|>", "<|end|>", True, learn_closing=True
        )
    },
    other=TurnFormat("<|role|>{role}<|text|>", "<|end|>"),
    controls=("<|role|>", "<|text|>", "<|end|>"),
)


def turn_segments(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return ``conv_id``, 0-based ``position``, ``role``, ``is_allowed`` and ``segments`` per turn.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text is treated as
    empty, and all rows with a null ID form one conversation. Turns are ordered by number (nulls
    first), then by role and text; duplicate rows count as separate turns. Out-of-order turns are
    still formatted. Conversations with very many turns are distributed across tasks.
    """
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    groups = OrderedGroups.of(
        turns_df.select("conv_id", "turn", *filled_cols),
        ["conv_id"],
        ["turn", "role", "text"],
    )
    role = F.col("role")
    indexed_df = (
        groups.with_previous("state", role)
        .with_total_before("position", F.lit(1))
        .rows()
    )
    return indexed_df.select(
        "conv_id",
        "position",
        "role",
        template.order.allows(F.col("state"), role).alias("is_allowed"),
        template.segments(role, F.col("text"), F.col("position") == 0).alias(
            "segments"
        ),
    )


def format_conversations(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate :func:`turn_segments` into one training example per conversation.

    Returns ``conv_id``, ``n_turns``, ``segments`` and their concatenated ``text``. ``first_error``
    is the position of the first out-of-order turn, or ``n_turns`` if the conversation ends too
    early; ``is_valid`` is true if there is no error. Like a document, each conversation must fit in
    a single row. For longer conversations, write the output of :func:`turn_segments` instead.
    """
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "role", "segments"))
    )
    conversations_df = (
        turn_segments(turns_df, template)
        .groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            F.min(F.when(~F.col("is_allowed"), F.col("position"))).alias("first_error"),
            sorted_turns.alias("turns"),
        )
    )
    is_finished = F.element_at("turns", -1)["role"].isin(*template.order.final)
    first_error = F.coalesce("first_error", F.when(~is_finished, F.col("n_turns")))
    return conversations_df.select(
        "conv_id",
        "n_turns",
        first_error.isNull().alias("is_valid"),
        first_error.alias("first_error"),
        F.flatten("turns.segments").alias("segments"),
    ).withColumn("text", F.array_join("segments.text", ""))


def round_trip_digests(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse and hash formatted conversations for round-trip validation against the input.

    ``turns_sha256`` hashes the role, newline, text and newline of each turn parsed from the text.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped segments that contribute to the loss.
    """
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_texts = F.transform(
        loss_segments, lambda segment: template.unescaped(segment["text"])
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parsed(F.col("text")),
            "learned": F.array_join(loss_texts, ""),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "is_valid",
        "first_error",
    )
