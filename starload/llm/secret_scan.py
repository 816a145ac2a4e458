"""Detect and redact keys and passwords using regex patterns and a randomness model."""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm import markov
from starload.llm.batches import ID, map_batches, map_texts, whole_text
from starload.llm.ragged import Ragged
from starload.llm.selection import sampled_texts
from starload.llm.words import Words
from starload.sources.scratch import materialize, scratch_scope


class _Rule(NamedTuple):
    """A detection rule: ``clue`` prefilters texts, and ``group`` of ``pattern`` is the secret."""

    kind: str
    clue: str
    pattern: str
    group: int
    min_length: int


_RULES = (
    _Rule(
        "assign",
        r"(?i)passw|secret|token|api_?key",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    _Rule("access", r"AKIA", r"AKIA[A-Z0-9]+", 0, 16),
    _Rule("hex", r"[0-9a-f]{32}", r"[0-9a-f]{32,}", 0, 32),
)
PATTERN_KINDS = tuple(rule.kind for rule in _RULES)
RANDOM_KIND = "random"

_SAMPLES_PER_TEXT = 24
# Strings with fewer distinct characters are separators or padding, regardless of their score.
_MIN_CHARACTERS = 8


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects four kinds of secret.

    ``assign`` is a keyword like "password" with its value, ``access`` is a cloud access key, and
    ``hex`` is a long hexadecimal string. These are matched independently, so spans may overlap.
    ``random`` is any other run of at least ``min_length`` key characters whose log-likelihood ratio
    (random string versus identifier) is at least ``min_log_ratio`` nats per character.
    """

    model: markov.RandomnessModel
    min_length: int = 20
    min_log_ratio: float = 1.0

    def scan(self, docs: DataFrame, keep: Sequence[str] = ID) -> DataFrame:
        """Return each row's ``spans``: ``kind``, ``start`` and ``end``, in 0-based code points.

        Spans are sorted by start, then by kind as listed above. Null or empty text has no spans.
        """
        schema = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
        return map_texts(docs, lambda texts: [self.spans(texts)], schema, keep)

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each secret with ``mask``, preserving all rows and columns. Null text stays null.

        Only the value of an assignment is masked, so its name still shows what was redacted.
        """

        def redact_batch(texts: pa.Array) -> list:
            spans = self.spans(texts, values_only=True)
            has_secret = np.array([bool(row_spans) for row_spans in spans])
            masked = [
                _mask_spans(texts[i].as_py(), spans[i], mask)
                for i in has_secret.nonzero()[0]
            ]
            return [
                pc.replace_with_mask(texts, has_secret, pa.array(masked, texts.type))
            ]

        row = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), ""))
        df = map_texts(
            docs.select(row.alias("row"), "text"), redact_batch, "text STRING", ["row"]
        )
        redacted_row = F.col("row").withField("text", F.concat("row.text", "text"))
        return df.select(redacted_row.alias("row")).select("row.*")

    def spans(self, texts: pa.Array, values_only: bool = False) -> list[list[Span]]:
        """Find secret spans for each text in a batch. ``values_only`` excludes assignment names."""
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule in _RULES:
            span_group = rule.group if values_only else 0
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.clue)
            ).to_pylist():
                for match in re.finditer(rule.pattern, texts[row].as_py()):
                    if len(match[rule.group]) >= rule.min_length:
                        findings[row].append(Span(rule.kind, *match.span(span_group)))
        random_spans = defaultdict(list)
        for row, span in self._random_spans(texts):
            random_spans[row].append(span)
        return [
            _merge_spans(spans, random_spans.get(i, ()))
            for i, spans in enumerate(findings)
        ]

    def _random_spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        runs = Words.made_of(texts, markov.CODES > 0)
        candidates = np.flatnonzero(runs.lengths >= self.min_length)
        byte_indices = Ragged.ranges(
            runs.starts.values[candidates], runs.lengths[candidates]
        )
        strings = byte_indices.holding(runs.data[byte_indices.values])
        is_random = self.model.score(strings) >= self.min_log_ratio
        hits = candidates[is_random & (strings.distinct().sizes >= _MIN_CHARACTERS)]
        if not len(hits):
            return

        rows = runs.starts.rows[hits]
        continuations = np.flatnonzero(runs.data >> 6 == 0b10)
        byte_offsets = np.array(
            [runs.starts.values[hits], Ragged.from_bytes(texts).offsets[rows]]
        )
        run_starts, text_starts = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        for row, start, length in zip(
            rows, run_starts - text_starts, runs.lengths[hits]
        ):
            yield int(row), Span(RANDOM_KIND, int(start), int(start + length))


def _merge_spans(pattern_spans: list[Span], random_spans: Sequence[Span]) -> list[Span]:
    """Combine spans in start order, dropping random spans contained in a pattern span."""
    spans = sorted(pattern_spans, key=lambda span: span.start)
    starts = [span.start for span in spans]
    max_end = list(accumulate((span.end for span in spans), max, initial=0))
    spans += [
        span
        for span in random_spans
        if max_end[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(spans, key=lambda span: span.start)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def labelled_samples(docs: DataFrame, most_documents: int = 1000) -> DataFrame:
    """Generate training data (``sample``, ``is_secret``) for use when no labels are available.

    Negatives are built from common programming words and the words of up to ``most_documents``
    documents, so the corpus's languages are not flagged as random. Positives are pattern matches
    from those documents, plus synthetic keys.
    """

    def generate_samples(text: str, seed: int) -> list[tuple[str, bool]]:
        rng = random.Random(seed)
        matches = (
            (rule, match)
            for rule in _RULES
            for match in re.finditer(rule.pattern, text)
        )
        keys = [match[rule.group] for rule, match in matches]
        keys += [markov.random_key(rng) for _ in range(_SAMPLES_PER_TEXT)]
        identifiers = markov.generate_identifiers(text, _SAMPLES_PER_TEXT, rng)
        return [(key, True) for key in keys] + [(name, False) for name in identifiers]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            samples = [
                sample for seed, text in rows for sample in generate_samples(text, seed)
            ]
            yield pa.record_batch(
                list(map(list, zip(*samples))), ["sample", "is_secret"]
            )

    sampled = sampled_texts(
        docs, docs.select("doc_id"), most_documents, ["doc_id", "text"]
    )
    synthetic_ids = docs.sparkSession.range(
        -(most_documents // 2) - 1, 0, numPartitions=1
    )
    seeded = sampled.union(
        synthetic_ids.withColumn("text", F.lit(markov.PROGRAMMING_WORDS))
    )
    seeded = seeded.select(
        F.xxhash64("doc_id").alias("seed"), whole_text().alias("text")
    )
    return map_batches(seeded, generate_batches, "sample STRING, is_secret BOOLEAN")


def train_scanner(docs: DataFrame) -> SecretScanner:
    """Train a scanner on the :func:`labelled_samples` of a corpus."""
    with scratch_scope():
        # Materialize the samples so each task does not run two Python workers at once.
        return SecretScanner(
            markov.train_randomness_model(materialize(labelled_samples(docs)))
        )
