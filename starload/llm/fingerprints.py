"""Text fingerprinting with closed syncmers (Edgar, 2021), and positional fingerprint matching.

A k-mer (k consecutive bytes) is a closed syncmer if its minimum s-mer, by hash, is its first or its
last. These k-mers serve as anchors. Selection is context-free, so a passage has the same anchors in
every text that contains it. Any k - s consecutive k-mers include at least one syncmer, so a shared
passage of 2k - s - 1 bytes is guaranteed to produce a shared anchor.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starload.llm.batches import (
    ID,
    rebatch_by_bytes,
    map_batches,
    map_texts,
    whole_text,
)
from starload.llm.hashing import GOLDEN, byte_windows, span_hashes
from starload.llm.ragged import Ragged

# An anchor is serialized as its delta from the previous position plus a 40-bit hash: 6 bytes, or
# 8 base64 characters.
_HASH_BITS = 40
_ANCHOR_BYTES = 6
_ANCHOR_CHARACTERS = 8
_MATCH_FIELDS = ("start", "other_start", "length")
_MATCHES = "ARRAY<STRUCT<start: BIGINT, other_start: BIGINT, length: BIGINT>>"


@dataclass(frozen=True)
class Anchors:
    """The anchors of a batch of texts: one row of ``hashes`` per text, and their byte offsets."""

    hashes: Ragged
    starts: np.ndarray

    def encoded(self) -> pa.StringArray:
        deltas = self.starts - np.roll(self.starts, 1) * (self.hashes.places > 0)
        packed = (self.hashes.values << 8 | deltas.astype(np.uint64)).astype("<u8")
        raw = packed.view(np.uint8).reshape(-1, 8)[:, :_ANCHOR_BYTES].tobytes()
        characters = np.frombuffer(base64.b64encode(raw), np.uint8)
        serialized = Ragged(characters, self.hashes.offsets * _ANCHOR_CHARACTERS)
        return serialized.to_bytes().cast(pa.string())

    @classmethod
    def decoded(cls, fingerprints: pa.Array) -> Anchors:
        serialized = Ragged.from_bytes(fingerprints)
        raw = np.frombuffer(base64.b64decode(serialized.values.tobytes()), np.uint8)
        padded = np.pad(
            raw.reshape(-1, _ANCHOR_BYTES), ((0, 0), (0, 8 - _ANCHOR_BYTES))
        )
        packed = padded.ravel().view("<u8")
        hashes = Ragged(packed >> 8, serialized.offsets // _ANCHOR_CHARACTERS)
        delta_sums = np.concatenate(([0], np.cumsum(packed & 255, dtype=np.int64)))
        return cls(hashes, delta_sums[1:] - delta_sums[hashes.offsets[hashes.rows]])


@dataclass(frozen=True)
class Syncmers:
    """Builds fingerprints with about 2 / (k - s + 1) anchors per UTF-8 byte.

    A text too short to contain a syncmer is hashed as a single anchor. A null or empty text has no
    anchors, and its fingerprint is the empty string. Identical texts have identical fingerprints.
    """

    k: int = 32
    s: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.s <= 8 or not 0 < self.k - self.s < 256:
            raise ValueError("s must be from 1 to 8, and k larger by 1 to 255")

    def fingerprints(self, docs: DataFrame, keep: Sequence[str] = ID) -> DataFrame:
        """Return each row's ``n_anchors`` and a ``fingerprint`` of anchor hashes and positions."""

        def fingerprint_batch(texts: pa.Array) -> tuple:
            anchors = self.anchors(texts)
            return anchors.hashes.sizes, anchors.encoded()

        return map_texts(
            docs, fingerprint_batch, "n_anchors BIGINT, fingerprint STRING", keep
        )

    def compare(
        self, docs: DataFrame, other_cols: Sequence[str], keep: Sequence[str] = ID
    ) -> DataFrame:
        """Compute each row's ``fingerprint`` and match it against the texts in ``other_cols``.

        A column ``x`` produces ``x_fingerprint``, the similarity ``near_x``, and ``x_matches``; see
        :meth:`match`.
        """
        columns = ["fingerprint STRING"]
        for name in other_cols:
            columns += [
                f"{name}_fingerprint STRING, near_{name} DOUBLE, {name}_matches {_MATCHES}"
            ]
        added_schema = StructType.fromDDL(", ".join(columns))
        keep_cols = [name for name in keep if name.lower() not in added_schema.names]
        input_df = docs.select(*keep_cols, *map(whole_text, ("text", *other_cols)))
        schema = StructType(
            [*input_df.schema.fields[: len(keep_cols)], *added_schema.fields]
        )
        names = schema.names

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, texts=1 + len(other_cols)):
                left, *others = map(self.anchors, batch.columns[len(keep_cols) :])
                results = [*batch.columns[: len(keep_cols)], left.encoded()]
                for right in others:
                    results += [right.encoded(), *self.match(left, right)]
                yield pa.record_batch(results, names)

        return map_batches(input_df, compare_batches, schema)

    def anchors(self, texts: pa.Array) -> Anchors:
        """Extract the anchors from a batch of non-null texts."""
        text = Ragged.from_bytes(texts)
        smer_hashes = self.inner_order(
            np.concatenate((text.values, np.zeros(self.k, np.uint8)))
        )
        size, last = len(text.values), self.k - self.s
        minima = _sliding_minimum(smer_hashes, last + 1)[:size]
        is_anchor = (smer_hashes[:size] == minima) | (
            smer_hashes[last : last + size] == minima
        )
        tail_lengths = np.minimum(text.sizes, self.k - 1)
        is_anchor[
            Ragged.ranges(text.offsets[1:] - tail_lengths, tail_lengths).values
        ] = False

        no_syncmer = ~text.holding(is_anchor).sums() & (text.sizes > 0)
        is_anchor[text.offsets[:-1][no_syncmer]] = True
        positions = np.flatnonzero(is_anchor)
        starts = Ragged(positions, np.searchsorted(positions, text.offsets))
        rows = starts.rows
        hashes = span_hashes(
            text.values, positions, np.where(no_syncmer, text.sizes, self.k)[rows]
        )
        return Anchors(
            starts.holding(hashes >> (64 - _HASH_BITS)), positions - text.offsets[rows]
        )

    def inner_order(self, data: np.ndarray) -> np.ndarray:
        """Return the hash used to rank the s-mer at each position."""
        smers = byte_windows(data, 8) & np.uint64(2 ** (8 * self.s) - 1)
        return (smers * GOLDEN >> 32).astype(np.uint32)

    def match(self, left: Anchors, right: Anchors) -> tuple[np.ndarray, pa.ListArray]:
        """Return the row-wise similarity of two fingerprints and their shared passages.

        The n-th occurrence of an anchor in one text matches its n-th occurrence in the other. The
        similarity is the multiset Jaccard index of the anchors, from 0 to 1, and 1 for two empty
        texts. A passage is a run of matched anchors that are all shifted by the same offset. It has
        a ``start`` and an ``other_start`` in bytes, and a ``length`` that extends to k bytes past
        the start of its last anchor.
        """
        match_indices = _match_anchors(left.hashes, right.hashes)
        is_matched = match_indices >= 0
        match_counts = left.hashes.holding(is_matched).sums(np.int64)
        union_sizes = left.hashes.sizes + right.hashes.sizes - match_counts
        similarity = np.where(
            union_sizes > 0, match_counts / np.maximum(union_sizes, 1), 1.0
        )

        shifts = np.append(right.starts, 0)[match_indices] - left.starts
        extends_run = np.zeros(len(match_indices) + 1, bool)
        extends_run[1:-1] = (
            is_matched[1:] & is_matched[:-1] & (shifts[1:] == shifts[:-1])
        )
        extends_run[left.hashes.offsets] = False
        run_starts = np.flatnonzero(is_matched & ~extends_run[:-1])
        starts = left.starts[run_starts]
        ends = left.starts[is_matched & ~extends_run[1:]] + self.k
        passages = pa.StructArray.from_arrays(
            [starts, starts + shifts[run_starts], ends - starts], _MATCH_FIELDS
        )
        offsets = pa.array(np.searchsorted(run_starts, left.hashes.offsets), pa.int32())
        return similarity, pa.ListArray.from_arrays(offsets, passages)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _match_anchors(left: Ragged, right: Ragged) -> np.ndarray:
    """Return, for each left hash, the index of the matching right hash in the same row, or -1."""

    def sort_keys(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
        keys = hashes.rows << _HASH_BITS | hashes.values.view(np.int64)
        order = np.argsort(keys, kind="stable")
        return keys[order], order

    (left_keys, left_order), (right_keys, right_order) = sort_keys(left), sort_keys(
        right
    )
    occurrence = np.arange(len(left_keys)) - np.searchsorted(left_keys, left_keys)
    positions = np.minimum(
        np.searchsorted(right_keys, left_keys) + occurrence, len(right_keys)
    )
    is_matched = np.append(right_keys, -1)[positions] == left_keys
    match_indices = np.full(len(left_keys), -1)
    match_indices[left_order[is_matched]] = right_order[positions[is_matched]]
    return match_indices
