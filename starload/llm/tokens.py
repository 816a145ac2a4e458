"""Tokenize texts with a public tokenizer and count their tokens.

Texts are rebatched by byte size and split into segments at the tokenizer's own boundaries. This
avoids passing long texts to the library, where encoding takes about 100x their size in memory.
Frequent segments are encoded only once per task, which saves most of the work.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import ID, map_texts
from starload.llm.ragged import Ragged
from starload.llm.words import is_space

# Larger batches deduplicate more segments, but a batch takes about 12x its size in memory.
ENCODING_BATCH_BYTES = 2**20

_CACHE_BYTES = 2**20
_SEGMENTS_PER_CALL = 2**13
_SEGMENTS_PER_STRING = 64
# Texts are split only if the tokenizer encodes this probe identically with and without splitting.
_PROBE = "A probe's  text,\tit has\n\nlines.\n and 12 345 é \u00a0 \u2581 x <s> (漢 字) end. "


class Vocabulary(ABC):
    """A tokenizer file, serialized as bytes so executors do not need access to its path.

    No BOS/EOS tokens, truncation or padding are applied. Special tokens within a text follow the
    tokenizer library's default handling.
    """

    # Whether to drop the space at a split point because the tokenizer adds its own prefix space.
    _drops_space = False

    def __init__(self, content: bytes):
        self._content = content
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __reduce__(self) -> tuple:
        return type(self), (self._content,)

    @staticmethod
    def load(name: str, directory: str | None = None) -> Vocabulary:
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

        Relative names are resolved against ``directory``, which defaults to ``$TOKENIZER_DIR``.
        """
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix == ".model":
            return _SentencePieceEncoder(path.read_bytes())
        if path.suffix != ".json":
            raise ValueError(f"{path} is neither a .json nor a .model file")
        content = path.read_bytes()
        return (
            _ByteLevelEncoder
            if _ByteLevelEncoder.describes(json.loads(content))
            else _HuggingFaceEncoder
        )(content)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        segments, encoded = self._encode_segments(texts, self._may_cut)
        return segments.holding(encoded.sizes[segments.values]).sums()

    def ids(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text."""
        return self._ids(texts, self._may_cut)

    @abstractmethod
    def _encode(self, segments: pa.Array) -> Ragged:
        """Encode the segments to token IDs in a single batched library call."""

    @cached_property
    def _may_cut(self) -> bool:
        probe = pa.array([_PROBE])
        return np.array_equal(
            self._ids(probe, True).values, self._ids(probe, False).values
        )

    def _ids(self, texts: pa.Array, split: bool) -> Ragged:
        segments, encoded = self._encode_segments(texts, split)
        ordered_ids = encoded.to_lists().take(segments.values)
        offsets = ordered_ids.offsets.to_numpy()[segments.offsets].astype(np.int64)
        return Ragged(ordered_ids.values.to_numpy(), offsets)

    def _encode_segments(self, texts: pa.Array, split: bool) -> tuple[Ragged, Ragged]:
        """Return each text's indices into the distinct segments, and those segments' token IDs."""
        text = Ragged.from_bytes(texts)
        is_start = _word_ends(text) if split else np.zeros(len(text.values) + 1, bool)
        if self._drops_space:
            text, is_start = _remove_single_spaces(text, is_start)
        is_start[text.offsets] = True
        starts = np.flatnonzero(is_start)
        segments = Ragged(text.values, starts).to_bytes().dictionary_encode()
        encoded = self._recall_or_encode(segments.dictionary.cast(pa.string()))
        return (
            Ragged(segments.indices.to_numpy(), np.searchsorted(starts, text.offsets)),
            encoded,
        )

    def _recall_or_encode(self, distinct_segments: pa.Array) -> Ragged:
        """Encode with a cache of the first segments seen in a task, which include the frequent ones."""
        indices = (
            pc.index_in(distinct_segments, self._known).fill_null(-1).to_numpy().copy()
        )
        uncached = distinct_segments.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))
        batches = (
            uncached.slice(i, _SEGMENTS_PER_CALL)
            for i in range(0, len(uncached), _SEGMENTS_PER_CALL)
        )
        new_ids = (self._encode(batch).to_lists() for batch in batches)
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if self._known.nbytes + uncached.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return Ragged.from_lists(ids.take(indices))


class _SentencePieceEncoder(Vocabulary):
    _drops_space = True

    @cached_property
    def _library(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._content)

    def _encode(self, segments: pa.Array) -> Ragged:
        return _ragged_ids(self._library.encode(segments.to_pylist(), num_threads=1))


class _HuggingFaceEncoder(Vocabulary):
    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The library's word cache outlives the tokenizer and would leak worker memory on each task.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    def _encode(self, segments: pa.Array) -> Ragged:
        encodings = self._library.encode_batch_fast(
            segments.to_pylist(), add_special_tokens=False
        )
        return _ragged_ids([encoding.ids for encoding in encodings])


class _ByteLevelEncoder(_HuggingFaceEncoder):
    """A lossless byte-level tokenizer, where token byte lengths identify segment boundaries.

    This allows many segments to be concatenated and encoded as one string, which is twice as fast.
    """

    @staticmethod
    def describes(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not config["model"].get("end_of_word_suffix")
            and not config["model"].get("continuing_subword_prefix")
            and not any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._library.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._library.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _encode(self, segments: pa.Array) -> Ragged:
        text = Ragged.from_bytes(segments)
        can_concat = _word_ends(Ragged(text.values, text.offsets[[0, -1]]))[
            text.offsets
        ]
        can_concat[::_SEGMENTS_PER_STRING] = False
        concatenated = Ragged(text.values, text.offsets[~can_concat]).to_bytes()
        ids = super()._encode(concatenated.cast(pa.string())).values
        token_ends = np.cumsum(self._token_bytes[ids])
        return Ragged(ids, np.searchsorted(token_ends, text.offsets, side="right"))


def _ragged_ids(id_lists: list[list[int]]) -> Ragged:
    sizes = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return Ragged.of_sizes(
        np.fromiter(chain.from_iterable(id_lists), np.int32, sizes.sum()), sizes
    )


def _word_ends(text: Ragged) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes directly after a word, with an extra end entry."""
    data = text.values
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
    # Non-ASCII whitespace and the tokenizers' space marker have UTF-8 lead bytes C2 or E1 to E3.
    is_end[np.flatnonzero(data == 0xC2) + 2] = False
    is_end[np.flatnonzero(data - 0xE1 < 3) + 3] = False
    is_end[text.offsets] = False
    return is_end


def _remove_single_spaces(
    text: Ragged, is_end: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Remove single spaces between words and return the text with a mask of the split points."""
    data, is_split = text.values, is_end.copy()
    is_split[:-2] &= (data[:-1] == 0x20) & (data[1:] > 0x20) & (data[1:] < 0x80)
    is_split[text.offsets - 1] = False
    return text.where(~is_split[:-1]), np.roll(is_split, 1)[~is_split]


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 1024, keep: Sequence[str] = ID
) -> DataFrame:
    """Return ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) per row.

    Null and empty texts have zero bytes and tokens. There is no shuffle, and token IDs stay local
    to each task.
    """

    def count_batch(texts: pa.Array) -> tuple:
        return pc.binary_length(texts), vocabulary.lengths(texts)

    schema = "n_bytes BIGINT, n_tokens BIGINT"
    counts = map_texts(
        docs, count_batch, schema, keep, batch_bytes=ENCODING_BATCH_BYTES
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
