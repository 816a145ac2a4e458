"""Split batches of text into words and hash them without allocating a string per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.hashing import span_hashes
from starload.llm.ragged import Ragged

# UTF-8 byte prefixes of Latin-1 symbols, of general and CJK punctuation, and of kana and Chinese
# characters.
_LATIN_SYMBOL = 0xC2
_PUNCTUATION_FIRST = (0xE2, 0xE3)
_PUNCTUATION_SECOND = 0x80
_IDEOGRAPHS = range(0xE3, 0xEA)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes. The range check relies on unsigned wraparound."""
    return (data == 0x20) | (data - 0x09 < 5)


def _is_word_part(data: np.ndarray) -> np.ndarray:
    return (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``. ``starts`` has one row per text."""

    data: np.ndarray
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace without normalizing."""
        text = Ragged.from_bytes(texts)
        return cls._runs(text, ~is_space(text.values), text.offsets)

    @classmethod
    def with_punctuation(cls, texts: pa.Array) -> Words:
        """Split without normalizing, treating each run of ASCII punctuation as a separate word."""
        text = Ragged.from_bytes(texts)
        boundaries = np.flatnonzero(np.diff(_is_word_part(text.values))) + 1
        return cls._runs(
            text, ~is_space(text.values), np.concatenate((text.offsets, boundaries))
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Lowercase, split and drop punctuation. Each Chinese or Japanese character is one word."""
        text = Ragged.from_bytes(pc.utf8_lower(texts))
        data = text.values
        in_word = _is_word_part(text.values)

        symbols = np.flatnonzero(data == _LATIN_SYMBOL)
        in_word[symbols[:, None] + np.arange(2)] = False
        lead_pos = np.flatnonzero(data >= 0xE0)
        is_punct = np.isin(data[lead_pos], _PUNCTUATION_FIRST) & (
            data[lead_pos + 1] == _PUNCTUATION_SECOND
        )
        in_word[lead_pos[is_punct][:, None] + np.arange(3)] = False
        cjk_starts = lead_pos[np.isin(data[lead_pos], _IDEOGRAPHS)]
        return cls._runs(
            text, in_word, np.concatenate((text.offsets, cjk_starts, cjk_starts + 3))
        )

    @classmethod
    def made_of(cls, texts: pa.Array, is_word_byte: np.ndarray) -> Words:
        """Extract runs of bytes for which the lookup table ``is_word_byte`` is true."""
        text = Ragged.from_bytes(texts)
        return cls._runs(text, is_word_byte.take(text.values), text.offsets)

    @classmethod
    def _runs(cls, text: Ragged, in_word: np.ndarray, boundaries: np.ndarray) -> Words:
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[boundaries] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            text.values, Ragged(starts, np.searchsorted(starts, text.offsets)), lengths
        )

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Hash each word, or only its first ``prefix_bytes`` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return self.starts.holding(span_hashes(self.data, self.starts.values, lengths))
