"""Vectorized 64-bit hashing of byte spans and token n-grams."""

from __future__ import annotations

import numpy as np

from starload.llm.ragged import Ragged

# The constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 2**64))
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def bucket_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket index below ``2 ** bits``."""
    return (hashes >> (64 - bits)).view(np.int64)


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Read the 4 or 8 bytes at each offset from 0 to ``len(data)`` as one zero-padded integer."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span. The hash depends only on the span's content."""
    windows = byte_windows(data, 8)
    heads = windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * _FIRST_MIX)

    long_idx = np.flatnonzero(lengths > 8)
    blocks = Ragged.ranges(1, (lengths[long_idx] - 1) // 8)
    spans = long_idx[blocks.rows]
    offset = 8 * blocks.values
    tails = (
        windows[starts[spans] + offset]
        & _LOW_BYTES[np.minimum(lengths[spans] - offset, 8)]
    )
    hashes[long_idx] += blocks.holding(
        mix64(tails + offset.astype(np.uint64) * _SECOND_MIX)
    ).sums()
    return hashes


class KarpRabin:
    """Polynomial rolling hash that hashes any contiguous span of tokens in constant time."""

    def __init__(self, tokens: np.ndarray):
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * np.cumprod(np.full(len(tokens), GOLDEN)), out=self._sums[1:])
        self._inverse_powers = np.cumprod(np.full(len(tokens), _GOLDEN_INVERSE))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]


def ngram_hashes(tokens: Ragged, n: int, whole_if_short: bool = False) -> Ragged:
    """Hash each row's n-grams in order, optionally treating a row shorter than ``n`` as one."""
    sizes = tokens.sizes
    counts = np.maximum(sizes - n + 1, sizes > 0 if whole_if_short else 0)
    starts = Ragged.ranges(tokens.offsets[:-1], counts)
    lengths = np.repeat(np.minimum(sizes, n), counts) if whole_if_short else n
    return starts.holding(mix64(KarpRabin(tokens.values).of(starts.values, lengths)))
