"""Running Karp-Rabin greedy string tiling (Wise, 1993) for a pair of token sequences."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from starload.llm.hashing import KarpRabin

_FIRST_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _MarkedTokens:
    """A token sequence that tracks which tokens are already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens.tolist()
        self.hashes = KarpRabin(tokens.astype(np.uint64))
        # The trailing sentinel stops matches at the right boundary and (as index -1) at the left.
        self.free = [True] * len(tokens) + [False]

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return ``(start, hash)`` for each window of ``length`` unmarked tokens."""
        free_before = np.cumsum([0, *self.free])
        starts = np.flatnonzero(free_before[length:] - free_before[:-length] == length)
        return zip(starts.tolist(), self.hashes.of(starts, length).tolist())


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find non-overlapping matches of at least ``min_match`` tokens, allowing reordering.

    The longest match is marked first, with ties broken by position in the item, then in the text.
    Each pass halves the search length and scans only the unmarked tokens.
    """
    item_seq = _MarkedTokens(item)
    text_seq = _MarkedTokens(text)
    tiles = []
    search_length = max(min_match, _FIRST_SEARCH_LENGTH)
    while True:
        heap = sorted(_maximal_matches(item_seq, text_seq, search_length))
        while heap:
            neg_length, item_pos, text_pos = heapq.heappop(heap)
            length = -neg_length
            free = [
                item_seq.free[item_pos + i] and text_seq.free[text_pos + i]
                for i in range(length)
            ]
            if all(free):
                item_seq.free[item_pos : item_pos + length] = text_seq.free[
                    text_pos : text_pos + length
                ] = [False] * length
                tiles.append(Tile(item_pos, text_pos, length))
                continue
            for is_free, offsets in groupby(range(length), free.__getitem__):
                offsets = list(offsets)
                if is_free and len(offsets) >= search_length:
                    heapq.heappush(
                        heap,
                        (-len(offsets), item_pos + offsets[0], text_pos + offsets[0]),
                    )
        if search_length == min_match or not any(item_seq.free):
            return sorted(tiles)
        search_length = max(min_match, search_length // 2)


def _maximal_matches(
    item: _MarkedTokens, text: _MarkedTokens, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item_start, text_start)`` for each maximal match of unmarked tokens."""

    def tokens_match(item_pos: int, text_pos: int) -> bool:
        return (
            item.free[item_pos]
            and text.free[text_pos]
            and item.tokens[item_pos] == text.tokens[text_pos]
        )

    starts_by_hash = defaultdict(list)
    for item_pos, window_hash in item.free_windows(search_length):
        starts_by_hash[window_hash].append(item_pos)
    for text_pos, window_hash in text.free_windows(search_length):
        for item_pos in starts_by_hash.get(window_hash, ()):
            if tokens_match(item_pos - 1, text_pos - 1):
                continue
            length = 0
            while tokens_match(item_pos + length, text_pos + length):
                length += 1
            if length >= search_length:
                yield -length, item_pos, text_pos
