"""Convert texts to sets of hashed word shingles and compute their inverted index keys."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.hashing import mix64, ngram_hashes
from starload.llm.ragged import Ragged
from starload.llm.words import Words

# Key posting lists on 48 bits of the hash to reduce shuffle size. Collisions only add comparisons.
_LIST_BITS = np.uint64(2**48 - 1)


def shingle_sets(texts: pa.Array, words: int) -> Ragged:
    """Return the distinct word shingle hashes of each text in ascending order."""
    tokens = Words.spaced(pc.ascii_lower(texts)).hashes()
    return ngram_hashes(tokens, words, whole_if_short=True).distinct()


def describe_sets(
    texts: pa.Array,
    words: int,
    threshold: Fraction,
    spare_lists: int,
    spare_share: float,
) -> tuple:
    """Return each set's size, digest, number of skippable posting lists, and posting list keys.

    Uses prefix filtering: a matching set lacks at most ``size - min_overlap`` of a set's shingles.
    If both index that many shingles plus ``count_extra`` more, in the same order, they share at
    least ``count_extra`` posting lists. Of the duplicates in a batch, only the first is indexed.
    """
    sets = shingle_sets(texts, words)
    sizes, digests = sets.sizes, set_digests(sets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)

    def count_extra(size: np.ndarray) -> np.ndarray:
        return 1 + spare_lists + (size * spare_share).astype(np.int64)

    _, first_indices = np.unique(digests.dictionary_encode().indices, return_index=True)
    prefix_len = np.zeros_like(sizes)
    prefix_len[first_indices] = (sizes - min_overlap + count_extra(sizes))[
        first_indices
    ]
    prefixes = sets.where(sets.places < np.repeat(prefix_len, sizes))
    max_skips = pa.array(
        np.minimum(count_extra(min_overlap), min_overlap) - 1, mask=prefix_len == 0
    )
    return (
        sizes,
        digests,
        max_skips,
        prefixes.holding(prefixes.values & _LIST_BITS).to_lists(),
    )


def set_digests(sets: Ragged) -> pa.BinaryArray:
    """Compute an order-independent 128-bit digest of each set."""
    return as_digests(sets.holding(digest_terms(sets.values)).sums())


def digest_terms(shingles: np.ndarray) -> np.ndarray:
    """Return two additive digest terms per shingle, so subset digests follow by subtraction."""
    return np.stack((shingles, mix64(shingles)), axis=-1)


def as_digests(sums: np.ndarray) -> pa.BinaryArray:
    return Ragged(sums.ravel(), np.arange(0, sums.size + 1, 2)).to_bytes()
