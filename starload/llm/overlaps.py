"""Compute set overlaps within one tile of the Jaccard join using an inverted index."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from starload.llm.ragged import Ragged
from starload.operators.components import label_components

# Number of postings or matrix cells held in memory at a time.
_BATCH_SIZE = 2**20
# A posting list is heavy if it produces at least this many set pairs and this share of all pairs.
_HEAVY_PAIRS, _HEAVY_SHARE = 64, 1 / 256


def scan_tile(tile: pa.Table, threshold: Fraction, boundary: int) -> pa.Table:
    """Find matching sets between two chunks of a group, or within a single chunk.

    A pair is skipped if both sets are small, share a clique, or co-occur in an earlier group.
    Returns one row per matched set rather than per pair: ``links`` is its number of matching
    documents, and ``partner`` is the representative of its connected component within the tile.
    """
    tile = tile.sort_by("is_second").combine_chunks().to_batches()[0]
    n_left = len(tile) - tile["is_second"].true_count
    is_diagonal = tile["first_chunk"][0] == tile["second_chunk"][0]
    right_start = 0 if is_diagonal else n_left
    left = tile.slice(0, n_left)
    right = tile.slice(right_start)

    def count_shared(column: str) -> np.ndarray:
        return count_overlaps(
            Ragged.from_lists(left[column]), Ragged.from_lists(right[column])
        )

    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "n_shingles", "copies")
    )
    l_sizes = sizes[:n_left, None]
    r_sizes = sizes[None, right_start:]
    overlap = count_shared("shingles")
    linked = threshold.denominator * overlap >= threshold.numerator * (
        l_sizes + r_sizes - overlap
    )
    linked &= ((l_sizes > boundary) | (r_sizes > boundary)) & (
        count_shared("earlier_groups") == 0
    )
    cliques = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    linked &= (cliques[:n_left, None] != cliques[right_start:]) | (
        cliques[right_start:] < 0
    )

    edges = np.array(np.nonzero(np.triu(linked, 1) if is_diagonal else linked))
    edges[1] += right_start
    links = np.zeros(len(tile), np.int64)
    np.add.at(links, edges.ravel(), copies[edges[::-1]].ravel())
    representatives = ids[label_components(len(tile), edges)]
    return pa.table({"set_id": ids, "partner": representatives, "links": links}).filter(
        links > 0
    )


def count_overlaps(probes: Ragged, indexed: Ragged) -> np.ndarray:
    """Return the intersection size of each probe set with each indexed set.

    Light posting lists in the inverted index are scanned, incrementing a count for each match.
    Heavy lists contain so many sets that they are counted by dense matrix multiplication instead.
    """
    shape = (len(probes), len(indexed))
    terms, codes = np.unique(
        np.concatenate((probes.values, indexed.values)), return_inverse=True
    )
    probe_codes = codes[: len(probes.values)]
    indexed_codes = codes[len(probes.values) :]
    posting_sizes = np.bincount(indexed_codes, minlength=len(terms))
    index = Ragged.of_sizes(indexed.rows[np.argsort(indexed_codes)], posting_sizes)
    pair_counts = np.bincount(probe_codes, minlength=len(terms)) * posting_sizes
    is_heavy = pair_counts >= max(_HEAVY_PAIRS, _HEAVY_SHARE * shape[0] * shape[1])

    counts = np.zeros(shape, np.int64)
    probe_rows = probes.rows
    light_positions = np.flatnonzero(~is_heavy[probe_codes])
    for batch in np.array_split(
        light_positions, pair_counts[~is_heavy].sum() // _BATCH_SIZE + 1
    ):
        postings = index.take(probe_codes[batch])
        cells = (
            np.repeat(probe_rows[batch] * shape[1], postings.sizes) + postings.values
        )
        np.add.at(counts.ravel(), cells, 1)

    heavy_codes = np.flatnonzero(is_heavy)
    step = max(1, _BATCH_SIZE // max(*shape, 1))
    for start in range(0, len(heavy_codes), step):
        batch = heavy_codes[start : start + step]
        probe_matrix = np.zeros((shape[0], len(batch)), np.float32)
        in_batch = (
            is_heavy[probe_codes]
            & (probe_codes >= batch[0])
            & (probe_codes <= batch[-1])
        )
        probe_matrix[
            probe_rows[in_batch], np.searchsorted(batch, probe_codes[in_batch])
        ] = 1
        index_matrix = np.zeros((len(batch), shape[1]), np.float32)
        postings = index.take(batch)
        index_matrix[postings.rows, postings.values] = 1
        counts += (probe_matrix @ index_matrix).astype(np.int64)
    return counts
