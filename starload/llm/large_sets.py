"""The large-set path of the Jaccard join, which scans inverted lists within each group.

A large group is split into chunks, and each pair of chunks is a tile of bounded size. Such a group
usually consists mostly of near-duplicates of one text. Jaccard distance satisfies the triangle
inequality, so all sets within half the maximum distance of a centroid are linked to each other.
They form a *clique*, whose links are counted without pairwise comparison, and no tile pairs two of
its chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.overlaps import scan_tile
from starload.operators.lookup import lookup
from starload.sources.scratch import materialize

# Approximate sample size for computing a group's centroid. Any centroid gives the same links.
_MAJORITY_SAMPLE_SIZE = 24


@dataclass(frozen=True)
class ChunkSize:
    """Approximate limits on the number of sets and shingles per chunk."""

    sets: int = 512
    shingles: int = 2**19

    def chunks(self, group: Column) -> Column:
        """Return the number of chunks needed for a group's ``members`` and ``entries`` counts."""
        return F.ceil(
            F.greatest(group["members"] / self.sets, group["entries"] / self.shingles)
        )


def link_large_sets(
    sets: DataFrame, threshold: Fraction, boundary: int, chunk: ChunkSize
) -> DataFrame:
    """Return ``set_id``, ``partner`` and ``links`` for links involving a set above ``boundary``."""
    sets = sets.where(F.col("n_shingles") >= ceil(threshold * (boundary + 1)))
    members = _clique_members(
        sets.where(F.col("n_shingles") > boundary), threshold, chunk
    )
    if members is None:
        no_core = F.expr("struct(0 AS members, 0 AS entries, BIGINT(NULL) AS clique)")
        memberships = _group_memberships(sets).withColumns(
            {"clique": no_core["clique"], "core": no_core}
        )
        return _scan_tiles(memberships, threshold, boundary, chunk)

    memberships = _group_memberships(
        sets.join(members.select("set_id", "clique"), "set_id", "left")
    )
    memberships = lookup(
        memberships,
        _dominant_cliques(members),
        ["leader"],
        drawn_from=_group_memberships(sets),
    )
    return _scan_tiles(memberships, threshold, boundary, chunk).union(
        _links_in_cliques(members)
    )


def _group_memberships(sets: DataFrame) -> DataFrame:
    memberships = sets.select("*", F.posexplode("groups").alias("place", "group"))
    return memberships.withColumn("leader", F.col("group.leader"))


def _scan_tiles(
    memberships: DataFrame, threshold: Fraction, boundary: int, chunk: ChunkSize
) -> DataFrame:
    """Scan each group's tiles. ``core`` chunks come last and pair only with non-core chunks."""
    totals = ("members", "entries")
    core = F.struct(
        *(F.coalesce(f"core.{name}", F.lit(0)).alias(name) for name in totals)
    )
    non_core = F.struct(
        *((F.col("group")[name] - core[name]).alias(name) for name in totals)
    )
    n_core_chunks = chunk.chunks(core)
    n_non_core_chunks = chunk.chunks(non_core)
    in_core = F.col("clique") == F.col("core.clique")
    digest_hash = F.xxhash64("digest")
    chunk_id = F.when(in_core, n_non_core_chunks + F.pmod(digest_hash, n_core_chunks))
    n_paired_chunks = n_non_core_chunks + F.when(in_core, 0).otherwise(n_core_chunks)
    tiles = (
        memberships.where(n_paired_chunks > 0)
        .withColumn("own", chunk_id.otherwise(F.pmod(digest_hash, n_non_core_chunks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_chunks - 1)))
        .select(
            "leader",
            F.least("own", "other").alias("first_chunk"),
            F.greatest("own", "other").alias("second_chunk"),
            (F.col("own") > F.col("other")).alias("is_second"),
            F.slice("groups.leader", 1, "place").alias("earlier_groups"),
            *("set_id", "clique", "n_shingles", "copies", "shingles"),
        )
    )
    return tiles.groupBy("leader", "first_chunk", "second_chunk").applyInArrow(
        lambda tile: scan_tile(tile, threshold, boundary),
        "set_id BIGINT, partner BIGINT, links BIGINT",
    )


def _clique_members(
    sets: DataFrame, threshold: Fraction, chunk: ChunkSize
) -> DataFrame | None:
    """Return sets near their largest group's centroid, or None if no group has multiple chunks."""
    by_size = F.transform(
        "groups", lambda group: F.struct(group["members"], group.alias("group"))
    )
    largest = F.array_max(by_size)["group"]
    candidates = sets.where(chunk.chunks(largest) > 1).withColumn(
        "clique", largest["leader"]
    )
    if candidates.isEmpty():
        return None

    sample = candidates.where(
        F.pmod(F.xxhash64("digest"), largest["members"]) < _MAJORITY_SAMPLE_SIZE
    )
    centroids = sample.groupBy("clique").agg(
        _majority_values(F.collect_list("shingles")).alias("centre")
    )
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
    total_size = F.col("n_shingles") + F.size("centre")
    cutoff = (1 + threshold) / 2
    return materialize(
        lookup(candidates, materialize(centroids), ["clique"], "inner")
        .where(
            overlap * (cutoff.numerator + cutoff.denominator)
            >= total_size * cutoff.numerator
        )
        .select("set_id", "clique", "n_shingles", "copies", "groups")
    )


def _majority_values(sets: Column) -> Column:
    """Return the values that occur in more than half of the sets."""

    def filter_majority(sorted_values: Column) -> Column:
        half = (F.size(sets) / 2).cast("int")
        return F.filter(
            sorted_values, lambda value, i: F.get(sorted_values, i + half) == value
        )

    # Wrap the values in a single-element array so they are sorted once rather than once per value.
    return F.array_distinct(
        F.transform(F.array(F.sort_array(F.flatten(sets))), filter_majority)[0]
    )


def _dominant_cliques(members: DataFrame) -> DataFrame:
    """Return each group's ``leader`` and ``core``, the clique with the most members in it."""
    core = F.struct(
        F.count("*").alias("members"), F.sum("n_shingles").alias("entries"), "clique"
    )
    clique_totals = (
        _group_memberships(members).groupBy("leader", "clique").agg(core.alias("core"))
    )
    return materialize(clique_totals.groupBy("leader").agg(F.max("core").alias("core")))


def _links_in_cliques(members: DataFrame) -> DataFrame:
    cliques = members.groupBy("clique").agg(
        F.min("set_id").alias("partner"), F.sum("copies").alias("documents")
    )
    links = (F.col("documents") - F.col("copies")).alias("links")
    return lookup(members, materialize(cliques), ["clique"]).select(
        "set_id", "partner", links
    )
