"""An exact, size-aware Jaccard similarity join on word shingles.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (SIGMOD 2018),
with the required overlap of each pair derived from the two set sizes.

1. Deduplicate identical sets, recording the number of copies.
2. Add each set to the inverted lists of its prefix shingles in hash order. Two similar sets share
   many of these lists, so each can skip its longest ones, which is where boilerplate ends up.
   Lists with the same first member form a group, and sets with no candidate match are pruned.
3. Choose the size boundary between small and large sets that minimizes the total cost.
4. Link small sets by enumerating their subsets, which stays linear however many are similar.
5. Count the overlaps of large sets by scanning inverted lists within each group.

No step emits pairs, and the only approximation is that shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm import shingles
from starload.llm.batches import ID, map_texts
from starload.llm.large_sets import ChunkSize, link_large_sets
from starload.llm.selection import ROW_KEY, split_by_keys, with_row_key
from starload.llm.small_sets import link_small_sets, subset_count
from starload.operators.components import with_component
from starload.operators.lookup import lookup
from starload.operators.totals import with_group_totals
from starload.sources.scratch import materialize, materialize_with_cleanup

# Costs, in shuffled rows, of sending a set to one of its groups and of reading one list entry.
_VISIT_COST, _ENTRY_COST = 32, 0.01
_MAX_BOUNDARY = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text of fewer than ``words``
    words is a single shingle. A null text or one without words has no shingles and is never linked.

    The other settings affect performance but never the result. A set skips its ``spare_lists``
    longest inverted lists, plus ``spare_share`` more per shingle; increase the latter for a corpus
    in which most shingles recur by chance. At most two chunks of size ``chunk`` are compared at a
    time. ``boundary`` overrides the largest set size that is treated as small.
    """

    words: int = 5
    threshold: float = 0.8
    spare_lists: int = 64
    spare_share: float = 0.1
    chunk: ChunkSize = ChunkSize()
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0, up to 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        ``component_id`` is the smallest id in the row's connected component, including its own, and
        ``n_links`` counts the other rows directly linked to it. Rows with a duplicate or null id
        are compared like any others, each by its own text; a null id is never the smallest.
        """
        return materialize_with_cleanup(
            docs.sparkSession, lambda: self._components(docs, ID).drop("component")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the smallest id per connected component, preserving all columns."""
        keyed = with_row_key(docs)

        def compute_keep_flags() -> DataFrame:
            linked = materialize(self._components(keyed, ROW_KEY).where("n_links > 0"))
            representatives = (
                linked.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                .groupBy("component", "doc_id")
                .agg(F.min("text_hash").alias("text_hash"))
            )
            flagged = linked.select(*ROW_KEY, F.lit(False).alias("stays")).union(
                representatives.select(*ROW_KEY, F.lit(True))
            )
            return flagged.groupBy(*ROW_KEY).agg(F.max("stays").alias("stays"))

        flags = materialize_with_cleanup(docs.sparkSession, compute_keep_flags)
        candidates, unlinked = split_by_keys(keyed, flags.select("doc_id"))
        candidates = lookup(candidates, flags, ROW_KEY, nullable=ID).where(
            "stays IS NOT FALSE"
        )
        candidates = materialize(candidates.select(*ROW_KEY, "stays", "row"))
        deduplicated = candidates.where("stays").dropDuplicates(list(ROW_KEY))
        parts = (unlinked, candidates.where("stays IS NULL"), deduplicated)
        unlinked, unmatched, deduplicated = (part.select("row.*") for part in parts)
        return unlinked.union(unmatched).union(deduplicated)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _components(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        columns = "n_shingles BIGINT, digest BINARY, spare BIGINT, lists ARRAY<BIGINT>"
        summarize = partial(
            shingles.describe_sets,
            words=self.words,
            threshold=self._ratio,
            spare_lists=self.spare_lists,
            spare_share=self.spare_share,
        )
        # Use a surrogate key in the inverted lists, since any number of rows may share an id.
        row_id = F.monotonically_increasing_id().alias("entrant")
        summaries = materialize(
            map_texts(docs, summarize, columns, keep).select("*", row_id)
        )
        sets = materialize(
            summaries.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )

        candidates = materialize(
            _candidates(summaries).join(sets.drop("first_id"), "digest")
        )
        boundary = (
            self._cheapest_boundary(candidates)
            if self.boundary is None
            else self.boundary
        )
        shingled = self._with_shingles(candidates, docs)
        links = link_large_sets(shingled, self._ratio, boundary, self.chunk)
        if boundary:
            links = links.unionByName(link_small_sets(shingled, self._ratio, boundary))

        return lookup(
            summaries, _assign_components(sets, materialize(links)), ["digest"]
        ).select(
            *keep,
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "component",
        )

    def _cheapest_boundary(self, candidates: DataFrame) -> int:
        entries = F.col("n_shingles") * F.col("group.members")
        scan_cost = (
            _VISIT_COST * self.chunk.chunks(F.col("group")) + _ENTRY_COST * entries
        )
        by_size = (
            candidates.where(F.col("n_shingles") <= _MAX_BOUNDARY)
            .select("n_shingles", F.posexplode("groups").alias("place", "group"))
            .groupBy("n_shingles")
            .agg(F.count_if(F.col("place") == 0), F.sum(scan_cost))
            .collect()
        )
        return choose_size_boundary(
            {size: (n, cost) for size, n, cost in by_size}, self._ratio
        )

    def _with_shingles(self, candidates: DataFrame, docs: DataFrame) -> DataFrame:
        """Recompute the candidates' shingles, which is cheaper than storing them for every text."""
        shingle_size = self.words

        def shingle_batch(texts: pa.Array) -> tuple:
            sets = shingles.shingle_sets(texts, shingle_size)
            return shingles.set_digests(sets), sets.to_lists()

        filtered, _ = split_by_keys(
            docs.select("doc_id", "text"), candidates.select("doc_id")
        )
        sets = map_texts(
            filtered, shingle_batch, "digest BINARY, shingles ARRAY<BIGINT>", keep=()
        )
        return materialize(sets.dropDuplicates(["digest"]).join(candidates, "digest"))


def choose_size_boundary(
    by_size: Mapping[int, tuple[int, float]], threshold: Fraction
) -> int:
    """Return the size cutoff at which subset enumeration saves the most, or 0 if it never saves.

    ``by_size`` maps each set size to the number of sets and the cost of scanning their lists.
    """
    total_saved, savings = 0.0, {0: 0.0}
    for size, (n_sets, scan_cost) in sorted(by_size.items()):
        total_saved += scan_cost - n_sets * subset_count(size, threshold)
        savings[size] = total_saved
    return max(savings, key=savings.get)


def _candidates(summaries: DataFrame) -> DataFrame:
    """Return each distinct set that has a candidate match, with one ``doc_id`` and ``groups``."""
    entries = summaries.select("entrant", F.explode("lists").alias("list"))
    postings = with_group_totals(
        entries, ["list"], length=F.count("*"), leader=F.min("entrant")
    )
    longest_first = Window.partitionBy("entrant").orderBy(
        F.desc("length"), F.desc("leader")
    )
    indexed_rows = summaries.where("spare IS NOT NULL")
    memberships = materialize(
        postings.where("length > 1")
        .select("entrant", "leader", F.row_number().over(longest_first).alias("rank"))
        .join(
            indexed_rows.select("entrant", "doc_id", "digest", "n_shingles", "spare"),
            "entrant",
        )
        .where("rank > spare")
        .groupBy("digest", "n_shingles", "leader")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    groups = materialize(
        memberships.groupBy("leader")
        .agg(F.count("*").alias("members"), F.sum("n_shingles").alias("entries"))
        .where("members > 1")
    )
    sorted_groups = F.sort_array(
        F.collect_list(F.struct("leader", "members", "entries"))
    )
    return (
        lookup(memberships, groups, ["leader"], "inner")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), sorted_groups.alias("groups"))
    )


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component``, ``component_id`` and ``n_links`` for each linked set's ``digest``."""
    linked = (
        sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .where("n_links > 0")
    )
    members = materialize(
        with_component(linked, "set_id", links.select("set_id", "partner"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup(members, materialize(component_ids), ["component"])
    return materialize(
        labelled.select("digest", "component", "component_id", "n_links")
    )
