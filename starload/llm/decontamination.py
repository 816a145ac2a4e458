"""Detect benchmark contamination in a corpus, including reordered or edited passages.

A seed is a word n-gram, where n is the minimum tile length.

1. Scan the corpus once, using a Bloom filter to keep only the spans made up of benchmark seeds.
   Every tile falls within such a span, and most documents have none.
2. Join the seeds of the deduplicated spans with the benchmark seeds. This gives an upper bound on
   how much of an item each document can cover.
3. Run greedy string tiling on the candidate pairs that can reach the threshold to compute their
   exact coverage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import ID, map_texts
from starload.llm.hashing import ngram_hashes
from starload.llm.ragged import Ragged
from starload.llm.selection import ROW_KEY, BloomFilter, with_row_key, exclude_rows
from starload.llm.tiling import Tile, greedy_tiles
from starload.llm.words import Words
from starload.operators.lookup import lookup
from starload.operators.totals import with_group_totals
from starload.sources.scratch import materialize, materialize_with_cleanup

# Seeds occurring more often than this in the benchmark are boilerplate, such as a shared prompt.
_TEMPLATE_USES = 8
# Sentinel token that separates spans. No word hashes to this value.
_GAP = np.uint64(0)
_TILES = "ARRAY<STRUCT<item_start: INT, text_start: INT, length: INT>>"


@dataclass(frozen=True)
class Decontaminator:
    """Flags documents whose tiles cover at least ``min_coverage`` of a benchmark item's words.

    A tile is a shared sequence of at least ``min_match`` words, ignoring case and punctuation.
    Tiles never overlap. The benchmark has ``item_id`` and ``text`` columns and may be any size.
    Null items and items shorter than ``min_match`` words never match. Items with identical words
    are deduplicated, keeping the smallest ID.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a tile needs a word, and the coverage must be above 0, up to 1"
            )

    def overlaps(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated`` and the matched item count (``n_items``) per row.

        ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with
        ties broken by smallest ID. Tile starts are zero-based word positions. Clean rows, including
        those with null or empty text, have a null ``item_id``, zero coverage and no tiles.
        """
        return materialize_with_cleanup(
            docs_df.sparkSession, partial(self._overlaps, docs_df, benchmark_df, ID)
        )

    def clean(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, preserving all columns and duplicates."""
        keyed_df = with_row_key(docs_df)

        def find_contaminated_keys() -> DataFrame:
            overlaps_df = self._overlaps(keyed_df, benchmark_df, ROW_KEY)
            return overlaps_df.where("contaminated").select(*ROW_KEY).distinct()

        return exclude_rows(
            keyed_df,
            materialize_with_cleanup(docs_df.sparkSession, find_contaminated_keys),
        )

    def _overlaps(
        self, docs_df: DataFrame, benchmark_df: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        items_df = self._items(benchmark_df)
        is_seed = BloomFilter.of(items_df.select(F.explode("seeds"))).for_tasks(
            docs_df.sparkSession
        )
        output_ddl = "tokens ARRAY<BIGINT>, places ARRAY<INT>, seeds ARRAY<BIGINT>"
        extract_spans = partial(
            _extract_seed_spans, is_seed=is_seed, words=self.min_match
        )
        content_hash = F.when(F.size("tokens") > 0, _digest("tokens")).alias("content")
        spans_df = materialize(
            map_texts(docs_df, extract_spans, output_ddl, keep).select(
                "*", content_hash
            )
        )
        candidates_df = spans_df.where("content IS NOT NULL")
        contents_df = candidates_df.select("content", "tokens", "seeds").dropDuplicates(
            ["content"]
        )
        scored_df = lookup(
            candidates_df,
            self._most_covered(materialize(contents_df), items_df),
            ["content"],
        )

        def restore_doc_offset(tile: Column) -> Column:
            return tile.withField("text_start", F.col("places")[tile["text_start"]])

        return scored_df.unionByName(spans_df.where("content IS NULL"), True).select(
            *keep,
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "item_id",
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce(F.transform("tiles", restore_doc_offset), F.array()).alias(
                "tiles"
            ),
        )

    def _items(self, benchmark_df: DataFrame) -> DataFrame:
        min_match = self.min_match

        def tokenize(texts: pa.Array) -> tuple:
            tokens = Words.normalized(texts).hashes()
            return tokens.to_lists(), ngram_hashes(tokens, min_match).to_lists()

        output_ddl = "item_tokens ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
        min_coverage = F.lit(self.min_coverage).cast("decimal(10, 9)")
        return materialize(
            map_texts(benchmark_df, tokenize, output_ddl, keep=["item_id"])
            .where(F.size("seeds") > 0)
            .groupBy(_digest("item_tokens").alias("item"), "item_tokens", "seeds")
            .agg(F.min("item_id").alias("item_id"))
            .withColumn(
                "needed", F.ceil(F.size("item_tokens") * min_coverage).cast("int")
            )
        )

    def _most_covered(self, contents_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Return ``n_items`` and the best-matching item for each contaminated content hash."""
        seeds_df = contents_df.select("content", F.explode("seeds").alias("seed"))
        pairs_df = (
            lookup(seeds_df, self._seed_index(items_df), ["seed"], "inner")
            .groupBy("content", "item", "lacking")
            .agg(self._covered_words().alias("covered"))
            .where("covered >= lacking")
            .select("content", "item")
        )
        doc_tokens_df = pairs_df.join(contents_df.drop("seeds"), "content")
        pair_tokens_df = lookup(
            doc_tokens_df, items_df.drop("seeds"), ["item"], drawn_from=pairs_df
        ).drop("item")
        id_type = items_df.schema["item_id"].dataType.simpleString()
        tiled_df = pair_tokens_df.mapInArrow(
            partial(_tile_pairs, min_match=self.min_match),
            f"content BINARY, item_id {id_type}, coverage DOUBLE, tiles {_TILES}",
        )
        best_match = F.min(
            F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
        ).alias("best")
        return materialize(
            tiled_df.groupBy("content")
            .agg(F.count("*").alias("n_items"), best_match)
            .select("content", "n_items", "best.item_id", "best.coverage", "best.tiles")
        )

    def _seed_index(self, items_df: DataFrame) -> DataFrame:
        """Return the seeds to join on and how many item words they must cover (``lacking``).

        Joining on boilerplate seeds would pair every document containing them with every item.
        When they cannot reach the threshold alone, they are assumed to match and excluded from the
        join, which introduces no false negatives.
        """
        seeds_df = items_df.select(
            "item", "needed", F.posexplode("seeds").alias("place", "seed")
        )
        seeds_df = with_group_totals(seeds_df, ["seed"], uses=F.count("*"))
        is_boilerplate = F.col("uses") > _TEMPLATE_USES
        boilerplate_coverage_df = (
            seeds_df.where(is_boilerplate)
            .groupBy("item", "needed")
            .agg(self._covered_words().alias("granted"))
            .where("granted < needed")
        )
        remaining_words = F.col("needed") - F.coalesce("granted", F.lit(0))
        return materialize(
            seeds_df.join(boilerplate_coverage_df, ["item", "needed"], "left")
            .where(~is_boilerplate | F.col("granted").isNull())
            .select("seed", "item", "place", remaining_words.alias("lacking"))
        )

    def _covered_words(self) -> Column:
        """Return an aggregate counting the item words covered by seeds starting at ``place``."""
        word_positions = F.transform(
            F.collect_set("place"),
            lambda start: F.sequence(start, start + self.min_match - 1),
        )
        return F.size(F.array_distinct(F.flatten(word_positions)))


def _extract_seed_spans(
    texts: pa.Array, is_seed: Callable[[np.ndarray], np.ndarray], words: int
) -> tuple:
    """Return the ``_GAP``-delimited seed span tokens, their positions and the distinct seeds."""
    tokens = Words.normalized(texts).hashes()
    ngrams = ngram_hashes(tokens, words)
    seed_mask = is_seed(ngrams.values)
    seed_starts = Ragged.ranges(tokens.offsets[:-1], ngrams.sizes).values[seed_mask]
    in_seed = np.zeros(len(tokens.values), bool)
    in_seed[seed_starts[:, None] + np.arange(words)] = True
    positions = tokens.places
    keep_mask = in_seed | (np.roll(in_seed, 1) & (positions > 0))
    return (
        tokens.holding(np.where(in_seed, tokens.values, _GAP))
        .where(keep_mask)
        .to_lists(),
        tokens.holding(positions).where(keep_mask).to_lists(),
        ngrams.where(seed_mask).distinct().to_lists(),
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    tiles_type = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
    for batch in batches:
        items, texts = (
            Ragged.from_lists(batch[name]) for name in ("item_tokens", "tokens")
        )
        tiles = [
            greedy_tiles(items[row], texts[row], min_match) for row in range(len(batch))
        ]
        covered_words = np.array(
            [sum(tile.length for tile in pair_tiles) for pair_tiles in tiles]
        )
        yield (
            batch.select(["content", "item_id"])
            .append_column("coverage", pa.array(covered_words / items.sizes))
            .append_column("tiles", pa.array(tiles, tiles_type))
            .filter(covered_words >= batch["needed"].to_numpy())
        )


def _digest(tokens_col: str) -> Column:
    return F.unhex(F.md5(F.col(tokens_col).cast("string")))
