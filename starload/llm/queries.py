"""Run the text operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    language,
    markup,
    packing,
    quality,
    secret_scan,
    tokens,
    toxicity,
)
from starload.llm.decontamination import Decontaminator
from starload.llm.jaccard import JaccardJoin

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that cover half of a benchmark item, and report the matching tiles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().overlaps(docs, benchmark)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts by kind.

    ``base_sha256`` covers only pattern-matched spans, so it is stable across retraining.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(strings, ",")

    docs = read_table(spark, data_dir, "documents")
    pattern_kinds = secret_scan.PATTERN_KINDS
    scanned = secret_scan.train_scanner(docs).scan(docs)
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.size(filter_spans(secret_scan.RANDOM_KIND)).cast("long").alias("n_random"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and links at Jaccard similarity 0.9 on 3-word shingles."""
    return JaccardJoin(words=3, threshold=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of them from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity.train_toxicity(docs, labels.where(~held_out)).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights and selection flags, targeting documents labelled high quality.

    The selected fraction of the corpus equals the positive rate among labelled documents.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target_docs = quality.labelled_target(docs, labels)
    positive_rate = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    weighted = quality.fit_importance(target=target_docs, raw=docs).weigh(docs)
    return quality.gumbel_top_k(weighted, k=round(positive_rate * docs.count()))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL."""
    return language.identify_languages(
        read_table(spark, data_dir, "pages"),
        language.train_language_model(read_table(spark, data_dir, "documents")),
        text=markup.visible_text(F.col("html")),
        declared=markup.declared_language(F.col("html")),
        address=F.col("url"),
        keep=["page_id"],
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return tokens.count_tokens(docs, tokens.Vocabulary.load(VOCABULARY), limit=1024)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in a 2,048-token sequence and the checksum of its token ids."""
    return packing.pack_pieces(
        encoded_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def encoded_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces, each with its ``ids`` and their checksum."""
    pieces = packing.split_into_pieces(
        docs, tokens.Vocabulary.load(VOCABULARY), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
