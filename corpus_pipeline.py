"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
``documents`` and ``benchmark`` tables. All stages but the last return only the ``documents``
columns. Every column is nullable, and empty input produces empty output.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import Decontaminator
from starload.llm.jaccard import JaccardJoin
from starload.llm.language import filter_by_language, train_language_model
from starload.llm.packing import assemble_sequences, pack_pieces
from starload.llm.queries import encoded_pieces, read_table
from starload.llm.secret_scan import train_scanner
from starload.session import start_session
from starload.sources.scratch import materialize_with_cleanup, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a corpus language, dropping null or empty texts.

    Classification uses ``text`` and ``source``; ``lang`` is ignored and left unchanged.
    Duplicate rows are either all kept or all dropped.
    """
    model = train_language_model(read_table(spark, sf_dir, "documents"))
    return filter_by_language(docs.select(*DOCUMENT_COLUMNS), model, address="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Duplicate rows are kept once. Texts without words never match and are all kept.
    """
    return JaccardJoin(words=5, threshold=0.8).deduplicate(
        docs.select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain half of a benchmark item, in any order. Null texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return Decontaminator().clean(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept and nulls are preserved."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        train_scanner(docs)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with token ids and positions. Null text yields only an end token."""
    return pack_pieces(encoded_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the sequences of token ids")
    args = parser.parse_args()
    with scratch_scope():
        pieces = run(start_session("corpus pipeline"), args.folder)
        assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
