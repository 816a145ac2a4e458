"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

LONG_TEXT = " ".join(f"word{n % 50_021}" for n in range(200_000))

# Null, empty and very long texts, a duplicate row, a null ID, and two texts sharing an ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "x"),
    (5, "é😀 漢字\x00  end"),
    (6, LONG_TEXT),
    (7, "z" * 100_000),
    (8, "the same row twice over and over"),
    (8, "the same row twice over and over"),
    (None, "a row that has no id at all"),
    (9, "one text under this id"),
    (9, "and quite another one under it"),
]

# Names of the operators' output and intermediate columns.
CLASHING_NAMES = """
row count hash block bits digest entrant lists component_id n_shingles tokens content coverage spans
score rank selected log_weight n_tokens language host declared likelihood piece length offset ids
salt fingerprint text_hash stays segments position state c0 _salt
""".split()


def make_docs(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs or plain texts, which get IDs from 0."""
    rows = [doc if isinstance(doc, tuple) else (n, doc) for n, doc in enumerate(texts)]
    return make_df(spark, "doc_id BIGINT, text STRING", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def make_edge_case_docs(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_docs(spark, EDGE_CASE_ROWS))


def random_words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def max_partition_size(df: DataFrame) -> int:
    return df.rdd.glom().map(len).max()
