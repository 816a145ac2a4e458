"""Replay stored data as a feed to backfill a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from starload.operators.sizes import estimate_size_bytes
from starload.sources.extracts import read_extracts
from starload.sources.scratch import scratch_path
from starload.sources.silver import detect_silver_schema, read_silver
from starload.streaming.feed import Feed

# Target range for the input size per state store partition.
_MIN_BYTES_PER_PARTITION = 2**20
_MAX_BYTES_PER_PARTITION = 2**31


def replay_extracts(spark: SparkSession, folder: str, num_batches: int = 3) -> Feed:
    """Create a feed that replays a folder's CSV files in roughly ``num_batches`` batches."""
    num_files = len(read_extracts(spark, folder).inputFiles())
    return Feed(
        spark,
        folder,
        scratch_path(spark, "progress"),
        max(math.ceil(num_files / num_batches), 1),
    )


def replay_silver(spark: SparkSession, path: str, num_batches: int = 3) -> Feed:
    """Create a feed that replays the silver data at ``path`` in roughly ``num_batches`` batches.

    A micro-batch consists of whole files, so the data is streamed in place if it has enough files
    and is otherwise first copied into smaller ones.
    """
    silver_df = read_silver(spark, path)
    size_bytes = estimate_size_bytes(silver_df)
    num_files = len(silver_df.inputFiles())
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes / _MIN_BYTES_PER_PARTITION
    )
    num_partitions = math.ceil(
        max(parallelism, size_bytes / _MAX_BYTES_PER_PARTITION, 1)
    )
    if num_files < num_batches:
        path = scratch_path(spark, "landing")
        num_files = num_batches * num_partitions
        silver_df.write.option(
            "maxRecordsPerFile", math.ceil(silver_df.count() / num_files)
        ).parquet(path)
        num_files = len(spark.read.schema(silver_df.schema).parquet(path).inputFiles())
    return Feed(
        spark,
        path,
        progress=scratch_path(spark, "progress"),
        files_per_batch=math.ceil(num_files / num_batches),
        state_partitions=num_partitions,
        schema=detect_silver_schema(silver_df),
    )
