"""Streaming row deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame, *, narrow: bool = False) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    The state store holds a SHA-256 digest instead of the full row. Streaming ``dropDuplicates``
    shuffles all duplicates of a row to one task, so each input task first deduplicates within its
    Arrow batches.

    Digests do not compress and would double the shuffle size of ``narrow`` rows, so for those the
    digest is dropped before the shuffle and cheaply recomputed. The state is the same either way.
    """
    # Adding zero normalizes -0.0 to 0.0, so these equal values serialize identically.
    column_exprs = [
        f"`{name}` + 0D AS `{name}`" if dtype == "double" else f"`{name}`"
        for name, dtype in df.dtypes
    ]
    digest = F.expr(f"unhex(sha2(to_json(struct({', '.join(column_exprs)})), 256))")
    hashed_df = df.withColumn("_digest", digest)
    prededuped_df = hashed_df.mapInArrow(_deduplicate_arrow_batches, hashed_df.schema)
    if narrow:
        prededuped_df = (
            prededuped_df.drop("_digest")
            .repartition(digest)
            .withColumn("_digest", digest)
        )
    return prededuped_df.dropDuplicates(["_digest"]).drop("_digest")


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch["_digest"].dictionary_encode().indices, return_index=True
        )
        yield batch.take(first_indices)
