"""Apply vectorized functions to a text column in Arrow batches bounded by byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ID = ("doc_id",)

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 2**19

_BYTES_PER_ROW = 16
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2**21


def whole_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on rows of full documents. ``func`` must access columns by position.

    By default Spark transfers up to 64 MB per batch, which both the JVM and the Python worker hold
    off-heap, some of it twice. This lowers the session's limit unless it is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep: Sequence[str] = ID,
    text: Column | str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns, then the ``output_ddl`` columns computed from its text.

    ``func`` receives a batch of non-null texts and returns one array or list per output column.
    """
    computed_schema = StructType.fromDDL(output_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in computed_schema]
    keep_cols = [
        f"`{name}`" for name in keep if name.lower() not in computed_schema.names
    ]
    input_df = df.select(*keep_cols, whole_text(text))
    schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])
    col_names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            *passthrough, texts = batch.columns
            computed = [
                pa.array(*column)
                for column in zip(func(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch([*passthrough, *computed], col_names)

    return map_batches(input_df, process_partition, schema)


def count_features(
    examples_df: DataFrame,
    featurize: Callable[[pa.Array], np.ndarray],
    classes: int,
    buckets: int,
) -> np.ndarray:
    """Count feature occurrences per class, returning a ``classes x buckets`` matrix.

    ``examples_df`` has two columns: a zero-based class label and a text. ``featurize`` returns the
    bucket index of every feature in a batch of texts. Each task shuffles only its partial counts,
    and the result collected to the driver is bounded by the size of the matrix.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((classes, buckets), np.int64)
        for batch in rebatch_by_bytes(batches):
            labels = batch.column(0).to_numpy()
            texts = batch.column(1)
            for label in np.unique(labels):
                np.add.at(totals[label], featurize(texts.filter(labels == label)), 1)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": totals.ravel()[nonzero_indices]}
        )

    labelled_df = examples_df.toDF("label", "text").select(
        F.col("label").cast("int"), whole_text()
    )
    partial_counts_df = map_batches(
        labelled_df, count_partition, "cell BIGINT, n BIGINT"
    )
    sparse_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    dense_counts = np.zeros(classes * buckets, np.int64)
    dense_counts[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    return dense_counts.reshape(classes, buckets)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES, texts: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing each batch once its last ``texts`` columns reach ``limit`` bytes."""
    buffer, remaining_bytes = [], limit
    for batch in batches:
        row_bytes = np.full(len(batch), _BYTES_PER_ROW)
        for column in batch.columns[-texts:]:
            row_bytes += pc.binary_length(column).to_numpy()
        offsets = np.concatenate(([0], np.cumsum(row_bytes)))
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], limit
                if limit > BATCH_BYTES:
                    _release_memory()
    if buffer:
        yield pa.concat_batches(buffer)
    _release_memory()


def _release_memory() -> None:
    """Release unused memory that the Arrow and NumPy allocators would retain after the task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
