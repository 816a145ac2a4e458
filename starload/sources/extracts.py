"""Raw extracts: CSV files, an archive of their lines, or Parquet with the same 30 fields."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starload.schemas import BRONZE, CASE_ID
from starload.sources.scratch import materialize

_HEADER = ",".join(BRONZE.names)

# Make the CSV writer emit lines verbatim by using special characters that cannot occur in a line.
# Unlike the text writer, it starts each file with a header.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\n",
    "quote": "\r",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

# Spark's CSV parser accepts an unclosed quote in the last field, so record structure is validated
# separately. Possessive quantifiers keep matching time linear for notes of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(BRONZE) - 1}}}\z"
_BLANK_LINE_PATTERN = r"\A[\x00-\x20]*+\z"
_HEADER_LINE_PATTERN = rf'(?i)\A("?){CASE_ID}\1(?:,|\z)'


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines of the CSV files in a folder or glob as ``file_name`` and ``line``.

    The first line of each file is always treated as the header, even if it is blank.
    """
    return _scan_lines(spark.read, path)


def stream_extracts(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream files as they land in a folder, with the same output as :func:`read_extracts`."""
    return _scan_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), path
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the metadata of the files at ``path`` to detect changes without opening them."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "extracts-{}-{}".format(*files.agg(F.count("*"), F.hex(digest)).first())


def archive_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Return every line of the files at ``path``, with its ``file_name`` and ``line_no``.

    Large files are read in multiple splits. Lines are counted per split, so the per-file running
    sum only has to process those counts.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        F.max("position").alias("last_position"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = split_stats.select(
        "file_name", "split", (last_line_no - F.col("last_position")).alias("shift")
    )
    return lines.join(materialize(offsets), ["file_name", "split"]).select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line"
    )


def restore_extracts(archive: DataFrame, path: str) -> None:
    """Write archived lines back to CSV for restaging.

    Each extract becomes a folder of part files, each with a header, to avoid writing an entire
    extract in a single task.
    """
    body = archive.where(F.col("line_no") != 1)
    lines = body.select("file_name", F.col("line").alias(_HEADER))
    lines.write.options(**_WHOLE_LINE_CSV_OPTIONS).partitionBy("file_name").csv(path)


def is_archived_data_line() -> Column:
    """Check that an archived line is neither blank nor a header."""
    return _is_data_line(is_first=F.col("line_no") == 1)


def is_well_formed_record() -> Column:
    """Check that ``line`` has exactly 30 fields and no unterminated quoted field."""
    return F.col("line").rlike(_RECORD_PATTERN)


def with_fields(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` as CSV and add its 30 fields as columns."""
    record = F.from_csv("line", BRONZE.simpleString(), {"escape": '"'})
    # Expand the record with a generator so it is parsed once. With a plain projection, predicate
    # pushdown would duplicate the parsing for each field that a filter references.
    return lines.select("*", F.inline(F.array(record)))


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw Parquet extract, failing unless it has exactly the 30 expected string columns."""
    bronze = spark.read.parquet(path)
    expected = {(name, "string") for name in BRONZE.names}
    actual = set(bronze.dtypes)
    if actual != expected:
        raise ValueError(
            f"{path} is not a raw extract: it lacks {sorted(expected - actual)} "
            f"and should not have {sorted(actual - expected)}"
        )
    return bronze.selectExpr(*BRONZE.names)


def drop_header_rows(bronze: DataFrame) -> DataFrame:
    """Drop header rows left in the data by concatenating extracts."""
    return bronze.where(~F.lower(CASE_ID).eqNullSafe(CASE_ID))


def _is_data_line(is_first: Column) -> Column:
    return (
        ~is_first
        & ~F.col("line").rlike(_BLANK_LINE_PATTERN)
        & ~F.col("line").rlike(_HEADER_LINE_PATTERN)
    )


def _scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    lines = reader.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
    )
    marked = lines.mapInArrow(
        _mark_first_lines, "file_name STRING, line STRING, is_first BOOLEAN"
    )
    return marked.where(_is_data_line(F.col("is_first"))).drop("is_first")


def _mark_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag line 1 of each file: the first row a task reads from the file's first split.

    No built-in function can identify it without a shuffle, and the CSV source treats the first
    non-blank line as the header.
    """
    seen_files = set()
    for batch in batches:
        files = batch["file_name"].dictionary_encode()
        candidates = np.flatnonzero(
            batch["in_first_split"].to_numpy(zero_copy_only=False)
        )
        is_first = np.zeros(len(batch), bool)
        for i in candidates[
            np.unique(files.indices.to_numpy()[candidates], return_index=True)[1]
        ]:
            is_first[i] = files[i].as_py() not in seen_files
            seen_files.add(files[i].as_py())
        yield batch.select(["file_name", "line"]).append_column(
            "is_first", pa.array(is_first)
        )
