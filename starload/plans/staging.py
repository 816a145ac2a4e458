"""Staging jobs that load raw extracts into silver and quarantine rejected records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from starload.operators.extremes import greatest_rows
from starload.operators.lookup import lookup
from starload.operators.numbering import max_key
from starload.plans import cleaning
from starload.schemas import SILVER, fields
from starload.sources import extracts
from starload.sources.tables import SideOutput, Partitioning, Table, overwrite_table

FILE_VALIDATION_SCHEMA = StructType(
    fields(StringType(), "file_name")
    + fields(LongType(), "data_lines bad_lines first_bad_line")
    + fields(BooleanType(), "staged")
    + fields(LongType(), "rows_written")
)

# Silver column reused to hold a rejected record as JSON until it is routed to quarantine.
_REJECT_PAYLOAD_COLUMN = "closure_reason"


class MalformedExtractError(ValueError):
    """Raised when staging encounters a malformed record in strict mode."""


class RowCountMismatchError(RuntimeError):
    """Raised when a load's input and output row counts do not reconcile."""


@dataclass(frozen=True)
class StagingCounts:
    """Counts of the data records accepted and rejected by a load."""

    accepted: int
    rejected: int


def stage_extracts(
    spark: SparkSession,
    input_path: str,
    silver_path: str,
    quarantine_path: str,
    load_time: datetime | None = None,
    strict: bool = False,
    change_id: str | None = None,
) -> StagingCounts:
    """Load the CSV files at ``input_path`` into the silver table at ``silver_path``.

    Malformed lines are quarantined with their file name and reject reason. If ``strict``, any
    malformed line fails the job instead, and nothing is published. A rerun overwrites both outputs,
    unless its ``change_id`` matches a completed run, in which case no records are read.
    """
    validated_df = cleaning.validate_lines(extracts.read_extracts(spark, input_path))
    return _stage(
        validated_df, silver_path, quarantine_path, load_time, strict, change_id
    )


def stage_bronze(
    spark: SparkSession,
    input_path: str,
    silver_path: str,
    quarantine_path: str,
    load_time: datetime | None = None,
    strict: bool = False,
) -> StagingCounts:
    """Load a Parquet extract into the silver table. See :func:`stage_extracts` for details."""
    validated_df = cleaning.validate_bronze(extracts.read_bronze(spark, input_path))
    return _stage(validated_df, silver_path, quarantine_path, load_time, strict)


def validate_archive(archive_df: DataFrame) -> DataFrame:
    """Filter an archive of numbered lines to its data lines and validate them."""
    return cleaning.validate_lines(archive_df.where(extracts.is_archived_data_line()))


def summarize_file_validation(archive_df: DataFrame) -> DataFrame:
    """Return each archived file's line counts and whether all of its data lines are valid."""
    all_files_df = archive_df.select("file_name").distinct()
    lines_df = validate_archive(archive_df).select(
        "file_name", "line_no", cleaning.REJECT_REASON
    )
    counts_df = (
        lines_df.unionByName(all_files_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("line_no").alias("data_lines"),
            F.count(cleaning.REJECT_REASON).alias("bad_lines"),
            F.min(F.when(cleaning.is_rejected(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )
    is_valid = F.col("bad_lines") == 0
    return counts_df.withColumns(
        {
            "staged": is_valid,
            "rows_written": F.when(is_valid, F.col("data_lines")).otherwise(0),
        }
    )


def stage_sound_files(
    archive_df: DataFrame,
    silver_path: str,
    results_path: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append fully valid files to silver and return the latest validation result for each file.

    Files already staged are skipped. Failed files are retried, as they may have been corrected.
    Each load writes its validation results under a load number, then appends its rows under the
    same number. If it is interrupted between the two steps, the next load reuses that number.
    """
    spark = archive_df.sparkSession
    silver_table = Table(spark, silver_path, SILVER)
    results_table = Table(
        spark, results_path, FILE_VALIDATION_SCHEMA, Partitioning("load_no", LongType())
    )

    def make_change_id(load_number: int) -> str:
        return f"sound-files-{load_number}"

    history_df = results_table.read_for_update()
    load_no = max_key(history_df, "load_no")
    if load_no == 0 or silver_table.has_applied(make_change_id(load_no)):
        load_no += 1
    if load_no > 1:
        staged_files_df = history_df.where(
            F.col("staged") & (F.col("load_no") < load_no)
        )
        archive_df = lookup(
            archive_df, staged_files_df.select("file_name"), ["file_name"], "left_anti"
        )

    new_results_df = summarize_file_validation(archive_df).withColumn(
        "load_no", F.lit(load_no)
    )
    results_table.replace_partitions(new_results_df, [load_no])
    current_results_df = results_table.read().where(F.col("load_no") == load_no)
    if not current_results_df.isEmpty():
        valid_files_df = current_results_df.where("staged").select("file_name")
        validated_df = validate_archive(
            lookup(archive_df, valid_files_df, ["file_name"], "left_semi")
        )
        silver_table.append(
            cleaning.build_silver_rows(validated_df, load_time), make_change_id(load_no)
        )

    latest_df = greatest_rows(
        results_table.read(),
        ["file_name"],
        ["load_no", *FILE_VALIDATION_SCHEMA.names[1:]],
    )
    return latest_df.drop("load_no")


def prepare_single_pass_write(
    validated_df: DataFrame,
    write_rejects: Callable[[DataFrame], None],
    load_time: datetime | None = None,
    observation: Observation | None = None,
) -> tuple[DataFrame, SideOutput]:
    """Return the rows for silver and a side output that routes rejects to ``write_rejects``.

    This lets the input be read and parsed only once, regardless of how many records are malformed.
    """
    reject_struct = F.expr(
        f"struct({', '.join(cleaning.quarantined_columns(validated_df))})"
    )
    reject_schema = validated_df.select(reject_struct).schema[0].dataType
    columns = cleaning.cleaned_columns() | cleaning.audit_columns(load_time)
    columns[_REJECT_PAYLOAD_COLUMN] = F.when(
        cleaning.is_rejected(), F.to_json(reject_struct)
    ).otherwise(columns[_REJECT_PAYLOAD_COLUMN])
    output_df = cleaning.observe_counts(validated_df, observation).select(
        *(columns[name].alias(name) for name in SILVER.names), cleaning.REJECT_REASON
    )

    def parse_and_write_rejects(payload_df: DataFrame) -> None:
        write_rejects(
            payload_df.select(
                F.inline(F.array(F.from_json(_REJECT_PAYLOAD_COLUMN, reject_schema)))
            )
        )

    return output_df, SideOutput(cleaning.is_rejected(), parse_and_write_rejects)


def _stage(
    validated_df: DataFrame,
    silver_path: str,
    quarantine_path: str,
    load_time: datetime | None,
    strict: bool,
    change_id: str | None = None,
) -> StagingCounts:
    silver_table = Table(validated_df.sparkSession, silver_path, SILVER)
    if change_id and silver_table.has_applied(change_id):
        return StagingCounts(accepted=0, rejected=0)
    observation, quarantined_df = Observation(), None

    def write_rejects(rejects_df: DataFrame) -> None:
        nonlocal quarantined_df
        if strict and (rejected_count := observation.get["rejected"]):
            raise MalformedExtractError(
                f"{rejected_count} malformed records, such as {rejects_df.first()}"
            )
        quarantined_df = overwrite_table(rejects_df, quarantine_path)

    def reconcile_row_counts(staged_df: DataFrame) -> None:
        read_count = observation.get["read"]
        written_count = staged_df.select().union(quarantined_df.select()).count()
        if written_count != read_count:
            raise RowCountMismatchError(
                f"read {read_count} records, but staged and quarantined {written_count}"
            )

    output_df, side_output = prepare_single_pass_write(
        validated_df, write_rejects, load_time, observation
    )
    silver_table.replace(output_df, change_id, reconcile_row_counts, side_output)
    return StagingCounts(
        observation.get["read"] - observation.get["rejected"],
        observation.get["rejected"],
    )
