"""Validation and cleaning rules that convert raw records to silver rows or reject them.

The rules use only projections and filters, so they work in batch and streaming without a shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starload.functions.addresses import parse_zipcode
from starload.functions.temporal import millis_of_day, parse_wall_clock
from starload.functions.text import (
    blank_to_null,
    or_default,
    parse_decimal,
    standardized,
    truncated,
)
from starload.operators.metrics import observe_metrics
from starload.schemas import (
    BRONZE,
    CASE_ID,
    CONTENT_COLUMNS,
    SILVER,
    SILVER_DATETIME_PREFIXES,
)
from starload.sources import extracts

REJECT_REASON = "reject_reason"
FIELD_COUNT_REASON = "field_count"

# Maximum length of closure_reason in silver, and the audit values for newly staged rows.
MAX_NOTE_LENGTH = 255
SYSTEM_USER = "system"
STAGING_PROCESS_ID = 1

# Fields that can fail parsing. The first one that fails becomes the reject reason.
PARSERS = {
    "open_dt": parse_wall_clock,
    "sla_target_dt": parse_wall_clock,
    "closed_dt": parse_wall_clock,
    "location_zipcode": parse_zipcode,
    "latitude": parse_decimal,
    "longitude": parse_decimal,
}

# All other text fields are trimmed and upper-cased, except the case id and closure_reason.
STANDARDIZED_FIELDS = tuple(
    name
    for name in BRONZE.names
    if name in CONTENT_COLUMNS and name not in (CASE_ID, "closure_reason", *PARSERS)
)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into fields and add a ``reject_reason``, which is null for valid lines."""
    validated_df = _validate_fields(extracts.with_fields(lines_df))
    reason = F.when(extracts.is_well_formed_record(), F.col(REJECT_REASON)).otherwise(
        FIELD_COUNT_REASON
    )
    return validated_df.withColumn(REJECT_REASON, reason)


def validate_bronze(bronze: DataFrame) -> DataFrame:
    """Validate records that are already split into fields; see :func:`validate_lines`."""
    return _validate_fields(extracts.drop_header_rows(bronze))


def is_rejected() -> Column:
    return F.col(REJECT_REASON).isNotNull()


def build_silver_rows(
    validated_df: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Convert the valid records to silver rows, stamped with ``load_time`` (default: now)."""
    columns = cleaned_columns() | audit_columns(load_time)
    accepted_df = observe_counts(validated_df).where(~is_rejected())
    return accepted_df.select(*(columns[name].alias(name) for name in SILVER.names))


def observe_counts(
    validated_df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Report the ``read`` and ``rejected`` counts to ``observation``, or to the query listeners."""
    return observe_metrics(
        validated_df,
        observation or "staging",
        read=F.count("*"),
        rejected=F.count(REJECT_REASON),
    )


def quarantined_columns(validated_df: DataFrame) -> list[str]:
    """Return SQL expressions that select the raw values to quarantine for a rejected record.

    For line input, these are the source location, ``line`` and ``reason``. For input already split
    into fields, they are all 30 fields and ``reject_reason``.
    """
    source_columns = [
        name
        for name in ("file_name", "line_no", "line")
        if name in validated_df.columns
    ]
    return (
        [*source_columns, f"{REJECT_REASON} AS reason"]
        if source_columns
        else [*BRONZE.names, REJECT_REASON]
    )


def select_rejects(validated_df: DataFrame) -> DataFrame:
    """Select the :func:`quarantined_columns` of the rejected records."""
    return validated_df.where(is_rejected()).selectExpr(
        *quarantined_columns(validated_df)
    )


def used_fields() -> dict[str, Column]:
    """Return the 27 bronze fields that are staged. A null case id becomes an empty string."""
    fields = {
        name: F.col(name) for name in BRONZE.names if not name.startswith("unused_")
    }
    return fields | {CASE_ID: or_default(fields[CASE_ID], "")}


def cleaned_columns() -> dict[str, Column]:
    """Return the 30 silver content columns, derived from a validated record."""
    columns = used_fields()
    columns |= {
        "closure_reason": truncated(columns["closure_reason"], MAX_NOTE_LENGTH),
        **{name: standardized(columns[name]) for name in STANDARDIZED_FIELDS},
        **{name: F.col(_parsed_column_name(name)) for name in PARSERS},
    }
    for name in SILVER_DATETIME_PREFIXES:
        timestamp = columns.pop(f"{name}_dt")
        columns |= {
            f"{name}_date": timestamp.cast("date"),
            f"{name}_time": millis_of_day(timestamp),
        }
    return columns


def audit_columns(load_time: datetime | None = None) -> dict[str, Column]:
    """Return the five silver audit columns for a new row."""
    return {
        "db_created_datetime": load_timestamp(load_time),
        "db_modified_datetime": F.lit(None).cast("timestamp"),
        "created_by": F.lit(SYSTEM_USER),
        "modified_by": F.lit(""),
        "process_id": F.lit(STAGING_PROCESS_ID),
    }


def load_timestamp(load_time: datetime | None) -> Column:
    """Return ``load_time`` (default: now) as one literal for the whole load. Naive times are UTC."""
    load_time = load_time or datetime.now(timezone.utc)
    return F.lit(
        load_time if load_time.tzinfo else load_time.replace(tzinfo=timezone.utc)
    )


def _validate_fields(df: DataFrame) -> DataFrame:
    """Trim, parse and validate in three projections, so that each step is evaluated only once."""
    trimmed_columns = {name: F.col(f"trimmed_{name}") for name in PARSERS}
    parse_errors = [
        F.when(F.col(_parsed_column_name(name)).isNull() & column.isNotNull(), name)
        for name, column in trimmed_columns.items()
    ]
    return (
        df.withColumns(
            {f"trimmed_{name}": blank_to_null(F.col(name)) for name in PARSERS}
        )
        .withColumns(
            {
                _parsed_column_name(name): parse(trimmed_columns[name])
                for name, parse in PARSERS.items()
            }
        )
        .withColumn(REJECT_REASON, F.coalesce(*parse_errors))
    )


def _parsed_column_name(field: str) -> str:
    return f"parsed_{field}"
