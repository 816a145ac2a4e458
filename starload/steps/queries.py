"""Queries that run each load step in isolation over the full tables of a snapshot folder.

They call the same code as the loads, and most return the input columns alongside the output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.dimensions import LOCATION, LOCATION_DTL, REQUEST_DTL, SOURCE, Dimension
from starload.functions import addresses, text
from starload.operators.numbering import max_key, with_sequence
from starload.plans import calendar, cleaning, keys
from starload.plans.facts import with_fact_attributes
from starload.schemas import (
    AUDIT_COLUMNS,
    BRONZE,
    CASE_ID,
    EPOCH_SILVER,
    SILVER_DATETIME_PREFIXES,
)
from starload.sources import extracts
from starload.sources.silver import as_epoch, as_typed, read_silver
from starload.sources.snapshot import CITY, LOAD_TIME, Snapshot, output_path
from starload.sources.tables import Table, empty_dataframe, overwrite_table

_DATE_COLUMNS = [f"{name}_date" for name in SILVER_DATETIME_PREFIXES]
_TIME_COLUMNS = [f"{name}_time" for name in SILVER_DATETIME_PREFIXES]


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the 30 raw fields of every well-formed record in the CSV extracts."""
    lines_df = extracts.read_extracts(spark, Snapshot(spark, folder).extract_folder())
    return extracts.with_fields(
        lines_df.where(extracts.is_well_formed_record())
    ).selectExpr(*BRONZE.names)


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the silver files matching a glob, using their declared schema."""
    return read_silver(spark, Snapshot(spark, folder).path("silver_*"))


def parquet_scan_projected(spark: SparkSession, folder: str) -> DataFrame:
    """Read only ``source`` from silver; all other columns are pruned from the scan."""
    return parquet_scan(spark, folder).select("source")


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored fact table."""
    return Snapshot(spark, folder).working_copy().facts().read()


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged Parquet extract with the integer epoch schema that legacy readers expect."""
    return overwrite_table(
        as_epoch(_stage_snapshot(spark, folder)), output_path(spark, "silver")
    )


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append silver and then the staged extract to a new table, and return its contents."""
    table = Table(spark, output_path(spark, "silver"), EPOCH_SILVER)
    table.append(Snapshot(spark, folder).silver())
    table.append(as_epoch(_stage_snapshot(spark, folder)))
    return table.read()


def skip_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data lines of the extracts, excluding headers and blank lines."""
    return extracts.read_extracts(
        spark, Snapshot(spark, folder).extract_folder()
    ).select("line")


def drop_repeated_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Drop header rows embedded in the Parquet extract."""
    return extracts.drop_header_rows(Snapshot(spark, folder).bronze())


def project_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Select the 27 fields used by staging, replacing a missing id with an empty string."""
    field_exprs = cleaning.used_fields()
    return (
        drop_repeated_headers(spark, folder)
        .withColumns(field_exprs)
        .select(*field_exprs)
    )


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 19 text fields that staging trims and upper-cases, for each valid record."""
    return _stage_snapshot(spark, folder).select(CASE_ID, *cleaning.STANDARDIZED_FIELDS)


def truncate_text(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each closure reason to the maximum length stored in silver."""
    return _parse_fields(
        spark,
        folder,
        lambda note: text.truncated(note, cleaning.MAX_NOTE_LENGTH),
        "closure_reason",
    )


def pad_zipcode(spark: SparkSession, folder: str) -> DataFrame:
    """Left-pad each zipcode with zeros; blank or malformed values become null."""
    return _parse_fields(spark, folder, addresses.parse_zipcode, "location_zipcode")


def parse_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse latitude and longitude as numbers; blank or malformed values become null."""
    return _parse_fields(spark, folder, text.parse_decimal, "latitude", "longitude")


def split_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Split each valid record's three timestamps into dates and milliseconds since midnight."""
    return _stage_snapshot(spark, folder).select(
        CASE_ID, *_DATE_COLUMNS, *_TIME_COLUMNS
    )


def add_audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit columns that staging adds to each valid record."""
    return _stage_snapshot(spark, folder).select(CASE_ID, *AUDIT_COLUMNS)


def filter_nonblank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source channel of each silver row where it is not blank."""
    return SOURCE.members_of(Snapshot(spark, folder).silver())


def project_dimension_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the classification, location and district attributes of each silver row."""
    attributes = (
        REQUEST_DTL.form_member() | LOCATION.form_member() | LOCATION_DTL.form_member()
    )
    return (
        Snapshot(spark, folder)
        .silver()
        .withColumns(attributes)
        .select(CASE_ID, *attributes)
    )


def fill_missing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each classification, with ``Not Available`` for what is missing."""
    return _project_member_columns(
        spark, folder, REQUEST_DTL, *REQUEST_DTL.member_columns
    )


def round_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Round coordinates to the seven decimal places stored in the location dimension."""
    return _project_member_columns(spark, folder, LOCATION, "latitude", "longitude")


def split_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Split each address into one or two street names."""
    street1, street2 = addresses.street_names(F.col("location_street_name"))
    return (
        Snapshot(spark, folder)
        .silver()
        .select(
            CASE_ID,
            "location_street_name",
            street1.alias("street_name1"),
            street2.alias("street_name2"),
        )
    )


def flag_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each address is an intersection."""
    flag = addresses.intersection_flag(F.col("street_name2"))
    return split_intersection(spark, folder).withColumn("is_intersection", flag)


def int_or_default(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the numeric district columns as integers, defaulting to -1 for non-numeric values."""
    numeric_columns = (
        "neighborhood_services_district",
        "fire_district",
        "city_council_district",
    )
    return _project_member_columns(spark, folder, LOCATION_DTL, *numeric_columns)


def normalize_ward(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each row's ward number, regardless of input format."""
    return _project_member_columns(spark, folder, LOCATION_DTL, "ward")


def district_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the short codes of each row's police and public works districts."""
    return _project_member_columns(
        spark, folder, LOCATION_DTL, "police_district", "pwd_district"
    )


def project_fact_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Select the fact columns that are copied from silver."""
    facts_df = with_fact_attributes(Snapshot(spark, folder).silver())
    return facts_df.select(CASE_ID, "closure_reason", "status", "on_time")


def combine_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each fact's open date, SLA target timestamp and close timestamp."""
    facts_df = with_fact_attributes(Snapshot(spark, folder).silver())
    return facts_df.select(CASE_ID, "open_date", "sla_date", "close_date")


def lookup_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's three dates with their date dimension keys."""
    dates_df = as_typed(Snapshot(spark, folder).silver()).select(
        CASE_ID, *_DATE_COLUMNS
    )
    return keys.with_date_keys(dates_df, calendar.dates(spark))


def lookup_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's three times with their time dimension keys."""
    times_df = Snapshot(spark, folder).silver().select(CASE_ID, *_TIME_COLUMNS)
    return keys.with_time_keys(times_df, calendar.build_dim_time(spark))


def lookup_location_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each row's surrogate key in the stored location dimension."""
    return _lookup_dimension_key(spark, folder, LOCATION)


def lookup_location_dtl_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each row's surrogate key in the stored location detail (districts) dimension."""
    return _lookup_dimension_key(spark, folder, LOCATION_DTL)


def lookup_request_dtl_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each row's surrogate key in the stored request detail (classification) dimension."""
    return _lookup_dimension_key(spark, folder, REQUEST_DTL)


def lookup_source_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each row's surrogate key in the stored source (channel) dimension."""
    return _lookup_dimension_key(spark, folder, SOURCE)


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ids to silver rows as in an initial load, starting after the max stored request id."""
    snapshot = Snapshot(spark, folder)
    cases_df = snapshot.silver().select(CASE_ID)
    return with_sequence(
        cases_df, "request_id", after=max_key(snapshot.facts(), "request_id")
    )


def _stage_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.build_silver_rows(
        cleaning.validate_bronze(Snapshot(spark, folder).bronze()), LOAD_TIME
    )


def _parse_fields(
    spark: SparkSession, folder: str, parse: Callable[[Column], Column], *fields: str
) -> DataFrame:
    parsed_exprs = {name: parse(text.blank_to_null(F.col(name))) for name in fields}
    return _select_before_and_after(drop_repeated_headers(spark, folder), parsed_exprs)


def _project_member_columns(
    spark: SparkSession, folder: str, dimension: Dimension, *columns: str
) -> DataFrame:
    member_exprs = dimension.form_member()
    return _select_before_and_after(
        Snapshot(spark, folder).silver(), {name: member_exprs[name] for name in columns}
    )


def _select_before_and_after(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    raw_columns = (F.col(name).alias(f"raw_{name}") for name in exprs)
    return df.select(
        CASE_ID, *raw_columns, *(expr.alias(name) for name, expr in exprs.items())
    )


def _lookup_dimension_key(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    keyed_df = keys.with_member_key(
        snapshot.silver(), dimension, snapshot.read(dimension.name)
    )
    return keyed_df.select(CASE_ID, dimension.key)
