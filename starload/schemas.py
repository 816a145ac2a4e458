"""Schemas for the bronze, silver and gold layers, and placeholders for missing values."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CASE_ID = "case_enquiry_id"
STAGED_AT = "db_created_datetime"

# Placeholders stored in the warehouse for a missing key, label or code.
UNKNOWN_KEY = -1
NOT_AVAILABLE = "Not Available"
UNKNOWN = "UNKNOWN"

COORDINATE = DecimalType(38, 9)


def fields(data_type: DataType, names: str) -> list[StructField]:
    """Build fields of a single type from a whitespace-separated list of names."""
    return [StructField(name, data_type) for name in names.split()]


BRONZE = StructType(
    fields(
        StringType(),
        """case_enquiry_id open_dt sla_target_dt closed_dt on_time case_status closure_reason
        case_title subject reason type queue department unused_13 unused_14 location
        fire_district pwd_district city_council_district police_district neighborhood
        neighborhood_services_district ward precinct location_street_name location_zipcode
        latitude longitude unused_28 source""",
    )
)

EXTRACT_LINES = StructType(
    fields(StringType(), "file_name")
    + fields(LongType(), "line_no")
    + fields(StringType(), "line")
)

# Silver splits each datetime into <prefix>_date and <prefix>_time (milliseconds since midnight).
SILVER_DATETIME_PREFIXES = ("open", "sla_target", "closed")


def _silver(date_type: DataType, timestamp_type: DataType) -> StructType:
    columns = fields(StringType(), CASE_ID)
    for prefix in SILVER_DATETIME_PREFIXES:
        columns += fields(date_type, f"{prefix}_date") + fields(
            LongType(), f"{prefix}_time"
        )
    columns += fields(
        StringType(),
        """on_time case_status closure_reason case_title subject reason type queue department
        location fire_district pwd_district city_council_district police_district neighborhood
        neighborhood_services_district ward precinct location_street_name location_zipcode""",
    )
    columns += fields(DoubleType(), "latitude longitude") + fields(
        StringType(), "source"
    )
    columns += fields(timestamp_type, "db_created_datetime db_modified_datetime")
    columns += fields(StringType(), "created_by modified_by") + fields(
        IntegerType(), "process_id"
    )
    return StructType(columns)


# Staging writes SILVER. Legacy files have the same columns, but store dates as days and timestamps
# as milliseconds since the Unix epoch.
SILVER = _silver(DateType(), TimestampType())
EPOCH_SILVER = _silver(IntegerType(), LongType())
CONTENT_COLUMNS = tuple(SILVER.names[: SILVER.names.index(STAGED_AT)])
AUDIT_COLUMNS = tuple(SILVER.names[len(CONTENT_COLUMNS) :])

DIM_DATE = StructType(
    fields(LongType(), "date_key")
    + fields(DateType(), "date")
    + fields(LongType(), "year month day")
)

DIM_TIME = StructType(
    fields(LongType(), "time_key")
    + fields(StringType(), "time")
    + fields(LongType(), "hour minute second")
)

DIM_SOURCE = StructType(
    fields(LongType(), "source_key") + fields(StringType(), "source")
)

DIM_REQUEST_DTL = StructType(
    fields(LongType(), "request_dtl_key")
    + fields(StringType(), "case_title subject reason type department queue")
)

DIM_LOCATION = StructType(
    fields(LongType(), "location_key is_intersection")
    + fields(StringType(), "street_name1 street_name2 neighborhood city state zipcode")
    + fields(COORDINATE, "latitude longitude")
)

DIM_LOCATION_DTL = StructType(
    fields(LongType(), "location_dtl_key neighborhood_services_district")
    + fields(StringType(), "police_district")
    + fields(LongType(), "fire_district")
    + fields(StringType(), "pwd_district")
    + fields(LongType(), "city_council_district ward")
    + fields(StringType(), "precinct")
)

FACT = StructType(
    fields(LongType(), "request_id")
    + fields(StringType(), CASE_ID)
    + fields(DateType(), "open_date")
    + fields(TimestampNTZType(), "sla_date close_date")
    + fields(
        LongType(),
        """open_date_key open_time_key sla_date_key sla_time_key close_date_key close_time_key
        request_dtl_key source_key location_key location_dtl_key""",
    )
    + fields(StringType(), "closure_reason status on_time")
)
