"""Definitions of the four attribute dimensions.

Each definition specifies how a dimension member is derived from a silver row. The dimension load
and the fact lookup share it, so they always use the same natural key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload import schemas
from starload.functions import addresses
from starload.functions.addresses import NO_DISTRICT
from starload.functions.geo import POINT, stored_coordinate
from starload.functions.text import blank_to_null, or_default, standardized, trimmed
from starload.schemas import NOT_AVAILABLE, UNKNOWN


@dataclass(frozen=True)
class City:
    """The city that a warehouse covers. Source extracts do not include it."""

    name: str
    state: str


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table whose first column is its surrogate key.

    ``unknown`` maps each natural key column to its placeholder for missing values.
    ``form_member`` derives the natural key from a row's ``silver_columns``, and ``describe``
    derives the remaining attributes from that key. ``grows`` marks a dimension that scales with
    the data and will eventually need a shuffle join.
    """

    name: str
    schema: StructType
    unknown: Mapping[str, str | int | None]
    silver_columns: Sequence[str]
    form_member: Callable[[], dict[str, Column]]
    describe: Callable[[City], dict[str, Column]] | None = None
    grows: bool = False

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[1:]

    @property
    def member_columns(self) -> list[str]:
        return list(self.unknown)

    @property
    def nullable_columns(self) -> list[str]:
        """Natural key columns that store missing values as null and need a null-safe join."""
        return [name for name, default in self.unknown.items() if default is None]

    def members_of(self, silver_df: DataFrame) -> DataFrame:
        """Return the natural key of each silver row that has one, without deduplicating."""
        keys_df = silver_df.select(
            *(expr.alias(name) for name, expr in self.form_member().items())
        )
        required_cols = [
            name for name in self.unknown if name not in self.nullable_columns
        ]
        return keys_df.where(
            " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
        )

    def unknown_member(self, spark: SparkSession) -> DataFrame:
        """Return the unknown member: a single row of missing-value placeholders."""
        default_cols = [
            F.lit(default).cast(self.schema[name].dataType).alias(name)
            for name, default in self.unknown.items()
        ]
        return spark.range(0, 1, numPartitions=1).select(*default_cols)

    def described(self, members_df: DataFrame, city: City | None) -> DataFrame:
        """Add the dimension's descriptive columns, if any, to the members."""
        if self.describe is None:
            return members_df
        if city is None:
            raise ValueError(f"{self.name} needs the city and state")
        return members_df.withColumns(self.describe(city))


_CLASSIFICATION = schemas.DIM_REQUEST_DTL.names[1:]


def _normalize_label(col_name: str) -> Column:
    """Trim and uppercase a label. The mixed-case default cannot collide with a real label."""
    return or_default(F.upper(trimmed(F.col(col_name))), NOT_AVAILABLE)


def _source_columns() -> dict[str, Column]:
    return {"source": standardized(F.col("source"))}


def _classification_columns() -> dict[str, Column]:
    return {name: _normalize_label(name) for name in _CLASSIFICATION}


def _location_columns() -> dict[str, Column]:
    first_street, second_street = addresses.street_names(F.col("location_street_name"))
    return {
        "street_name1": first_street,
        "street_name2": second_street,
        "neighborhood": _normalize_label("neighborhood"),
        "zipcode": blank_to_null(F.col("location_zipcode")),
        "latitude": stored_coordinate(F.col("latitude")),
        "longitude": stored_coordinate(F.col("longitude")),
    }


def _location_derived_columns(city: City) -> dict[str, Column]:
    return {
        "is_intersection": addresses.intersection_flag(F.col("street_name2")),
        "city": F.lit(city.name),
        "state": F.lit(city.state),
    }


def _district_columns() -> dict[str, Column]:
    parsers = {
        "neighborhood_services_district": addresses.district_number,
        "police_district": addresses.district_code,
        "fire_district": addresses.district_number,
        "pwd_district": addresses.district_code,
        "city_council_district": addresses.district_number,
        "ward": addresses.ward_number,
        "precinct": lambda text: or_default(trimmed(text), UNKNOWN),
    }
    return {name: parser(F.col(name)) for name, parser in parsers.items()}


SOURCE = Dimension(
    name="dim_source",
    schema=schemas.DIM_SOURCE,
    unknown={"source": NOT_AVAILABLE},
    silver_columns=["source"],
    form_member=_source_columns,
)

REQUEST_DTL = Dimension(
    name="dim_request_dtl",
    schema=schemas.DIM_REQUEST_DTL,
    unknown=dict.fromkeys(_CLASSIFICATION, NOT_AVAILABLE),
    silver_columns=_CLASSIFICATION,
    form_member=_classification_columns,
)

LOCATION = Dimension(
    name="dim_location",
    schema=schemas.DIM_LOCATION,
    unknown={
        "street_name1": UNKNOWN,
        "street_name2": None,
        "neighborhood": NOT_AVAILABLE,
        "zipcode": None,
        "latitude": None,
        "longitude": None,
    },
    silver_columns=["location_street_name", "neighborhood", "location_zipcode", *POINT],
    form_member=_location_columns,
    describe=_location_derived_columns,
    grows=True,
)

LOCATION_DTL = Dimension(
    name="dim_location_dtl",
    schema=schemas.DIM_LOCATION_DTL,
    unknown={
        "neighborhood_services_district": NO_DISTRICT,
        "police_district": UNKNOWN,
        "fire_district": NO_DISTRICT,
        "pwd_district": UNKNOWN,
        "city_council_district": NO_DISTRICT,
        "ward": NO_DISTRICT,
        "precinct": UNKNOWN,
    },
    silver_columns=schemas.DIM_LOCATION_DTL.names[1:],
    form_member=_district_columns,
)

DIMENSIONS = (SOURCE, REQUEST_DTL, LOCATION, LOCATION_DTL)
