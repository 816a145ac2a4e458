"""Normalize street names, zipcodes and district codes for the dimension tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import blank_to_null, or_default, parse_integer, trimmed
from starload.schemas import UNKNOWN

# Source system conventions: "INTERSECTION ELM ST & OAK ST", "WARD 3", five-digit
# zipcodes, and three-character district codes.
INTERSECTION = "INTERSECTION"
STREET_SEPARATOR = "&"
WARD_PREFIX = "WARD "
ZIPCODE_FORMAT = "%05d"
DISTRICT_CODE_LENGTH = 3

NO_DISTRICT = -1


def street_names(address: Column) -> tuple[Column, Column]:
    """Extract the first street (``UNKNOWN`` if missing) and, for intersections, the second.

    The keyword is assumed to be a prefix: its length is stripped from the start of the address
    regardless of where it occurs. Existing dimension rows were built this way, so changing the
    rule would break lookups against them.
    """
    is_intersection = address.contains(INTERSECTION)
    parts = F.split(trimmed(address), STREET_SEPARATOR, 3)
    after_keyword = F.substr(F.get(parts, 0), F.lit(len(INTERSECTION) + 1))
    first = F.when(is_intersection, after_keyword).otherwise(address)
    second = F.when(is_intersection, F.get(parts, 1))
    return or_default(blank_to_null(first), UNKNOWN), blank_to_null(second)


def streets_in_order(first: Column, second: Column) -> list[Column]:
    """Sort an intersection's streets into a canonical ``street_a``, ``street_b`` pair."""
    street_b = F.when(second.isNotNull(), F.greatest(first, second))
    return [F.least(first, second).alias("street_a"), street_b.alias("street_b")]


def intersection_flag(second_street: Column) -> Column:
    """Return 1 if the location has a second street, otherwise 0."""
    return second_street.isNotNull().cast("long")


def parse_zipcode(text: Column) -> Column:
    """Parse a zipcode, restoring leading zeros dropped by spreadsheets; null if not an integer."""
    number = parse_integer(text)
    return F.when(number.isNotNull(), F.format_string(ZIPCODE_FORMAT, number))


def district_number(text: Column) -> Column:
    """Parse a district number, returning -1 if it is missing or invalid."""
    return or_default(parse_integer(trimmed(text)), NO_DISTRICT).cast("long")


def ward_number(text: Column) -> Column:
    """Parse a ward number such as ``WARD 3``, ``03`` or ``3``, defaulting to -1."""
    return district_number(F.replace(text, F.lit(WARD_PREFIX)))


def district_code(text: Column) -> Column:
    """Return the short code of a police or public works district, or ``UNKNOWN``."""
    code = F.nullif(trimmed(text), F.lit(UNKNOWN))
    return or_default(F.substring(code, 1, DISTRICT_CODE_LENGTH), UNKNOWN)
