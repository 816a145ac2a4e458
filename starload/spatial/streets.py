"""Street name standardization, inferred from the location data.

There is no built-in abbreviation list. String similarity alone is not enough, since many distinct
streets differ by one letter, so every match also requires the names to be used in the same place:

* A word abbreviates another if it is a subsequence of it and the two are used interchangeably in
  several street names. The abbreviation is then expanded in all names.
* A name is a typo of another within an edit distance of two if both are recorded for the same
  house number at the same coordinates.
* A name with no house numbers is also a typo if dropping its first word gives another street in
  the same neighborhood. Such prefixes are left over from a misplaced ``INTERSECTION``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.dimensions import LOCATION
from starload.functions.addresses import STREET_SEPARATOR
from starload.functions.geo import POINT, has_usable_point, grid_cell
from starload.operators.components import with_component
from starload.operators.extremes import greatest_rows, least_rows
from starload.operators.lookup import lookup
from starload.schemas import UNKNOWN
from starload.sources.scratch import materialize
from starload.star import Star

# "12A ELM ST, UNIT 2": an optional house number, the street, and optional trailing text.
_ADDRESS_PATTERN = r"(?s)\A\s*(?:([0-9]+[A-Z]?(?:-[0-9]+)?)\s+)?([^,|#]*)"
_SAME_AREA_DEGREES = Decimal("0.01")
_MAX_EDIT_DISTANCE = 2


def standardize_spellings(star: Star, min_streets: int = 2) -> DataFrame:
    """Return one row per street ``spelling``, with the most common spelling of that street.

    ``locations`` counts the dimension members using the spelling, and ``spellings`` the street's
    variants. ``relation`` is ``standard``, ``abbreviation`` or ``slip`` (a typo or extra prefix).
    """
    mentions = materialize(_extract_street_mentions(star.stored(LOCATION)))
    spellings = mentions.groupBy("spelling").agg(
        F.count("*").alias("locations"),
        F.count_if(F.col("house") != "").alias("houses"),
    )
    spellings = materialize(
        _expand_abbreviations(spellings, infer_abbreviations(mentions, min_streets))
    )
    names = materialize(
        spellings.groupBy("name")
        .agg(
            F.sum("locations").alias("uses"), (F.sum("houses") > 0).alias("has_houses")
        )
        .withColumn("name_id", F.monotonically_increasing_id())
    )
    spellings = spellings.join(names, "name")

    expanded_mentions = materialize(lookup(mentions, spellings, ["spelling"]))
    edges = _find_typo_links(expanded_mentions).union(
        _find_extra_prefix_links(expanded_mentions)
    )
    streets = materialize(with_component(spellings, "name_id", edges))
    # Rank by word count before frequency, so a spelling with an extra word is never the standard.
    sort_key = F.struct(F.size(F.split("name", " ")), -F.col("locations"))
    standard_spellings = least_rows(
        streets.withColumn("preference", sort_key),
        ["component"],
        ["preference", "spelling", "name"],
        F.count("*").alias("spellings"),
    ).toDF("component", "preference", "standard_spelling", "standard_name", "spellings")
    relation = (
        F.when(F.col("spelling") == F.col("standard_spelling"), "standard")
        .when(F.col("name") == F.col("standard_name"), "abbreviation")
        .otherwise("slip")
    )
    return lookup(streets, standard_spellings, ["component"]).select(
        "spelling",
        "standard_spelling",
        relation.alias("relation"),
        "locations",
        "spellings",
    )


def infer_abbreviations(mentions: DataFrame, min_streets: int) -> DataFrame:
    """Map each abbreviated ``word`` to its most common expansion, ``full_word``."""
    words = F.split("spelling", " ")
    context_words = F.filter(words, lambda _, index: index != F.col("index"))
    blocking_keys = ["cell_y", "cell_x", "others", "index", "initial"]
    tokens = (
        mentions.where(has_usable_point() & F.col("spelling").contains(" "))
        .select("spelling", *grid_cell(_SAME_AREA_DEGREES))
        .distinct()
        .select("*", F.posexplode(words).alias("index", "word"))
        .withColumns(
            {
                "others": F.array_join(context_words, " "),
                "initial": F.substring("word", 1, 1),
            }
        )
        .where(F.col("word").rlike(r"\A\p{L}+\z"))
    )
    # An abbreviation shares its expansion's initial, and blocking on it keeps the self-join small.
    support = (
        tokens.join(
            tokens.select(*blocking_keys, F.col("word").alias("full_word")),
            blocking_keys,
        )
        .where(_is_abbreviation(F.col("word"), F.col("full_word")))
        .groupBy("word", "full_word")
        .agg(F.count_distinct("others").alias("streets"))
        .where(F.col("streets") >= min_streets)
    )
    return greatest_rows(support, ["word"], ["streets", "full_word"])


def _extract_street_mentions(locations: DataFrame) -> DataFrame:
    """Return one row per street in each dimension member, with ``house`` number and location."""
    street_names = F.concat_ws(STREET_SEPARATOR, "street_name1", "street_name2")
    geo_columns = [*POINT, "neighborhood"]
    addresses = (
        locations.select(*LOCATION.member_columns)
        .distinct()
        .select(
            *geo_columns,
            F.explode(F.split(F.upper(street_names), STREET_SEPARATOR)).alias(
                "address"
            ),
        )
    )
    street = F.trim(
        F.regexp_replace(
            F.regexp_extract("address", _ADDRESS_PATTERN, 2), r"[\s.]+", " "
        )
    )
    return addresses.select(
        street.alias("spelling"),
        F.regexp_extract("address", _ADDRESS_PATTERN, 1).alias("house"),
        *geo_columns,
    ).where(~F.col("spelling").isin("", UNKNOWN))


def _is_abbreviation(word: Column, full_word: Column) -> Column:
    subsequence_pattern = F.regexp_replace(word, "(.)", "$1%")
    return (F.length(word) <= F.length(full_word) - 2) & F.like(
        full_word, subsequence_pattern
    )


def _expand_abbreviations(spellings: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Add a ``name`` column containing the spelling with its abbreviations expanded."""
    words = spellings.select(
        "*", F.posexplode(F.split("spelling", " ")).alias("index", "word")
    )
    word = F.struct("index", F.coalesce("full_word", "word").alias("word"))
    return (
        lookup(words, materialize(abbreviations), ["word"])
        .groupBy(*spellings.columns)
        .agg(
            F.array_join(F.sort_array(F.collect_list(word))["word"], " ").alias("name")
        )
    )


def _find_typo_links(mentions: DataFrame) -> DataFrame:
    """Link names within the maximum edit distance that share a house number and coordinates."""
    blocking_keys = [*POINT, "house"]
    names = mentions.where(has_usable_point() & (F.col("house") != ""))
    names = names.select(*blocking_keys, "name", "name_id").distinct()
    is_fuzzy_match = F.levenshtein("name", "other_name", _MAX_EDIT_DISTANCE) > 0
    return (
        names.join(names.toDF(*blocking_keys, "other_name", "other_id"), blocking_keys)
        .where((F.col("name_id") < F.col("other_id")) & is_fuzzy_match)
        .select("name_id", "other_id")
    )


def _find_extra_prefix_links(mentions: DataFrame) -> DataFrame:
    """Link each name without house numbers to the name left by dropping its first word."""
    names = mentions.select("neighborhood", "name", "name_id", "has_houses").distinct()
    without_prefix = F.regexp_extract("name", r"\A\S+ (.+ .+)", 1)
    stripped = (
        names.where("NOT has_houses")
        .withColumn("name", without_prefix)
        .where("name != ''")
    )
    targets = names.selectExpr("neighborhood", "name", "name_id AS proper_id")
    return stripped.join(targets, ["neighborhood", "name"]).select(
        "name_id", "proper_id"
    )
