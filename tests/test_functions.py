from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starload.functions import addresses, geo, temporal, text
from tests.building import make_df


def check(spark, function, cases: dict, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    results = [row[0] for row in df.select(function(F.col("value"))).collect()]
    assert dict(zip(cases, results)) == cases


def test_standardized_trims_control_characters_but_not_nbsp(spark):
    cases = {
        "\topen \x00": "OPEN",
        "  ": None,
        None: None,
        "\xa0é": "\xa0É",
        "straße": "STRASSE",
    }
    check(spark, text.standardized, cases)


def test_truncated_counts_code_points_and_does_not_trim_again(spark):
    cases = {" Ab cd": "Ab ", "😀" * 5: "😀" * 3, "\t": None}
    check(spark, lambda note: text.truncated(note, 3), cases)


def test_parse_decimal_accepts_only_decimal_notation(spark):
    valid_cases = {"4.2e1": 42.0, "-.5": -0.5, "+5.": 5.0}
    check(
        spark,
        text.parse_decimal,
        valid_cases | dict.fromkeys(["44,25", "NaN", "1d", "0x1p3", ".", "1\n"]),
    )


def test_words_tokenizes_letter_sequences_in_any_script(spark):
    check(
        spark,
        text.words,
        {"No. 5: Señal a 已处理。": ["no", "señal", "已处理"], None: []},
    )


def test_zipcodes_are_zero_padded_and_never_truncated(spark):
    valid_cases = {
        "2134": "02134",
        "123456": "123456",
        "-12": "-0012",
        "+0000007": "00007",
    }
    check(
        spark,
        addresses.parse_zipcode,
        valid_cases | dict.fromkeys(["02134-1234", "2134.0", "٣", None]),
    )


def test_street_names(spark):
    def split_address(address):
        first, second = addresses.street_names(address)
        return F.struct(first, second, addresses.intersection_flag(second))

    cases = {
        "INTERSECTION ELM ST & OAK ST & ASH ST": ("ELM ST", "OAK ST", 1),
        " INTERSECTION OF ELM ST": ("OF ELM ST", None, 0),
        "INTERSECTION & OAK ST": ("UNKNOWN", "OAK ST", 1),
        "INTERSECTION ELM ST & ": ("ELM ST", None, 0),
        "ELM ST & OAK ST": ("ELM ST & OAK ST", None, 0),
        "12 INTERSECTION RD": ("ION RD", None, 0),
        "A & INTERSECTION B": ("UNKNOWN", "INTERSECTION B", 1),
        "": ("UNKNOWN", None, 0),
        None: ("UNKNOWN", None, 0),
    }
    check(spark, split_address, cases)


def test_district_numbers(spark):
    invalid_cases = dict.fromkeys(["3.0", "2147483648", "UNKNOWN", "", None], -1)
    check(
        spark,
        addresses.district_number,
        {" 03": 3, "+3": 3, "-2147483648": -(2**31)} | invalid_cases,
    )


def test_ward_numbers(spark):
    check(
        spark,
        addresses.ward_number,
        {"WARD 3": 3, "03": 3, "WARD WARD 4": 4, "WARD3": -1},
    )


def test_district_codes(spark):
    cases = {"B-12": "B-1", " a1": "a1", "": "", "UNKNOWN": "UNKNOWN", None: "UNKNOWN"}
    check(spark, addresses.district_code, cases)


def test_coordinate_rounding_ties_use_decimal_representation(spark):
    ties = {42.35940005: Decimal("42.3594001"), -71.05870005: Decimal("-71.0587001")}
    check(
        spark,
        geo.stored_coordinate,
        ties | dict.fromkeys([1e30, float("inf"), None]),
        "double",
    )


def test_parse_wall_clock_preserves_times_in_dst_gap(spark):
    malformed = [
        "2024-01-01",
        "2024-02-30 01:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 01:00:00.5",
        "2024-01-01T01:00:00",
        "0000-01-01 00:00:00",
    ]
    cases = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        malformed
    )
    check(spark, temporal.parse_wall_clock, cases)


def test_timestamp_conversions_round_trip(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    check(
        spark,
        temporal.millis_of_day,
        dict(zip(timestamps, [9_000_000, 86_399_000, None])),
        "timestamp_ntz",
    )
    for round_trip in (
        lambda ts: temporal.at_time(ts.cast("date"), temporal.millis_of_day(ts)),
        lambda ts: temporal.from_epoch_seconds(temporal.epoch_seconds(ts)),
    ):
        check(spark, round_trip, dict(zip(timestamps, timestamps)), "timestamp_ntz")


def test_time_formatting_and_calendar_keys(spark):
    check(
        spark,
        temporal.clock_text,
        {3_723_000: "01:02:03", 0: "00:00:00", None: None},
        "long",
    )
    check(spark, temporal.time_key, {3_723: 10_203, 0: 0, 86_399: 235_959}, "long")
    check(spark, temporal.seconds_of_time_key, {10_203: 3_723, -1: 0}, "long")
    check(spark, temporal.date_key, {date(2040, 12, 31): 20_401_231}, "date")


def test_timestamp_date_is_extracted_in_utc(spark):
    cases = {0: date(1970, 1, 1), -1: date(1969, 12, 31)}
    check(
        spark,
        lambda millis: temporal.utc_date(F.timestamp_millis(millis)),
        cases,
        "long",
    )
