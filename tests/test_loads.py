import re
from datetime import date, datetime
from hashlib import sha512
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType

from starload.audits.integrity import audit_dimensions
from starload.operators import numbering
from starload.plans import calendar, keys, layout
from starload.plans.facts import load_facts
from starload.plans.staging import RowCountMismatchError
from starload.plans.warehouse import build, load_dimensions, refresh, verify_load
from starload.schemas import EPOCH_SILVER, FACT
from starload.session import temporary_settings
from starload.sources.silver import as_epoch, as_typed, read_silver
from starload.sources.snapshot import Snapshot
from starload.sources.tables import MissingTableError, Partitioning, Table
from starload.sources.warehouse import Warehouse
from starload.streaming.feed import Feed
from starload.streaming.loads import load_warehouse
from tests.building import (
    TEST_CITY,
    csv_line,
    list_data_files,
    make_facts,
    make_silver,
    stopping_before,
    values,
    write_extract,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "gold"))


def to_epoch_day(*date_parts):
    return (date(*date_parts) - date(1970, 1, 1)).days


def test_calendar_load_is_idempotent_and_extendable(warehouse):
    calendar.load_calendar(warehouse)
    files = list_data_files(warehouse.location)
    calendar.load_calendar(warehouse)
    assert list_data_files(warehouse.location) == files

    calendar.load_calendar(warehouse, last=date(2041, 1, 2))
    dates_df, times_df = (
        warehouse.table(name).read() for name in ("dim_date", "dim_time")
    )
    assert (dates_df.count(), dates_df.distinct().count(), times_df.count()) == (
        9_499,
        9_499,
        86_400,
    )
    assert dates_df.where("date_key = 20240229").first()[1:] == (
        date(2024, 2, 29),
        2024,
        2,
        29,
    )
    assert times_df.where("time_key = 10203").first()[1:] == ("01:02:03", 1, 2, 3)


def test_date_key_lookup_handles_out_of_range_dates_and_duplicate_calendar_rows(spark):
    days = [(2014, 12, 31), (2015, 1, 1), (2040, 12, 31), (2041, 1, 1)]
    silver_df = as_typed(
        make_silver(spark, {}, *({"open_date": to_epoch_day(*day)} for day in days))
    )
    duplicated_dates_df = calendar.dates(spark).union(calendar.dates(spark))
    actual = values(
        keys.with_date_keys(silver_df, duplicated_dates_df),
        "open_date",
        "open_date_key",
    )
    assert [key for _, key in actual] == [-1, -1, 20150101, 20401231, -1]


def test_fact_load_requires_all_six_dimensions(spark, sample):
    without_calendar = Snapshot(spark, sample).without_facts()
    with pytest.raises(MissingTableError, match="dim_date"):
        load_facts(make_silver(spark, {}), without_calendar)


def test_refresh_interrupted_during_fact_append_loses_no_versions(spark, warehouse):
    refresh(
        make_silver(spark, {"closed_date": to_epoch_day(2024, 1, 2)}),
        warehouse,
        TEST_CITY,
    )
    existing_fact = warehouse.facts().read().first()
    assert (existing_fact.close_date, existing_fact.close_time_key) == (
        datetime(2024, 1, 2),
        -1,
    )

    versions_df = make_silver(
        spark, {}, *({"case_enquiry_id": "2", "source": name} for name in "ABCD")
    )
    fact_files = []

    def is_after_first_fact_file(path):
        fact_files.extend([path] if "/fact_request/part-" in path else [])
        return len(fact_files) > 1

    with stopping_before(is_after_first_fact_file):
        refresh(versions_df, warehouse, TEST_CITY)
    assert refresh(versions_df, warehouse, TEST_CITY).count() == 0
    facts_df = warehouse.facts().read()
    assert values(facts_df, "request_id") == [1, 2, 3, 4, 5]
    assert values(facts_df, "source_key") == [-1, 1, 2, 3, 4]
    assert facts_df.where("request_id = 1").first() == existing_fact

    appended_df = load_facts(versions_df, warehouse, skip_stored_cases=False)
    assert values(appended_df, "request_id") == [6, 7, 8, 9, 10]


def test_build_recovers_from_interruption_and_is_idempotent(spark, warehouse, tmp_path):
    intersection = {
        "location_street_name": "Intersection Elm & Oak",
        "ward": "Ward 3",
        "source": "app",
    }
    write_extract(
        tmp_path / "in/a.csv", csv_line("1", **intersection), csv_line("1", ward="03")
    )
    write_extract(tmp_path / "in/b.csv", csv_line("2"), "cut off,")

    with stopping_before(lambda path: path.endswith("/dim_location")):
        build(str(tmp_path / "in"), warehouse, TEST_CITY)
    build(str(tmp_path / "in"), warehouse, TEST_CITY)
    files = list_data_files(warehouse.location)
    build(str(tmp_path / "in"), warehouse, TEST_CITY)
    assert list_data_files(warehouse.location) == files

    star = warehouse.star()
    assert spark.read.parquet(warehouse.facts().path).schema == FACT
    assert values(star.facts, "request_id") == [1, 2, 3]
    assert values(audit_dimensions(star), "sound") == [True] * 4
    assert values(star.denormalized(star.facts), "ward", "street_name2", "city") == [
        (-1, None, TEST_CITY.name),
        (3, None, TEST_CITY.name),
        (3, "OAK", TEST_CITY.name),
    ]

    silver_df = read_silver(spark, warehouse.path("silver_requests"))
    warehouse.facts().append(make_facts(spark, {"source_key": 99}))
    with pytest.raises(RowCountMismatchError, match="3 rows, but there are 4 facts"):
        verify_load(silver_df, warehouse)
    with pytest.raises(RowCountMismatchError, match="stray source_key"):
        verify_load(silver_df.union(silver_df.limit(1)), warehouse)


def test_silver_type_conversion_round_trips(spark, tmp_path):
    silver_df = make_silver(
        spark,
        {"open_date": -1, "closed_time": 9_000_000, "db_created_datetime": -1},
        {},
    )
    layout.write_readable_silver(silver_df, str(tmp_path / "typed"))
    restored_df = as_epoch(read_silver(spark, str(tmp_path / "typed")))
    assert values(restored_df, *silver_df.columns) == values(
        silver_df, *silver_df.columns
    )


def test_overwriting_one_silver_year_preserves_other_partitions(spark, tmp_path):
    path = tmp_path / "silver"
    row_2023 = {"open_date": to_epoch_day(2023, 12, 31)}
    row_2024 = {"open_date": to_epoch_day(2024, 1, 1)}
    layout.write_silver_by_year(make_silver(spark, row_2023, row_2024, {}), str(path))
    untouched_files = list_data_files(path) - list_data_files(path / "open_year=2024")

    written_df = layout.write_silver_by_year(
        make_silver(spark, row_2024, row_2024), str(path)
    )
    assert values(written_df, "open_year") == [None, 2023, 2024, 2024]
    assert untouched_files < list_data_files(path)

    for file in untouched_files:
        file.write_text("made unreadable, so that opening it would fail")
    assert values(written_df.where("open_year = 2024"), "case_enquiry_id") == ["1", "2"]


def test_clustered_files_are_sorted_and_do_not_overlap(
    spark, sample, warehouse, as_if_large
):
    path = warehouse.facts().path
    layout.write_clustered_facts(Snapshot(spark, sample).facts().repartition(4), path)
    max_file_count = 0
    for year_dir in Path(path).glob("open_year=2*"):
        tables = (
            pq.read_table(file, columns=list(layout.CLUSTER_COLUMNS))
            for file in list_data_files(year_dir)
        )
        rows_by_file = sorted(
            list(zip(*table.to_pydict().values())) for table in tables
        )
        rows_in_file_order = [row for file_rows in rows_by_file for row in file_rows]
        assert rows_in_file_order == sorted(rows_in_file_order)
        max_file_count = max(max_file_count, len(rows_by_file))
    assert max_file_count > 1

    warehouse.facts().append(make_facts(spark, {"open_date": date(1999, 1, 1)}))
    assert list_data_files(f"{path}/open_year=1999")


@pytest.mark.parametrize("pattern", ["silver", "sil*", "silver/*.parquet", "*/part-*"])
def test_read_silver_returns_all_rows_after_interrupted_append(
    spark, tmp_path, pattern
):
    table = Table(spark, str(tmp_path / "silver"), EPOCH_SILVER)
    table.append(make_silver(spark, {}))
    versions_df = make_silver(
        spark, *({"case_enquiry_id": "2", "source": name} for name in "ABCD")
    )
    with stopping_before(
        lambda path: "/silver/part-" in path and "part-00000" not in path
    ):
        table.append(versions_df.repartition(4))
    assert spark.read.parquet(table.path).count() < 5
    assert values(read_silver(spark, f"{tmp_path}/{pattern}"), "source") == [
        None,
        *"ABCD",
    ]


@pytest.mark.parametrize("pattern", ["silver", "silver/kind=*", "silver/*/*.parquet"])
@pytest.mark.parametrize("stop_at", ["old/kind=A", "silver/kind=B"])
def test_read_silver_returns_new_rows_after_interrupted_partition_overwrite(
    spark, tmp_path, pattern, stop_at
):
    by_type = Partitioning("kind", StringType(), "type")
    table = Table(spark, str(tmp_path / "silver"), EPOCH_SILVER, by_type)
    table.append(
        make_silver(
            spark, *({"type": request_type, "source": "OLD"} for request_type in "ABC")
        )
    )
    with stopping_before(lambda path: path.endswith(stop_at)):
        table.replace_partitions(make_silver(spark, {"type": "A"}, {"type": "B"}))
    actual = values(read_silver(spark, f"{tmp_path}/{pattern}"), "type", "source")
    assert actual == [("A", None), ("B", None), ("C", "OLD")]


@pytest.fixture
def pinned(monkeypatch):
    """Record the columns and row count of each DataFrame materialized for row numbering."""
    materializations = []
    materialize = numbering.materialize

    def materialize_and_record(df):
        materialized_df = materialize(df)
        materializations.append((materialized_df.columns, materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(numbering, "materialize", materialize_and_record)
    return lambda column: [
        count for columns, count in materializations if column in columns
    ]


def test_initial_append_and_streaming_loads_do_not_materialize_facts(
    spark, warehouse, tmp_path, pinned
):
    path = str(tmp_path / "silver 100%")
    make_silver(spark, *({"source": name} for name in "ABCDE")).repartition(
        3
    ).write.parquet(path)
    refresh(read_silver(spark, path), warehouse, TEST_CITY)
    load_facts(read_silver(spark, path), warehouse, skip_stored_cases=False)
    feed = Feed(
        spark, path, str(tmp_path / "progress"), files_per_batch=2, schema=EPOCH_SILVER
    )
    load_warehouse(feed, warehouse, TEST_CITY)
    assert values(warehouse.facts().read(), "request_id") == list(range(1, 16))
    assert pinned("case_enquiry_id") == []


@pytest.mark.parametrize(
    ("known", "new", "shuffles_facts"),
    [(3, 600, False), (900, 3, False), (900, 600, True)],
)
def test_existing_cases_are_skipped_without_shuffling_silver(
    spark, warehouse, monkeypatch, capsys, known, new, shuffles_facts
):
    # Use synthetic IDs that compress poorly so a few hundred exceed the broadcast join threshold.
    ids = [sha512(str(n).encode()).hexdigest() for n in range(5_000)]
    existing_ids = [None, *ids[new:]]
    new_ids = [None, "", ids[0], *ids[:new]]
    incoming_ids = [*new_ids, *existing_ids[-known:]]
    silver_df = make_silver(
        spark, *({"case_enquiry_id": case_id} for case_id in incoming_ids)
    )
    warehouse.facts().append(
        make_facts(spark, *({"case_enquiry_id": case_id} for case_id in existing_ids))
    )
    load_dimensions(silver_df, warehouse, TEST_CITY)
    materialize = numbering.materialize

    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(numbering, "materialize", explain_and_materialize)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        appended_df = load_facts(silver_df, warehouse)
    assert values(appended_df, "case_enquiry_id") == [None, *sorted(new_ids[1:])]
    assert values(appended_df, "request_id") == [
        len(existing_ids) + 1 + n for n in range(len(new_ids))
    ]

    case_shuffle_pattern = r"Exchange\nInput (.*)\nArguments: hashpartitioning\((?:coalesce\()?case_enquiry_id"
    shuffled_columns = set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(case_shuffle_pattern, capsys.readouterr().out)),
        )
    )
    assert not shuffled_columns & {"case_title", "precinct", "location_street_name"}
    assert ("location_key" in shuffled_columns) == shuffles_facts
