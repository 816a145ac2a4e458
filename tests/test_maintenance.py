"""Test the output, idempotency and failure recovery of in-place table maintenance jobs."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from starload.audits import integrity, quality
from starload.audits.drift import extract_drift, compute_value_drift
from starload.cases import last_versions, state_changes
from starload.dimensions import LOCATION
from starload.maintenance import facts, repairs, silver
from starload.maintenance.archive import archive_cases
from starload.maintenance.summary import refresh_summary
from starload.plans import calendar
from starload.plans.warehouse import load_dimensions
from starload.reports.volumes import count_by_district
from starload.schemas import BRONZE, DIM_LOCATION, EPOCH_SILVER, FACT, SILVER
from starload.sources.silver import as_typed
from starload.sources.tables import Table
from starload.sources.warehouse import BY_YEAR, Warehouse
from tests.building import (
    TEST_CITY,
    list_data_files,
    make_facts,
    location,
    make_df,
    make_silver,
    make_star,
    stopping_before,
    values,
)


@pytest.fixture(scope="module")
def dimensions(spark, tmp_path_factory):
    """Return a warehouse with only its dimensions loaded, where source APP has key 1."""
    dimension_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("dimensions")))
    load_dimensions(
        make_silver(spark, {"source": "APP"}), dimension_warehouse, TEST_CITY
    )
    return dimension_warehouse


@pytest.fixture
def warehouse(spark, dimensions, tmp_path):
    return Warehouse(
        spark, dimensions.location, {"fact_request": str(tmp_path / "facts")}
    )


def read_fact_values(warehouse, *columns):
    facts_df = warehouse.spark.read.parquet(warehouse.facts().path)
    assert facts_df.drop("open_month").schema == FACT
    return values(facts_df, *columns or FACT.names)


def test_extract_upsert_is_idempotent(spark, tmp_path):
    records = [
        {"case_enquiry_id": case_id, "type": "new"}
        for case_id in ("1", "2", "4", "", None)
    ]
    bronze_df = make_df(
        spark, BRONZE, [*records, {"case_enquiry_id": "3", "latitude": "north"}]
    )
    paths = str(tmp_path / "states"), str(tmp_path / "quarantine")
    existing_df = make_silver(spark, {"type": "OLD", "queue": "A"}, {"type": "NEW"}, {})

    merged_df = silver.upsert_extract(
        bronze_df, *paths, datetime(2026, 1, 1), existing_df
    )
    assert values(merged_df, "case_enquiry_id", "action", "queue", "modified_by") == [
        ("1", "update", None, "system"),
        ("2", "same", None, None),
        ("3", "keep", None, None),
        ("4", "insert", None, ""),
    ]
    first_run_rows = values(merged_df, *SILVER.names)
    assert (
        values(
            silver.upsert_extract(bronze_df, *paths, datetime(2026, 2, 2)),
            *SILVER.names,
        )
        == first_run_rows
    )
    reasons = values(spark.read.parquet(paths[1]), "reject_reason")
    assert reasons == ["latitude", "no_case_id", "no_case_id"]


def test_fact_upsert_is_atomic_and_idempotent(spark, warehouse):
    warehouse.facts().append(make_facts(spark, {"status": "OPEN", "request_id": 5}))
    versions_df = make_silver(
        spark, {"case_status": "CLOSED", "source": "APP"}, {"source": "APP"}
    )
    columns = ("request_id", "status", "source_key")

    with stopping_before(lambda path: "/pending/" in path):
        facts.upsert_facts(versions_df, warehouse)
    assert read_fact_values(warehouse, *columns) == [(5, "OPEN", -1)]
    assert values(facts.upsert_facts(versions_df, warehouse), "action") == [
        "insert",
        "update",
    ]
    assert values(facts.upsert_facts(versions_df, warehouse), "action") == [
        "keep",
        "keep",
    ]
    assert read_fact_values(warehouse, *columns) == [(5, "CLOSED", -1), (6, None, 1)]


def test_fact_upsert_rewrites_only_changed_month_partitions(spark, warehouse):
    existing_df = make_facts(
        spark, {"open_date": date(1970, 1, 1)}, {"open_date": date(1970, 2, 1)}
    )
    facts.partition_by_month(existing_df, warehouse)
    january_files = list_data_files(f"{warehouse.facts().path}/open_month=1970-01")
    versions_df = make_silver(spark, {}, {"case_status": "CLOSED"}, {})

    assert values(facts.upsert_facts(versions_df, warehouse), "action") == [
        "insert",
        "keep",
        "update",
    ]
    files = list_data_files(warehouse.facts().path)
    assert values(facts.upsert_facts(versions_df, warehouse), "action") == ["keep"] * 3
    assert january_files < files == list_data_files(warehouse.facts().path)
    assert read_fact_values(warehouse, "request_id", "status") == [
        (1, None),
        (2, "CLOSED"),
        (3, None),
    ]


def test_backfill_overwrites_only_target_months_even_with_empty_results(
    spark, warehouse
):
    days = [date(1970, 1, 5), date(1970, 2, 5), date(1970, 3, 5), None]
    warehouse.facts().append(make_facts(spark, *({"open_date": day} for day in days)))
    out_of_range_version = {
        "case_enquiry_id": "2",
        "open_date": 400,
        "db_created_datetime": 1,
    }
    versions_df = make_silver(
        spark, {"open_date": 30}, {"open_date": 31}, out_of_range_version
    )
    months = [date(1970, 1, 1), date(1970, 2, 1)]

    with stopping_before(lambda path: path.endswith("/facts/open_month=1970-01")):
        facts.backfill_months(versions_df, warehouse, months)
    march_files = list_data_files(f"{warehouse.facts().path}/open_month=1970-03")
    facts.backfill_months(versions_df, warehouse, months)

    assert march_files and march_files < list_data_files(warehouse.facts().path)
    assert read_fact_values(warehouse, "case_enquiry_id", "open_date") == [
        ("1", date(1970, 1, 31)),
        ("3", date(1970, 3, 5)),
        ("4", None),
    ]


def test_foreign_key_repair_is_idempotent(spark, warehouse):
    existing_rows = [
        {"source_key": -1, "location_key": 99},
        {"source_key": 1},
        {"source_key": 99},
    ]
    warehouse.facts().append(make_facts(spark, *existing_rows))
    versions_df = make_silver(spark, {"source": "APP"}, {"source": "FAX"})

    assert values(
        repairs.repair_keys(versions_df, warehouse), "request_id", "keys_changed"
    ) == [(1, 2)]
    assert repairs.repair_keys(versions_df, warehouse).count() == 0
    repaired_rows = read_fact_values(
        warehouse, "request_id", "source_key", "location_key"
    )
    assert repaired_rows == [(1, 1, -1), (2, 1, -1), (3, 99, -1)]


def test_id_repair_is_idempotent(spark, warehouse):
    duplicate = {"request_id": 1, "case_enquiry_id": "b"}
    warehouse.facts().append(
        make_facts(spark, {"case_enquiry_id": "a"}, duplicate, duplicate, {})
    )

    report_df = repairs.repair_ids(warehouse)
    assert values(report_df, "request_id", "old_request_id", "copies") == [
        (1, 1, 1),
        (4, 4, 1),
        (5, 1, 2),
    ]
    repaired_rows = read_fact_values(warehouse)
    repairs.repair_ids(warehouse)
    assert len(repaired_rows) == 3 and read_fact_values(warehouse) == repaired_rows


@pytest.mark.parametrize(
    "stop_at", ["_fact_request.changes/pending", "_dim_location.changes/pending"]
)
def test_location_compaction_never_orphans_facts(spark, tmp_path, stop_at):
    warehouse = Warehouse(spark, str(tmp_path))
    streets = [(1, "ELM"), (2, "ELM"), (2, "OAK"), (1, "ELM")]
    locations_df = make_df(
        spark, DIM_LOCATION, (location(key, street_name1=name) for key, name in streets)
    )
    warehouse.dimension(LOCATION).append(locations_df)
    warehouse.facts().append(
        make_facts(spark, *({"location_key": key} for key in (1, 2, 8)))
    )

    def read_fact_streets():
        return values(warehouse.star().facts_with("street_name1"), "street_name1")

    with stopping_before(lambda path: stop_at in path):
        repairs.compact_locations(warehouse)
    assert read_fact_streets() == ["ELM", "ELM", "UNKNOWN"]
    for _ in range(2):
        repairs.compact_locations(warehouse)

    assert read_fact_streets() == ["ELM", "ELM", "UNKNOWN"]
    assert read_fact_values(warehouse, "location_key") == [1, 1, 8]
    compacted_df = spark.read.parquet(warehouse.path("dim_location"))
    assert compacted_df.schema == DIM_LOCATION
    assert values(compacted_df, "location_key", "street_name1") == [
        (1, "ELM"),
        (9, "OAK"),
    ]
    key_map_df = spark.read.parquet(warehouse.path(repairs.KEY_MAP_TABLE))
    assert values(key_map_df, "location_key", "surviving_key") == [
        (1, 1),
        (2, 1),
        (9, 9),
    ]


@pytest.mark.parametrize("layout", [as_typed, lambda df: df], ids=["typed", "integers"])
def test_summary_regroups_updated_cases_and_drops_empty_groups(spark, tmp_path, layout):
    def refresh_and_collect(*rows):
        summary_df = refresh_summary(
            layout(make_silver(spark, *rows)), str(tmp_path / "summary")
        )
        return values(summary_df, "department", "cases", "changed")

    initial_rows = [{"department": "A"}, {"department": "B"}]
    update = {"case_enquiry_id": "1", "department": "C", "db_created_datetime": 1}
    assert refresh_and_collect(*initial_rows) == [("A", 1, True), ("B", 1, True)]
    assert refresh_and_collect(*initial_rows, update) == [
        ("B", 1, False),
        ("C", 1, True),
    ]
    files = list_data_files(tmp_path)
    assert refresh_and_collect(*initial_rows, update) == [
        ("B", 1, False),
        ("C", 1, False),
    ]
    assert list_data_files(tmp_path) == files


def test_offending_rows_list_all_violated_rules(spark):
    valid_row = {"open_date": 20_000, "latitude": 1.0, "longitude": 0.0}
    invalid_fields = {
        "case_enquiry_id": " ",
        "closed_date": 19_999,
        "case_status": "OPEN",
        "latitude": 91.0,
    }
    invalid_df = quality.offending_rows(
        make_silver(spark, valid_row, valid_row | invalid_fields)
    )
    rules = ["blank_id", "closed_before_open", "status_conflict", "bad_point"]
    assert values(invalid_df, "broken_rules") == [rules]


def test_dangling_facts_list_unmatched_foreign_keys(spark):
    rows = [
        {"source_key": 1},
        {"source_key": 2, "open_time_key": 61},
        {"sla_date_key": 20230229},
    ]
    star = make_star(spark, rows, dim_source=[{"source_key": 1, "source": "APP"}] * 2)
    usage = integrity.key_usage(
        star, calendar.dates(spark), calendar.build_dim_time(spark)
    )
    assert values(
        integrity.dangling_facts(star.facts, usage), "request_id", "dangling"
    ) == [
        (2, ["open_time_key", "source_key"]),
        (3, ["sla_date_key"]),
    ]


def test_summary_applies_late_arriving_rows_in_version_order(spark, tmp_path):
    def refresh_and_collect(rows):
        summary_df = refresh_summary(
            make_silver(spark, *rows), str(tmp_path / "summary")
        )
        return values(summary_df, "department", "cases")

    def make_version(case_id, department, day):
        created_millis = day * 86_400_000
        return {
            "case_enquiry_id": case_id,
            "department": department,
            "db_created_datetime": created_millis,
        }

    rows = [make_version("1", "A", 5), make_version("2", "A", 5)]
    assert refresh_and_collect(rows) == [("A", 2)]
    rows += [
        make_version("3", "A", 5),
        make_version("4", "B", 1),
        make_version("1", "OUTDATED", 2),
    ]
    with stopping_before(lambda path: "_summary.changes/pending" in path):
        refresh_and_collect(rows)
    assert refresh_and_collect(rows) == [("A", 3), ("B", 1)]
    assert refresh_and_collect(
        [*rows, make_version("4", "C", 3), make_version("2", "C", 5)]
    ) == [("A", 2), ("C", 2)]


def test_deduplication_keeps_earliest_audit_values_and_preserves_silver_schema(
    spark, tmp_path
):
    duplicate = {"case_enquiry_id": "1"}
    rows = [
        duplicate | {"created_by": "b"},
        duplicate | {"created_by": "a", "db_created_datetime": 1},
        {},
    ]
    written_df = silver.write_deduplicated(
        make_silver(spark, *rows), str(tmp_path / "silver")
    )
    assert values(written_df, "created_by", "copies") == [(None, 1), ("b", 2)]
    files = map(str, list_data_files(tmp_path / "silver"))
    assert spark.read.parquet(*files).schema == EPOCH_SILVER


@pytest.mark.parametrize(
    ("layout", "stop_at"),
    [(None, "_archive.changes/done"), (BY_YEAR, "_facts.changes/pending")],
)
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, tmp_path, layout, stop_at
):
    old_dates = {"open_date": date(2020, 1, 1), "close_date": datetime(2020, 1, 2)}
    case_ids = ["old", "old", "in silver", "half open", "", "late", "has the last id"]
    rows = [
        old_dates | {"case_enquiry_id": case_id, "request_id": len(case_id)}
        for case_id in case_ids
    ]
    rows[5]["close_date"] = datetime(2021, 1, 1)
    live_table = Table(spark, str(tmp_path / "facts"), FACT, layout)
    live_table.append(make_facts(spark, *rows, {"case_enquiry_id": "half open"}))

    def run_archive(cutoff_date):
        versions_df = make_silver(spark, {"case_enquiry_id": "in silver"})
        return archive_cases(
            live_table, versions_df, str(tmp_path / "archive"), cutoff_date
        ).read()

    with stopping_before(lambda path: stop_at in path):
        run_archive(date(2021, 1, 1))
    assert values(run_archive(date(2021, 1, 1)), "case_enquiry_id") == ["old", "old"]
    assert values(run_archive(date(2021, 1, 2)), "case_enquiry_id") == [
        "late",
        "old",
        "old",
    ]
    retained_ids = ["", "half open", "half open", "has the last id", "in silver"]
    assert values(live_table.read(), "case_enquiry_id") == retained_ids


def test_drift_detects_renamed_labels_and_has_null_proportions_for_empty_input(spark):
    def compute_drift(baseline, incoming):
        dfs = (
            make_df(spark, "source STRING", zip(labels))
            for labels in (baseline, incoming)
        )
        return compute_value_drift(*dfs, ["source"]).first()[1:]

    assert compute_drift(["APP", "WEB", None, None], ["MOBILE", None]) == (
        1,
        1,
        2,
        0.5,
        "MOBILE",
        0,
        0.5,
    )
    assert compute_drift([], ["APP", "APP"]) == (1, 2, 0, None, None, None, None)
    assert compute_drift([], []) == (0, 0, 0, None, None, None, None)


@pytest.fixture
def tied_versions(spark):
    """Return synthetic versions where closure_reason, not queue, breaks case 1's tie at time 5."""
    columns = ("case_enquiry_id", "db_created_datetime", "closure_reason", "queue")
    versions = [
        *[
            ("1", 0, "untied", "C"),
            ("1", 5, None, "C"),
            ("1", 5, "a", "B"),
            ("1", 5, "b", "A"),
        ],
        *[("2", 5, "twice", None)] * 2,
        *[(case_id, 5, "untied", "D") for case_id in ("3", "", None)],
    ]
    return make_silver(spark, *(dict(zip(columns, version)) for version in versions))


def test_drift_shuffles_closure_reason_only_for_tie_breaking(spark, tied_versions):
    bronze_df = make_df(spark, BRONZE, [{"queue": queue} for queue in ("A", None, "D")])
    with patch(
        "starload.audits.drift.last_versions", wraps=last_versions
    ) as last_versions_spy:
        drift_df = extract_drift(bronze_df, tied_versions, ["queue"])
    assert values(drift_df, "new_values", "absent_values", "distance") == [(0, 0, 0)]
    assert extract_drift(bronze_df, make_silver(spark), ["queue"]).first()[1:5] == (
        3,
        3,
        0,
        None,
    )
    assert "untied" not in values(last_versions_spy.call_args.args[0], "closure_reason")


def test_history_shuffles_closure_reason_only_for_tie_breaking(spark, tied_versions):
    with patch.object(
        silver, "state_changes", wraps=state_changes
    ) as state_changes_spy:
        periods_df = silver.history(tied_versions)
    assert values(
        periods_df, "case_enquiry_id", "period_no", "queue", "is_current"
    ) == [
        ("1", 1, "C", False),
        ("1", 2, "B", False),
        ("1", 3, "A", True),
        ("2", 1, None, True),
        ("3", 1, "D", True),
    ]
    assert silver.history(make_silver(spark)).collect() == []
    assert "untied" not in values(state_changes_spy.call_args.args[0], "closure_reason")


def test_count_by_district_returns_total_row_for_empty_facts(spark):
    assert count_by_district(make_star(spark)).collect() == [
        (0, None, None, None, 0, 0, 0, None)
    ]
