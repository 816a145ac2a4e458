"""Test query plan properties that results on small datasets would not reveal."""

import re

import pytest

from starload.catalog import snapshot_queries
from starload.plans import cleaning
from starload.plans.calendar import load_calendar
from starload.plans.facts import resolve_facts
from starload.session import temporary_settings
from starload.sources.snapshot import Snapshot

QUERIES = snapshot_queries()
HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def explained(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("parquet_scan_projected", {"source"}),
        ("star_report", {"source_key", "location_key", "status", "on_time"}),
        ("daily_load_audit", {"case_enquiry_id", "open_date", "db_created_datetime"}),
        ("approx_frequent_problems", {"type", "location_street_name"}),
    ],
)
def test_large_table_scan_prunes_unused_columns(
    spark, sample, explained, name, columns
):
    read_schema = re.search(
        r"ReadSchema: (.*)", explained(QUERIES[name](spark, sample))
    )[1]
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("closure_outcomes", "EqualTo(status,CLOSED)"),
        ("backlog_aging", "LessThan(open_date,2024-01-01)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, sample, explained, name, pushed):
    assert pushed in explained(QUERIES[name](spark, sample))


@pytest.mark.parametrize(
    "name", ["star_report", "lookup_narrow_keys", "top_addresses_by_neighborhood"]
)
def test_no_broadcast_above_threshold(spark, sample, explained, as_if_large, name):
    assert "Broadcast" not in explained(QUERIES[name](spark, sample))


def test_staging_parses_each_line_once_in_jvm_without_shuffle(spark, sample, explained):
    plan = explained(
        cleaning.build_silver_rows(
            cleaning.validate_lines(Snapshot(spark, sample).lines())
        )
    )
    assert plan.count("from_csv(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_codegen_for_widest_projections_stays_below_huge_method_limit(
    spark, sample, explained
):
    snapshot = Snapshot(spark, sample)
    warehouse = snapshot.working_copy()
    load_calendar(warehouse)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        staged_df = cleaning.build_silver_rows(
            cleaning.validate_lines(snapshot.lines())
        )
        for df in (staged_df, resolve_facts(snapshot.silver(), warehouse)):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explained(df, "codegen")
            )
            assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
