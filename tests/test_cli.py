"""End-to-end CLI tests, from raw extracts to reports, using the typed silver staging output."""

import shutil

import pytest

from starload.cli import build_parser, main
from starload.cli.analyses import ANALYSES
from starload.schemas import BRONZE
from tests.building import csv_line, make_df, values, write_extract

CITY_ARGS = ["--city", "Testville", "--state", "TS"]
REQUEST = {
    "open_dt": "2024-03-01 09:00:00",
    "sla_target_dt": "2024-03-02 09:00:00",
    "case_status": "Open",
    "type": "Pothole",
    "location_street_name": "1 Elm St",
    "latitude": "44.25",
    "longitude": "-52.2",
    "source": "App",
}

# Both requests are valid, opened in the same second, and still open on the report date.
EXPECTED_EMPTY_REPORTS = {
    "offending_rows",
    "dangling_facts",
    "queue_transfers",
    "type_cooccurrence",
    "volume_spikes",
    "closure_survival_curve",
    "duplicate_chain_roots",
    "nearby_duplicate_reports",
    "predict_overdue",
    "predict_resolution_hours",
    "predict_request_type",
}


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a directory containing raw extracts and the warehouse built from them."""
    base_dir = tmp_path_factory.mktemp("home")
    closed_request = REQUEST | {
        "case_status": "Closed",
        "closed_dt": "2024-03-03 09:00:00",
    }
    lines = (
        csv_line("1", **REQUEST),
        csv_line("2", **closed_request, closure_reason="Done"),
        "made up, cut off",
    )
    write_extract(base_dir / "in/a.csv", *lines)
    make_df(spark, BRONZE, [closed_request | {"case_enquiry_id": "1"}]).write.parquet(
        str(base_dir / "bronze")
    )
    run("build", base_dir / "in", base_dir / "gold", *CITY_ARGS)
    return base_dir


def test_individual_load_and_maintenance_commands(spark, home, tmp_path, capsys):
    silver = tmp_path / "silver"
    gold = tmp_path / "gold"
    updates = tmp_path / "newer"
    run(
        "stage",
        home / "in",
        silver,
        "--quarantine",
        tmp_path / "bad",
        "--load-time",
        "2024-03-04",
    )
    assert "staged 2 rows and quarantined 1" in capsys.readouterr().out
    run("load-calendar", gold, "--first", "2024-01-01", "--last", "2024-12-31")
    for name in ("dim_source", "dim_request_dtl", "dim_location", "dim_location_dtl"):
        run("load-dimension", name, silver, gold / name, *CITY_ARGS)
    run("load-facts", silver, gold)
    run("cluster-facts", gold, "--by", "location_key")
    run("load-facts", silver, gold, "--all-rows")
    run("backfill", silver, gold, "2024-03")
    run(
        "stage",
        home / "bronze",
        updates,
        "--parquet",
        "--strict",
        "--quarantine",
        tmp_path / "bad",
    )
    run("upsert-facts", updates, gold)

    query = (
        "SELECT status, source, open_date_key FROM fact_request NATURAL JOIN dim_source"
    )
    run("sql", gold, query, "--output", tmp_path / "answer")
    assert (
        spark.read.parquet(str(tmp_path / "answer")).collect()
        == [("CLOSED", "APP", 20240301)] * 2
    )


@pytest.mark.parametrize(
    "command", ["convert-silver", "partition-silver", "deduplicate", "refresh-summary"]
)
def test_command_derives_table_from_silver(spark, home, tmp_path, command):
    run(command, home / "gold/silver_requests", tmp_path / "out")
    assert "2024-03-01" in str(
        spark.read.parquet(str(tmp_path / "out")).first().open_date
    )


def test_backlog_stream_reads_staging_stream_output(spark, home, tmp_path):
    run(
        "stream",
        "stage",
        home / "in",
        tmp_path / "silver",
        "--progress",
        tmp_path / "first",
    )
    run(
        "stream",
        "backlog",
        tmp_path / "silver",
        tmp_path / "live",
        "--progress",
        tmp_path / "second",
    )
    run("view", "backlog", tmp_path / "live", "--output", tmp_path / "now")
    assert values(spark.read.parquet(str(tmp_path / "now")), "open_cases") == [1]


@pytest.fixture(scope="module")
def reported(run_ahead, home):
    def run_report(spark, name):
        layer_args = [
            "--warehouse",
            home / "gold",
            "--silver",
            home / "gold/silver_requests",
        ]
        extra_args = ["--bronze", home / "bronze", "--model", home / name / "model"]
        run(
            "report",
            name,
            *layer_args,
            *extra_args,
            "--day",
            "2024-03-02",
            "--output",
            home / name / "out"
        )
        return spark.read.parquet(str(home / name / "out")).count()

    return run_ahead(test_every_report_runs_on_a_warehouse_of_two_requests, run_report)


@pytest.mark.parametrize("name", ANALYSES)
def test_every_report_runs_on_a_warehouse_of_two_requests(reported, name):
    assert (reported[(name,)].result() == 0) == (name in EXPECTED_EMPTY_REPORTS)


def test_repair_commands_are_noops_on_fresh_warehouse(spark, home, tmp_path):
    silver = home / "gold/silver_requests"
    gold = shutil.copytree(home / "gold", tmp_path / "gold")
    run("export-mart", gold, tmp_path / "before")
    run("repair-keys", silver, gold)
    run("repair-ids", gold)
    run("compact-locations", gold)
    run("export-mart", gold, tmp_path / "after")
    before_df, after_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("before", "after")
    )
    assert values(after_df, *after_df.columns) == values(before_df, *before_df.columns)


def test_raw_extract_commands(spark, home, tmp_path, capsys):
    run("list-rejects", home / "in")
    assert "4|made up, cut off|field_count" in capsys.readouterr().out
    run(
        "stage-sound-files",
        home / "in",
        tmp_path / "silver",
        "--verdicts",
        tmp_path / "verdicts",
    )
    assert "false" in capsys.readouterr().out

    options = [
        "--quarantine",
        tmp_path / "bad",
        "--start-from",
        home / "gold/silver_requests",
    ]
    run("upsert-states", home / "bronze", tmp_path / "states", *options)
    assert (
        values(spark.read.parquet(str(tmp_path / "states")), "case_status")
        == ["CLOSED"] * 2
    )


def test_error_message_names_missing_arguments(spark, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["build", "in", "gold"])
    assert "--city" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="--warehouse"):
        run("report", "star_report")
