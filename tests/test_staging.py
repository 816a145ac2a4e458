"""Test staging from files on disk. The malformed lines are synthetic."""

import gzip
from datetime import date, datetime

import pytest

from starload.plans import staging
from starload.plans.staging import MalformedExtractError, StagingCounts
from starload.schemas import BRONZE, SILVER
from starload.session import temporary_settings
from starload.sources import extracts
from starload.streaming import loads
from starload.streaming.feed import Feed
from tests.building import (
    HEADER,
    csv_line,
    make_df,
    stopping_before,
    values,
    write_extract,
)

INVALID_DATE_LINE = csv_line("9", open_dt="2024-02-30 01:00:00", latitude="44,25")


@pytest.fixture
def stage(spark, tmp_path):
    def run_staging(**options):
        paths = (str(tmp_path / name) for name in ("in", "silver", "quarantine"))
        return staging.stage_extracts(spark, *paths, **options)

    return run_staging


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_parses_line_into_typed_silver_row(stage, written, tmp_path):
    note = 'Fixed, "for now" \\ ' + "x" * 100_000
    fields = {
        "open_dt": " 2024-03-10 02:30:00",
        "location_zipcode": "2134",
        "latitude": "4.2e1",
    }
    write_extract(
        tmp_path / "in/a.csv",
        csv_line(" 1", closure_reason=note, type="\tpit ", **fields),
    )

    assert stage(load_time=datetime(1970, 1, 2)) == StagingCounts(
        accepted=1, rejected=0
    )
    assert written("silver").schema == SILVER
    row = (
        written("silver")
        .selectExpr("*", "unix_seconds(db_created_datetime) AS staged")
        .first()
    )
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "case_enquiry_id": " 1",
        "open_date": date(2024, 3, 10),
        "open_time": 9_000_000,
        "closure_reason": note[:255],
        "type": "PIT",
        "location_zipcode": "02134",
        "latitude": 42.0,
        "db_created_datetime": row.db_created_datetime,
        "staged": 86_400,
        "created_by": "system",
        "modified_by": "",
        "process_id": 1,
    }


def test_rejects_are_quarantined_unaltered_with_file_name_and_first_error(
    stage, written, tmp_path
):
    short, long, unclosed = "#" + "," * 28, "\x00" + "," * 30, csv_line("3") + '"APP'
    write_extract(
        tmp_path / "in/a.csv",
        csv_line(""),
        INVALID_DATE_LINE,
        short,
        "",
        long,
        HEADER.upper(),
        unclosed,
    )

    assert stage() == StagingCounts(accepted=1, rejected=4)
    assert dict(values(written("quarantine"), "line", "reason")) == {
        INVALID_DATE_LINE: "open_dt",
        **dict.fromkeys([short, long, unclosed], "field_count"),
    }
    assert all(
        name.endswith("/in/a.csv")
        for name in values(written("quarantine"), "file_name")
    )


def test_skips_one_header_per_file_regardless_of_splits(
    spark, stage, written, tmp_path
):
    write_extract(tmp_path / "in/large.csv", *(csv_line(str(n)) for n in range(200)))
    renamed_header = "﻿Case,Opened" + "," * 28
    with gzip.open(
        tmp_path / "in/small.csv.gz", "wt", encoding="utf-8", newline="\r\n"
    ) as file:
        file.write(f"{renamed_header}\n{csv_line('200', source='app')}\n")

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert stage() == StagingCounts(accepted=201, rejected=0)
    assert written("silver").where("case_enquiry_id = '200'").first().source == "APP"


def test_strict_staging_fails_without_output_on_malformed_line(stage, tmp_path):
    write_extract(tmp_path / "in/a.csv", csv_line("1"), INVALID_DATE_LINE)
    with pytest.raises(MalformedExtractError, match="open_dt"):
        stage(strict=True)
    assert not (tmp_path / "silver").exists() and not (tmp_path / "quarantine").exists()


def test_staging_is_idempotent_across_reruns_and_interruptions(
    stage, written, tmp_path
):
    write_extract(
        tmp_path / "in/a.csv", csv_line("1"), csv_line("1"), INVALID_DATE_LINE
    )
    stage()
    with stopping_before(lambda path: path.endswith("/silver")):
        stage()
    stage()
    assert (written("silver").count(), written("quarantine").count()) == (2, 1)


def test_parquet_extract_is_validated_and_rejects_keep_all_fields(
    spark, written, tmp_path
):
    records = [
        {"type": "a\nb"},
        {"case_enquiry_id": "Case_Enquiry_ID"},
        {"longitude": " n/a"},
    ]
    bronze_df = make_df(spark, BRONZE, records)
    bronze_df.write.parquet(str(tmp_path / "sound"))
    bronze_df.drop("ward").write.parquet(str(tmp_path / "narrow"))
    output_paths = str(tmp_path / "silver"), str(tmp_path / "quarantine")

    with pytest.raises(ValueError, match="lacks.*ward"):
        staging.stage_bronze(spark, str(tmp_path / "narrow"), *output_paths)
    staging.stage_bronze(spark, str(tmp_path / "sound"), *output_paths)
    assert values(written("silver"), "case_enquiry_id", "type") == [("", "A\nB")]
    assert values(written("quarantine"), "longitude", "reject_reason") == [
        (" n/a", "longitude")
    ]


def test_archived_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [csv_line(str(n)) if n % 9 else "" for n in range(120)]
    for name in ("a", "b"):
        write_extract(tmp_path / f"{name}.csv", *lines)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        archive_df = extracts.archive_extracts(spark, str(tmp_path))
    assert values(archive_df, "line_no", "line") == sorted(
        [*enumerate([HEADER, *lines], start=1)] * 2
    )


@pytest.mark.parametrize("stop_at", ["_silver.changes/pending", "_silver.changes/done"])
def test_stages_valid_files_once_and_rejected_files_after_correction(
    spark, written, tmp_path, stop_at
):
    def run_staging():
        archive_df = extracts.archive_extracts(spark, str(tmp_path / "in"))
        file_results_df = staging.stage_sound_files(
            archive_df, str(tmp_path / "silver"), str(tmp_path / "log")
        )
        return [row[1:] for row in values(file_results_df, *file_results_df.columns)]

    write_extract(tmp_path / "in/a.csv", csv_line("1"), csv_line("1"))
    write_extract(tmp_path / "in/b.csv", csv_line("2"), "", INVALID_DATE_LINE)
    with stopping_before(lambda path: stop_at in path):
        run_staging()
    assert run_staging() == [(2, 0, None, True, 2), (2, 1, 4, False, 0)]

    write_extract(tmp_path / "in/b.csv", csv_line("2"))
    assert run_staging() == [(2, 0, None, True, 2), (1, 0, None, True, 1)]
    assert values(written("silver"), "case_enquiry_id") == ["1", "1", "2"]


def test_blank_first_line_drops_no_records_in_batch_or_streaming(
    spark, stage, written, tmp_path
):
    (tmp_path / "in").mkdir()
    for name, first_line in (("a", ""), ("b", " \t"), ("c", csv_line("skipped"))):
        lines = (first_line, csv_line(f"{name}1"), "", csv_line(f"{name}2"))
        (tmp_path / f"in/{name}.csv").write_text("\n".join(lines))
    assert stage() == StagingCounts(accepted=6, rejected=0)

    feed = Feed(spark, str(tmp_path / "in"), str(tmp_path / "progress"))
    loads.stage(feed, str(tmp_path / "streamed"), str(tmp_path / "bad"))
    for name in ("silver", "streamed"):
        assert values(written(name), "case_enquiry_id") == [
            "a1",
            "a2",
            "b1",
            "b2",
            "c1",
            "c2",
        ]


def test_extract_with_rejects_is_read_once(
    spark, stage, written, tmp_path, monkeypatch
):
    lines_read = spark.sparkContext.accumulator(0)
    mark_first_lines = extracts._mark_first_lines

    def mark_and_count_lines(batches):
        for batch in mark_first_lines(batches):
            lines_read.add(len(batch))
            yield batch

    monkeypatch.setattr(extracts, "_mark_first_lines", mark_and_count_lines)
    write_extract(tmp_path / "in/a.csv", csv_line("1"), INVALID_DATE_LINE)
    assert stage() == StagingCounts(accepted=1, rejected=1)
    assert lines_read.value == 3 and written("silver").schema == SILVER

    feed = Feed(spark, str(tmp_path / "in"), str(tmp_path / "progress"))
    loads.stage(feed, str(tmp_path / "streamed"), str(tmp_path / "bad"))
    assert lines_read.value == 6 and values(written("bad"), "line") == [
        INVALID_DATE_LINE
    ]
