"""Test streaming jobs across restarts. Each run processes files added since the previous run."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest

from starload.expected_sql import expected_sql
from starload.schemas import EPOCH_SILVER, STAGED_AT
from starload.sources.warehouse import Warehouse
from starload.streaming import loads, monitors
from starload.streaming.changelog import ChangeLog
from starload.streaming.distinct import deduplicate_stream
from starload.streaming.feed import Batch, Feed
from starload.streaming.queries import stage_stream
from tests.building import (
    TEST_CITY,
    csv_line,
    make_df,
    make_silver,
    stopping_before,
    values,
    write_extract,
)
from tests.comparing import assert_same_rows, run_sql

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
REPORT_SCHEMA = "location_street_name string, type string, second long"


@pytest.fixture
def feed(spark, tmp_path):
    paths = str(tmp_path / "landing"), str(tmp_path / "progress")
    return Feed(
        spark, *paths, files_per_batch=1, state_partitions=2, schema=EPOCH_SILVER
    )


@pytest.fixture
def land(spark, feed):
    return (
        lambda *rows: make_silver(spark, *rows)
        .coalesce(1)
        .write.parquet(feed.folder, "append")
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_streaming_staging_matches_batch_staging(spark, sample):
    staged_df = stage_stream(spark, sample)
    batch_times = values(staged_df.select(STAGED_AT).distinct(), STAGED_AT)
    assert len(batch_times) > 1 and None not in batch_times
    expected = run_sql(sample, expected_sql("stage_requests"))
    assert_same_rows(staged_df.drop(STAGED_AT), expected.drop_columns(STAGED_AT))


def test_staging_resumes_between_sink_writes_and_reads_only_new_files(
    spark, feed, out, tmp_path
):
    quarantine = str(tmp_path / "quarantine")
    write_extract(tmp_path / "landing/a.csv", csv_line("1"), "a made-up line, cut off")
    with stopping_before(lambda path: "_quarantine.changes" in path):
        loads.stage(feed, out, quarantine)
    write_extract(tmp_path / "landing/b.csv", csv_line("2"), csv_line("2"))

    assert values(loads.stage(feed, out, quarantine).read(), "case_enquiry_id") == [
        "1",
        "2",
        "2",
    ]
    assert values(spark.read.parquet(quarantine), "reason") == ["field_count"]


def test_polling_job_processes_files_added_while_running(spark, feed, out, tmp_path):
    write_extract(tmp_path / "landing/a.csv", csv_line("1"))
    write_extract(tmp_path / "b.csv", csv_line("2"))
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            loads.stage, replace(feed, poll_seconds=1), out, f"{out}_quarantine"
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "landing/b.csv").hardlink_to(tmp_path / "b.csv")
            time.sleep(2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(job.result().read(), "case_enquiry_id") == ["1", "2"]


def test_deduplication_state_survives_restart(feed, land, out):
    zero = {"case_enquiry_id": "", "latitude": 0.0}
    empty = {"case_enquiry_id": "", "type": ""}
    land(zero, zero, empty)
    with stopping_before(lambda path: "/done/" in path):
        loads.deduplicate(feed, out)
    land(zero | {"latitude": -0.0, STAGED_AT: 5}, empty | {"type": None, "queue": ""})

    distinct_rows = values(
        loads.deduplicate(feed, out).read(), "latitude", "type", "queue"
    )
    assert distinct_rows == [(None, None, ""), (None, "", None), (0.0, None, None)]


def test_second_stream_to_same_table_is_not_treated_as_replay(spark, feed, land, out):
    land({})
    loads.deduplicate(feed, out)
    second_feed = Feed(
        spark,
        feed.folder,
        f"{feed.progress}-2",
        state_partitions=1,
        schema=EPOCH_SILVER,
    )
    assert loads.deduplicate(second_feed, out).read().count() == 2


def test_replayed_batch_does_not_duplicate_dimension_or_fact_rows(
    spark, feed, land, out
):
    warehouse = Warehouse(spark, out)
    land({"source": "WEB"}, {"source": "WEB"})
    with stopping_before(lambda path: "_fact_request.changes/done" in path):
        loads.load_warehouse(feed, warehouse, TEST_CITY)
    land({"source": "WEB"}, {"source": "APP"})
    loads.load_warehouse(feed, warehouse, TEST_CITY)

    facts_df = warehouse.star().facts_with("source")
    assert values(facts_df, "request_id") == [1, 2, 3, 4]
    assert values(facts_df, "source_key", "source") == [(1, "WEB")] * 3 + [(2, "APP")]
    assert warehouse.table("dim_source").read().count() == 3


def test_backlog_applies_closures_and_transfers_but_ignores_stale_versions(
    spark, feed, land, out
):
    monitor = monitors.BacklogMonitor(spark, out)
    open_case = {"case_status": "OPEN", "queue": "A", "open_date": 1, STAGED_AT: 5}
    land(open_case, open_case, open_case)
    monitor.follow(feed)
    assert monitor.current().collect() == [
        ("Not Available", "A", 3, 0, date(1970, 1, 2))
    ]

    closed = {"case_status": "CLOSED"}
    land(
        closed | {STAGED_AT: 6},
        open_case | {"queue": "B", STAGED_AT: 6},
        closed | {STAGED_AT: 4},
    )
    with stopping_before(lambda path: "_counts.changes" in path):
        monitor.follow(feed)
    monitor.follow(feed)
    assert values(monitor.current(), "queue", "open_cases") == [("A", 1), ("B", 1)]


def test_closing_case_decrements_counts_once_and_updates_oldest_open_date(
    spark, feed, land, out
):
    monitor = monitors.BacklogMonitor(spark, out)
    overdue = {"case_status": "OPEN", "queue": "A", "on_time": "OVERDUE"}
    land(*(overdue | {"open_date": day} for day in (1, 4, None)))
    monitor.follow(feed)

    land({"case_status": "CLOSED", STAGED_AT: 1})
    with stopping_before(lambda path: "_open_cases.changes" in path):
        monitor.follow(feed)
    monitor.follow(feed)
    assert monitor.current().collect() == [
        ("Not Available", "A", 2, 2, date(1970, 1, 5))
    ]


def test_pending_cases_are_scanned_only_when_clock_advances(spark, feed, land, out):
    monitor = monitors.BreachMonitor(spark, out)
    with patch.object(
        monitor, "_waiting_before", wraps=monitor._waiting_before
    ) as scan_spy:
        for staged_at, expected_calls in ((HOUR_MS, 1), (2 * HOUR_MS, 1), (DAY_MS, 2)):
            land({"sla_target_date": 9, STAGED_AT: staged_at})
            monitor.follow(feed)
            assert scan_spy.call_count == expected_calls


def test_intake_counts_late_cases_by_event_hour_and_deduplicates_versions(
    spark, feed, land, out
):
    monitor = monitors.IntakeMonitor(spark, out)
    land({"open_date": 0}, {"open_date": 9_000})
    monitor.follow(feed)
    land(
        {"open_date": 0, "open_time": 1_000},
        {"open_date": 0, "open_time": HOUR_MS - 1_000},
    )
    monitor.follow(feed)
    assert values(monitor.current(), "hour_start", "cases") == [
        (datetime(1970, 1, 1), 2),
        (datetime(1994, 8, 23), 1),
    ]


def test_breach_alerts_fire_as_clock_advances_and_are_retracted_by_updates(
    spark, feed, land, out
):
    monitor = monitors.BreachMonitor(spark, out)

    def refresh_alerts():
        monitor.follow(feed)
        return values(monitor.current(), "case_enquiry_id", "state", "seconds_late")

    due = {"sla_target_date": 2}
    land(due, due, {"case_enquiry_id": "", STAGED_AT: 3 * DAY_MS - 1})
    assert refresh_alerts() == []

    land({"case_enquiry_id": "", STAGED_AT: 3 * DAY_MS})
    with stopping_before(lambda path: "_waiting.changes" in path):
        monitor.follow(feed)
    assert refresh_alerts() == [
        ("1", "still_open", 86_400),
        ("2", "still_open", 86_400),
    ]

    closed = due | {"closed_date": 2, STAGED_AT: 1}
    land(closed, closed | {"closed_time": 1_000})
    assert refresh_alerts() == [("2", "closed_late", 1)]


def test_late_report_merges_two_bursts(spark, feed, land, out):
    monitor = monitors.BurstMonitor(spark, out)

    def ingest_and_get_bursts(*hours):
        problem = {"location_street_name": "1 ELM ST", "type": "RAT", "open_date": 0}
        land(
            *(
                problem | {"case_enquiry_id": str(hour), "open_time": hour * HOUR_MS}
                for hour in hours
            )
        )
        monitor.follow(feed)
        bursts = values(monitor.current(), "first_opened", "last_opened", "reports")
        return [
            (first.hour, last.hour, report_count)
            for first, last, report_count in bursts
        ]

    assert ingest_and_get_bursts(0, 1, 13, 14, 23) == [(0, 1, 2), (13, 14, 2)]
    assert ingest_and_get_bursts(7, 13) == [(0, 14, 5)]
    assert ingest_and_get_bursts(7) == [(0, 14, 5)]
    assert ingest_and_get_bursts(3) == [(0, 14, 6)]


def report(case_id, hour, **columns):
    problem = {"location_street_name": "1 ELM ST", "type": "RAT", "open_date": 0}
    return problem | {"case_enquiry_id": case_id, "open_time": hour * HOUR_MS} | columns


def test_reports_are_shuffled_once_without_digest_column(
    spark, feed, land, out, capsys
):
    monitor = monitors.BurstMonitor(spark, out)
    land(report("1", 0))
    with patch.object(
        monitor, "_update", lambda batch: spark.streams.active[0].explain()
    ):
        monitor.follow(feed)
    (shuffle,) = re.findall(r"Exchange .*\n.*", capsys.readouterr().out)
    assert "_digest" not in shuffle


def test_narrow_deduplication_reuses_state_from_non_narrow_run(feed, land):
    def collect_deduplicated(feed, narrow):
        rows = []
        deduped_df = deduplicate_stream(
            feed.silver().select("case_enquiry_id", "type"), narrow=narrow
        )
        feed.for_each_batch(deduped_df, lambda batch: rows.extend(batch.rows.collect()))
        return rows

    land(*[{}] * 20)
    assert len(collect_deduplicated(feed, narrow=False)) == 20
    land(*[{}] * 21)
    assert collect_deduplicated(replace(feed, state_partitions=5), narrow=True) == [
        ("21", None)
    ]


def test_bursts_exclude_duplicate_and_incomplete_reports(spark, feed, land, out):
    monitor = monitors.BurstMonitor(spark, out)
    null_fields = [
        {name: None} for name in ("location_street_name", "type", "open_date")
    ]
    land(
        report("", 1),
        *(report(case_id, 1, **field) for case_id in "12" for field in null_fields),
    )
    monitor.follow(feed)
    assert monitor.current().collect() == []

    empty_type = report("4", 1, type=""), report("5", 1, type="")
    land(
        report("1", 2),
        report("1", 2),
        report("1", 3),
        report("3", 0, open_time=None),
        *empty_type,
    )
    monitor.follow(feed)
    assert values(
        monitor.current(), "type", "first_opened", "last_opened", "reports"
    ) == [
        ("", datetime(1970, 1, 1, 1), datetime(1970, 1, 1, 1), 2),
        ("RAT", datetime(1970, 1, 1, 0), datetime(1970, 1, 1, 3), 3),
    ]


def test_burst_reads_exclude_single_reports_with_filter_pushdown(
    spark, feed, land, out, capsys
):
    monitor = monitors.BurstMonitor(spark, out)
    for case_id, hour, expected_counts in (("1", 0, []), ("2", 0, [2]), ("3", 1, [3])):
        land(report(case_id, hour))
        monitor.follow(feed)
        assert values(monitor.current(), "reports") == expected_counts
    monitor.current().explain("formatted")
    assert "GreaterThan(reports,1)" in capsys.readouterr().out


def test_new_reports_without_hot_keys_are_merged_in_one_shuffle(spark, out, capsys):
    monitor = monitors.BurstMonitor(spark, out)
    reports_df = make_df(
        spark, REPORT_SCHEMA, [("1 ELM ST", "RAT", 0), ("1 ELM ST", "RAT", 60)]
    )
    with patch.object(
        ChangeLog, "record", lambda log, changes, batch: changes.explain()
    ):
        monitor._update(Batch(reports_df, 0, "batch-0"))
    assert capsys.readouterr().out.count("Exchange") == 1


def test_hot_key_reports_are_preaggregated_before_merge(spark, out, as_if_large):
    monitor = monitors.BurstMonitor(spark, out)
    hot_key_rows = [
        ("1 ELM ST", "RAT", hour * 3_600 + n) for hour in (0, 6, 13) for n in range(50)
    ]
    reports_df = make_df(
        spark, REPORT_SCHEMA, hot_key_rows + [("2 ELM ST", "RAT", 0)] * 2
    )
    assert values(monitor._intervals(reports_df), "reports") == [1, 1, 50, 50, 50]
    for batch_id, expected_counts in enumerate(([2, 50, 100], [4, 100, 200])):
        monitor._update(Batch(reports_df, batch_id, f"batch-{batch_id}"))
        assert values(monitor.current(), "reports") == expected_counts


def test_changelog_compaction_preserves_current_state(spark, out):
    def make_changes(*rows):
        return make_df(spark, "key long, value string, is_live boolean", rows)

    log = ChangeLog(
        spark, out, make_changes().drop("is_live").schema, ["key"], compact_every=2
    )
    batches = [
        make_changes((1, "z", True), (2, "z", True)),
        make_changes((1, "a", True), (2, None, False)),
    ]
    for batch_id in (0, 1, 1):
        log.record(
            batches[batch_id], Batch(batches[batch_id], batch_id, f"batch-{batch_id}")
        )
    assert log.current().collect() == [(1, "a")]
    assert spark.read.parquet(out).count() == 1


def test_late_arriving_day_does_not_widen_batch_scan_range():
    days = [9_001, 3, 9_000, 500, 9_004]
    assert monitors.compute_covering_ranges(days, most=3) == [
        (3, 3),
        (500, 500),
        (9_000, 9_004),
    ]
    assert monitors.compute_covering_ranges(days, most=2) == [(3, 500), (9_000, 9_004)]
