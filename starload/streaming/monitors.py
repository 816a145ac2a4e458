"""Incrementally maintained views of silver: backlog, hourly intake, SLA breaches and report bursts.

Each monitor stores its tables in its own folder. ``follow`` updates them after every micro-batch of
a feed, and ``current`` reads the view as of the latest batch.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from starload.cases import has_case_id, last_versions, event_timestamp, version_order
from starload.functions import temporal
from starload.functions.temporal import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
)
from starload.functions.text import or_default
from starload.operators.extremes import greatest_rows
from starload.operators.skew import HotKeys
from starload.schemas import CASE_ID, NOT_AVAILABLE, STAGED_AT, fields
from starload.sources.silver import as_typed
from starload.sources.tables import Table
from starload.streaming.changelog import ChangeLog
from starload.streaming.distinct import deduplicate_stream
from starload.streaming.feed import Batch, Feed

# Compaction interval, in batches, for change logs whose rows are mostly short-lived.
_SHORT_LIVED_COMPACTION = 10
# Maximum number of time ranges in the predicate that a batch pushes down to a change log scan.
_MAX_TIME_RANGES = 32


class BacklogMonitor:
    """Track open cases per work queue.

    Stream state holds the latest version of each case, so a late-arriving older version has no
    effect. Open cases are counted by queue and open date. Each batch retracts the previous counts
    for its own cases and adds the new ones, which avoids shuffling the other open cases.
    """

    _OPEN_CASES = StructType(
        fields(StringType(), f"{CASE_ID} department queue on_time")
        + fields(DateType(), "open_date")
    )
    _QUEUE, _MEASURES = ["department", "queue"], ["open_cases", "overdue_cases"]
    _COUNTS = StructType(
        fields(StringType(), " ".join(_QUEUE))
        + fields(DateType(), "open_date")
        + fields(LongType(), " ".join(_MEASURES))
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._open_cases = ChangeLog(
            spark,
            f"{folder}/open_cases",
            self._OPEN_CASES,
            [CASE_ID],
            _SHORT_LIVED_COMPACTION,
        )
        self._counts = Table(spark, f"{folder}/daily_counts", self._COUNTS)

    def follow(self, feed: Feed) -> None:
        columns = [*self._OPEN_CASES.names[1:], "case_status"]
        feed.for_each_batch(
            last_versions(as_typed(feed.silver()), columns), self._update
        )

    def current(self) -> DataFrame:
        oldest_open_date = F.min("open_date").alias("oldest_open_date")
        return (
            self._daily_counts()
            .groupBy(*self._QUEUE)
            .agg(*self._sums(), oldest_open_date)
        )

    def _update(self, batch: Batch) -> None:
        cases_df = batch.rows.withColumn(
            "is_live", F.col("case_status").eqNullSafe("OPEN")
        )
        # Update the counts first: they depend on the open cases as they were before this batch.
        if not self._counts.has_applied(batch.change_id):
            changed_df = cases_df.select(CASE_ID)
            previous_df = self._open_cases.current(
                lambda df: df.join(changed_df, CASE_ID, "left_semi")
            )
            counts_df = (
                self._daily_counts()
                .unionByName(self._counted(previous_df, -1))
                .unionByName(self._counted(cases_df.where("is_live"), 1))
                .groupBy(*self._QUEUE, "open_date")
                .agg(*self._sums())
            )
            self._counts.replace(counts_df.where("open_cases > 0"), batch.change_id)
        self._open_cases.record(cases_df, batch)

    def _daily_counts(self) -> DataFrame:
        if self._counts.exists():
            return self._counts.read()
        return self._counted(self._open_cases.current(), 1)

    def _counted(self, cases_df: DataFrame, weight: int) -> DataFrame:
        overdue_weight = F.when(F.col("on_time") == "OVERDUE", weight).otherwise(0)
        weighted_df = cases_df.fillna(NOT_AVAILABLE, self._QUEUE).withColumns(
            {"open_cases": F.lit(weight), "overdue_cases": overdue_weight}
        )
        return weighted_df.select(*self._COUNTS.names)

    def _sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self._MEASURES]


class IntakeMonitor:
    """Count distinct cases by source channel and hour opened."""

    _COUNTS = StructType(
        fields(TimestampNTZType(), "hour_start")
        + fields(StringType(), "source")
        + fields(LongType(), "cases")
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._counts = ChangeLog(
            spark, f"{folder}/counts", self._COUNTS, ["hour_start", "source"]
        )

    def follow(self, feed: Feed) -> None:
        epoch_hour = F.floor(epoch_seconds(event_timestamp("open")) / SECONDS_PER_HOUR)
        intake_df = _stream_dated_cases(feed).select(
            CASE_ID,
            from_epoch_seconds(epoch_hour * SECONDS_PER_HOUR).alias("hour_start"),
            or_default(F.col("source"), NOT_AVAILABLE).alias("source"),
        )
        counts_df = (
            deduplicate_stream(intake_df)
            .groupBy("hour_start", "source")
            .agg(F.count("*").alias("cases"), F.lit(True).alias("is_live"))
        )
        feed.for_each_batch(
            counts_df, lambda batch: self._counts.record(batch.rows, batch)
        )

    def current(self) -> DataFrame:
        return self._counts.current()


class BreachMonitor:
    """Track cases closed after their SLA target (``closed_late``) or open past it (``still_open``).

    The clock is the latest staging time seen, truncated to the start of the day. Open cases that
    are not yet due are kept in a separate table, searched only by batches that advance the clock.
    """

    _WAITING = StructType(
        fields(StringType(), f"{CASE_ID} department")
        + fields(TimestampNTZType(), "target closed")
    )
    _ALERTS = StructType(_WAITING.fields + fields(StringType(), "state"))
    _CLOCK = StructType(fields(DateType(), "today") + fields(LongType(), "since_batch"))

    def __init__(self, spark: SparkSession, folder: str):
        self._alerts = ChangeLog(spark, f"{folder}/alerts", self._ALERTS, [CASE_ID])
        self._waiting = ChangeLog(
            spark,
            f"{folder}/waiting",
            self._WAITING,
            [CASE_ID],
            _SHORT_LIVED_COMPACTION,
            "target",
        )
        self._clock = Table(spark, f"{folder}/clock", self._CLOCK)

    def follow(self, feed: Feed) -> None:
        # Rows without an id are not cases, but are kept as one group since they advance the clock.
        latest_df = greatest_rows(
            as_typed(feed.silver()), [CASE_ID], version_order(["department"])
        )
        cases_df = latest_df.select(
            CASE_ID,
            or_default(F.col("department"), NOT_AVAILABLE).alias("department"),
            event_timestamp("sla_target").alias("target"),
            event_timestamp("closed").alias("closed"),
            temporal.utc_date(F.col(STAGED_AT)).alias("today"),
        )
        feed.for_each_batch(cases_df, self._update)

    def current(self) -> DataFrame:
        now, _ = self._read_clock()
        seconds_late = epoch_seconds(F.coalesce("closed", now)) - epoch_seconds(
            F.col("target")
        )
        return self._alerts.current().withColumn("seconds_late", seconds_late)

    def _read_clock(self) -> tuple[Column, int | None]:
        """Return the clock timestamp and the number of the batch that set it."""
        today, since_batch = self._clock.read_or_empty().first() or (None, None)
        return temporal.start_of_day(F.lit(today)), since_batch

    def _waiting_before(self, now: Column) -> DataFrame:
        is_due = F.col("target") < now
        candidates_df = self._waiting.current(
            lambda df: df.join(df.where(is_due).select(CASE_ID), CASE_ID, "left_semi")
        )
        return candidates_df.where(is_due)

    def _update(self, batch: Batch) -> None:
        batch_id = F.lit(batch.number).cast("long").alias("since_batch")
        days_df = batch.rows.select("today", batch_id).unionByName(
            self._clock.read_for_update()
        )
        self._clock.replace(
            days_df.orderBy(F.desc("today"), "since_batch").limit(1), batch.change_id
        )
        now, since_batch = self._read_clock()

        cases_df = batch.rows.where(has_case_id()).drop("today")
        if since_batch == batch.number:
            cases_df = cases_df.unionByName(
                self._waiting_before(now).join(cases_df, CASE_ID, "left_anti")
            )
        target, closed = F.col("target"), F.col("closed")
        is_past_due = closed.isNull() & (target < now)
        state = F.when(closed > target, "closed_late").when(is_past_due, "still_open")
        cases_df = cases_df.withColumn("state", state)

        # Write alerts first: a case must stay in the waiting table until its alert is committed.
        self._alerts.record(
            cases_df.withColumn("is_live", F.col("state").isNotNull()), batch
        )
        is_waiting = (closed.isNull() & (target >= now)).eqNullSafe(True)
        self._waiting.record(cases_df.withColumn("is_live", is_waiting), batch)


class BurstMonitor:
    """Sessionize reports by address and type into bursts with gaps of at most ``gap_hours``.

    Spark's session windows need a watermark to emit changes, which would drop late reports.
    Instead, bursts (including single reports) are stored as intervals, and each batch merges its
    reports with the stored intervals within the gap. Even the busiest address has only a few
    intervals per day.
    """

    _PROBLEM = ["location_street_name", "type"]
    _BURSTS = StructType(
        fields(StringType(), " ".join(_PROBLEM))
        + fields(LongType(), "first last reports")
    )

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 6):
        self._gap = gap_hours * SECONDS_PER_HOUR
        keys = [*self._PROBLEM, "first", "last"]
        self._bursts = ChangeLog(
            spark, f"{folder}/bursts", self._BURSTS, keys, cluster_by="first"
        )

    def follow(self, feed: Feed) -> None:
        opened_at = epoch_seconds(event_timestamp("open")).alias("second")
        reports_df = (
            _stream_dated_cases(feed)
            .select(CASE_ID, *self._PROBLEM, opened_at)
            .dropna()
        )
        feed.for_each_batch(deduplicate_stream(reports_df, narrow=True), self._update)

    def current(self) -> DataFrame:
        # Filtering early is safe: an interval's report count never decreases, so a single-report
        # row cannot supersede a row with more.
        return self._bursts.current(lambda df: df.where("reports > 1")).select(
            *self._PROBLEM,
            from_epoch_seconds(F.col("first")).alias("first_opened"),
            from_epoch_seconds(F.col("last")).alias("last_opened"),
            "reports",
        )

    def _update(self, batch: Batch) -> None:
        reports_df = batch.rows
        days = (
            reports_df.select(F.floor(F.col("second") / SECONDS_PER_DAY))
            .distinct()
            .collect()
        )
        if not days:
            return

        def filter_merge_candidates(bursts_df: DataFrame) -> DataFrame:
            time_filter = F.lit(False)
            for first_day, last_day in compute_covering_ranges(
                [day for (day,) in days], _MAX_TIME_RANGES
            ):
                start = first_day * SECONDS_PER_DAY - self._gap
                end = (last_day + 1) * SECONDS_PER_DAY + self._gap
                time_filter |= (F.col("last") >= start) & (F.col("first") <= end)
            batch_keys_df = reports_df.select(*self._PROBLEM).distinct()
            return bursts_df.where(time_filter).join(
                batch_keys_df, self._PROBLEM, "left_semi"
            )

        incoming_df = self._intervals(reports_df).withColumn("is_stored", F.lit(False))
        stored_df = self._bursts.current(filter_merge_candidates).withColumn(
            "is_stored", F.lit(True)
        )
        self._bursts.record(self._changes(incoming_df.unionByName(stored_df)), batch)

    def _intervals(self, reports_df: DataFrame) -> DataFrame:
        """Convert reports to intervals, pre-aggregating only hot keys since it costs a shuffle."""
        intervals_df = reports_df.selectExpr(
            *self._PROBLEM, "second AS first", "second AS last", "1L AS reports"
        )
        hot_keys = HotKeys.find(reports_df, self._PROBLEM)
        if hot_keys is None:
            return intervals_df
        hot_df, non_hot_df = hot_keys.split(intervals_df)
        # Time buckets are as wide as the gap, so reports in one bucket always share a burst.
        time_bucket = F.floor(F.col("first") / self._gap).alias("slot")
        aggregated_df = hot_df.groupBy(*self._PROBLEM, time_bucket).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.count("*").alias("reports"),
        )
        return non_hot_df.unionByName(aggregated_df.drop("slot"))

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Return bursts with new reports, plus tombstones for the stored intervals they replace."""
        window = Window.partitionBy(*self._PROBLEM).orderBy("first", "last")
        max_prior_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_stored = F.col("is_stored")
        merged_burst = F.struct(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("reports").alias("reports"),
            F.lit(True).alias("is_live"),
        )
        tombstone = F.struct("first", "last", "reports", F.lit(False).alias("is_live"))
        changes = F.array_append(
            F.collect_list(F.when(is_stored, tombstone)), merged_burst
        )
        return (
            intervals_df.withColumn(
                "starts", F.col("first") - max_prior_end > self._gap
            )
            .withColumn("burst", F.count_if("starts").over(window))
            .groupBy(*self._PROBLEM, "burst")
            .agg(changes.alias("changes"), F.bool_and(is_stored).alias("is_unchanged"))
            .where("NOT is_unchanged")
            .select(*self._PROBLEM, F.inline("changes"))
        )


def compute_covering_ranges(
    values: Collection[int], most: int
) -> list[tuple[int, int]]:
    """Return up to ``most`` inclusive ranges that cover all values, split at the widest gaps."""
    sorted_values = sorted(values)
    gaps = [
        (lower, upper) for lower, upper in pairwise(sorted_values) if upper - lower > 1
    ]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: most - 1])
    bounds = [
        sorted_values[0],
        *(bound for gap in widest_gaps for bound in gap),
        sorted_values[-1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _stream_dated_cases(feed: Feed) -> DataFrame:
    return as_typed(feed.silver()).where(has_case_id() & F.col("open_date").isNotNull())
