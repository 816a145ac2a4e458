"""Reports on resolution times and SLA compliance."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import measures
from starload.cases import state_changes
from starload.functions.temporal import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    start_of_day,
)
from starload.operators.quantiles import compute_exact_distribution
from starload.schemas import CASE_ID, STAGED_AT
from starload.sources.silver import as_typed
from starload.star import Star

_WEEKDAY_OF_EPOCH = date(1970, 1, 1).isoweekday()


@dataclass(frozen=True)
class OfficeHours:
    """Weekly working hours for crews. Weekdays use ISO numbering (Monday is 1)."""

    opens: time = time(8)
    closes: time = time(17)
    weekdays: tuple[int, ...] = (1, 2, 3, 4, 5)

    def __post_init__(self) -> None:
        if self.closes <= self.opens:
            raise ValueError("office hours must end later in the day than they start")

    def worked_until(self, epoch_seconds: Column) -> Column:
        """Return working seconds since the Unix epoch. Subtract two results to get a duration."""
        open_seconds, close_seconds = (
            boundary.hour * SECONDS_PER_HOUR + boundary.minute * 60 + boundary.second
            for boundary in (self.opens, self.closes)
        )
        workday_mask = [
            int((_WEEKDAY_OF_EPOCH + offset - 1) % 7 + 1 in self.weekdays)
            for offset in range(7)
        ]
        epoch_day = F.floor(epoch_seconds / SECONDS_PER_DAY)
        day_index = F.pmod(epoch_day, F.lit(7)).cast("int")
        partial_week_workdays = F.lit(
            [sum(workday_mask[:offset]) for offset in range(7)]
        )[day_index]
        full_workdays = (
            F.floor(epoch_day / 7) * sum(workday_mask) + partial_week_workdays
        )
        clamped_seconds = F.least(
            F.greatest(
                epoch_seconds - epoch_day * SECONDS_PER_DAY, F.lit(open_seconds)
            ),
            F.lit(close_seconds),
        )
        return full_workdays * (close_seconds - open_seconds) + F.lit(workday_mask)[
            day_index
        ] * (clamped_seconds - open_seconds)


def compute_sla_compliance(star: Star, as_of: datetime) -> DataFrame:
    """Compute SLA compliance by department and year from timestamps, not ``on_time`` labels."""
    due_at = F.col("sla_date")
    closed_at = F.col("close_date")
    label = F.col("on_time")
    cutoff = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_met = closed_at <= due_at
    is_missed = F.coalesce(closed_at, cutoff) > due_at
    is_mislabelled = (is_met & (label == "OVERDUE")) | (is_missed & (label == "ONTIME"))
    return (
        star.facts_with("department")
        .groupBy("department", measures.open_year())
        .agg(
            measures.requests(),
            F.count_if(due_at.isNull()).alias("no_target"),
            F.count_if(is_met).alias("met"),
            F.count_if(is_missed).alias("missed"),
            F.count_if(closed_at.isNull() & ~is_missed).alias("pending"),
            F.try_divide(F.count_if(is_met), F.count_if(is_met | is_missed)).alias(
                "met_share"
            ),
            F.count_if(is_mislabelled).alias("mislabelled"),
        )
    )


def compute_neighborhood_gaps(star: Star) -> DataFrame:
    """Compare observed and expected late closures per neighborhood, adjusting for request type.

    Some types are often late citywide, so raw rates are confounded by a neighborhood's request mix.
    ``expected_late`` applies the citywide late rate for each type to that mix.
    ``late_ratio`` is ``closed_late`` divided by ``expected_late``, and ``z_score`` is their
    difference in standard deviations.
    """
    closed_with_sla_df = star.facts.dropna(subset=["sla_date", "close_date"])
    counts_df = (
        star.with_attributes(closed_with_sla_df, "neighborhood", "type")
        .groupBy("neighborhood", "type")
        .agg(
            F.count("*").alias("closed_requests"),
            F.count_if(F.col("close_date") > F.col("sla_date")).alias("closed_late"),
        )
    )
    type_window = Window.partitionBy("type")
    city_rate = F.sum("closed_late").over(type_window) / F.sum("closed_requests").over(
        type_window
    )
    expected_late = F.col("closed_requests") * F.col("rate")
    stddev = F.sqrt(F.sum(expected_late * (1 - F.col("rate"))))
    return (
        counts_df.withColumn("rate", city_rate)
        .groupBy("neighborhood")
        .agg(
            *measures.sum_measures("closed_requests", "closed_late"),
            F.sum(expected_late).alias("expected_late"),
            F.try_divide(F.sum("closed_late"), F.sum(expected_late)).alias(
                "late_ratio"
            ),
            F.try_divide(F.sum("closed_late") - F.sum(expected_late), stddev).alias(
                "z_score"
            ),
        )
    )


def summarize_resolution_times(star: Star) -> DataFrame:
    """Compute the exact mean, median, p90 and maximum resolution time in hours for each type."""
    closed_df = measures.with_time_to_close(star.facts_with("type"))
    stats_df = compute_exact_distribution(
        closed_df, ["type"], "elapsed_seconds", {"median": 0.5, "p90": 0.9}
    )
    hour_columns = [
        (F.col(name) / SECONDS_PER_HOUR).alias(f"{name}_hours")
        for name in ("mean", "median", "p90", "max")
    ]
    return stats_df.select(
        "type", F.col("count").alias("closed_requests"), *hour_columns
    )


def compute_working_times(
    facts_df: DataFrame, office_hours: OfficeHours = OfficeHours()
) -> DataFrame:
    """Compute each closed request's resolution time in elapsed seconds and working seconds."""
    intervals_df = measures.with_time_to_close(facts_df).withColumns(
        {
            "from_second": measures.opened_epoch_seconds(),
            "to_second": measures.closed_epoch_seconds(),
        }
    )
    working_seconds = office_hours.worked_until(
        F.col("to_second")
    ) - office_hours.worked_until(F.col("from_second"))
    return intervals_df.select(
        "request_id",
        CASE_ID,
        from_epoch_seconds(F.col("from_second")).alias("opened"),
        "close_date",
        "elapsed_seconds",
        working_seconds.alias("working_seconds"),
    )


def compute_backlog_ages(star: Star, as_of: date) -> DataFrame:
    """Bucket each queue's open requests by age in days at the start of ``as_of``."""
    cutoff = start_of_day(F.lit(as_of))
    is_open = F.col("close_date").isNull() | (F.col("close_date") >= cutoff)
    backlog_df = star.facts.where((F.col("open_date") < F.lit(as_of)) & is_open)
    age_days = F.datediff(F.lit(as_of), "open_date").cast("long")
    return (
        star.with_attributes(backlog_df, "department", "queue")
        .groupBy("department", "queue")
        .agg(
            F.count("*").alias("waiting"),
            F.count_if(age_days <= 7).alias("up_to_7"),
            F.count_if(age_days.between(8, 30)).alias("up_to_30"),
            F.count_if(age_days.between(31, 90)).alias("up_to_90"),
            F.count_if(age_days > 90).alias("over_90"),
            F.count_if(F.col("sla_date") < cutoff).alias("past_target"),
            F.max(age_days).alias("oldest_days"),
        )
    )


def estimate_survival_curves(star: Star, as_of: date) -> DataFrame:
    """Estimate the share of each department's requests still open after n days (Kaplan-Meier).

    Requests open at the start of ``as_of`` are right-censored: they count as at risk until then.
    """
    is_closed = (F.col("close_date") < start_of_day(F.lit(as_of))).eqNullSafe(True)
    end_date = F.when(is_closed, F.to_date("close_date")).otherwise(F.lit(as_of))
    duration_counts_df = (
        star.with_attributes(
            star.facts.where(F.col("open_date") < F.lit(as_of)), "department"
        )
        .groupBy(
            "department", F.datediff(end_date, "open_date").cast("long").alias("days")
        )
        .agg(F.count("*").alias("leaving"), F.count_if(is_closed).alias("closed"))
        .where("days >= 0")
    )
    department_window = Window.partitionBy("department")
    at_risk_df = duration_counts_df.withColumn(
        "at_risk", F.sum("leaving").over(department_window.orderBy(F.desc("days")))
    )
    survival_probability = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        department_window.orderBy("days")
    )
    return at_risk_df.where("closed > 0").select(
        "department",
        "days",
        "at_risk",
        "closed",
        survival_probability.alias("still_open"),
    )


def transfers(silver_df: DataFrame) -> DataFrame:
    """Count case transfers between queues, with the mean time spent in the source queue."""
    staged_millis = F.unix_millis(STAGED_AT)
    queue_changes = state_changes(
        as_typed(silver_df).where("queue IS NOT NULL"), ["queue"]
    )
    transfers_df = (
        queue_changes.with_previous("stay_began", staged_millis)
        .rows()
        .where("state_before IS NOT NULL")
    )
    return transfers_df.groupBy(
        F.col("state_before.queue").alias("from_queue"),
        F.col("queue").alias("to_queue"),
    ).agg(
        F.count("*").alias("transfers"),
        F.count_distinct(CASE_ID).alias("cases"),
        (F.avg(staged_millis - F.col("stay_began")) / (1000 * SECONDS_PER_HOUR)).alias(
            "mean_wait_hours"
        ),
    )
