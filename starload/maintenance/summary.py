"""An incrementally maintained summary of case counts by open date and department.

Two state tables track what has been processed. ``<path>_progress`` holds the number of versions
staged in each hour, so late-arriving rows are detected regardless of their staging time.
``<path>_counted`` holds the version of each case included in the counts. A refresh writes to both
under its refresh number, then replaces the summary under the same number. If it fails in between,
the next refresh reuses that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructType

from starload.cases import has_case_id, last_versions, version_order
from starload.functions.temporal import SECONDS_PER_HOUR
from starload.functions.text import or_default
from starload.operators.lookup import lookup
from starload.operators.numbering import max_key
from starload.schemas import CASE_ID, NOT_AVAILABLE, SILVER, STAGED_AT, fields
from starload.sources.scratch import materialize, scratch_scope
from starload.sources.silver import as_typed
from starload.sources.tables import Partitioning, Table

_GROUP = ("open_date", "department")
_COUNTS = ("cases", "open_cases", "overdue_cases")
_ORDER = version_order(["open_date", "on_time", "case_status", "department"])

SUMMARY = StructType(
    fields(DateType(), "open_date")
    + fields(StringType(), "department")
    + fields(LongType(), " ".join(_COUNTS))
    + fields(BooleanType(), "changed")
)
_PROGRESS = StructType(fields(LongType(), "hour versions"))
_COUNTED = StructType([SILVER[name] for name in (CASE_ID, *_ORDER)])
_BY_REFRESH = Partitioning("refresh_no", LongType(), few_values=True)


@scratch_scope()
def refresh_summary(silver: DataFrame, path: str) -> DataFrame:
    """Merge new case versions from silver into the summary and return it.

    A case with new versions is subtracted from the group of its previously counted version and
    added to the group of its latest version. Only those cases are shuffled. ``changed`` flags the
    groups whose counts changed in this refresh.
    """
    spark = silver.sparkSession
    path = path.rstrip("/")
    summary = Table(spark, path, SUMMARY)
    progress = Table(spark, f"{path}_progress", _PROGRESS, _BY_REFRESH)
    counted = Table(spark, f"{path}_counted", _COUNTED, _BY_REFRESH)
    existing = summary.read_for_update()
    processed = progress.read_for_update()
    run_no = max_key(processed, "refresh_no")
    refresh_no = F.col("refresh_no")
    if run_no == 0 or summary.has_applied(f"refresh-{run_no}"):
        run_no += 1

    hour = F.floor(F.unix_seconds(STAGED_AT) / SECONDS_PER_HOUR).alias("hour")
    versions = as_typed(silver).where(has_case_id()).select(*_COUNTED.names, hour)
    hourly_deltas = materialize(
        versions.select("hour", F.lit(1).alias("versions"))
        .union(processed.where(refresh_no < run_no).select("hour", -F.col("versions")))
        .groupBy("hour")
        .agg(F.sum("versions").alias("versions"))
        .where("versions != 0")
    )
    if hourly_deltas.isEmpty():
        return existing.withColumn("changed", F.lit(False))

    pending = lookup(versions, hourly_deltas, ["hour"], "left_semi").drop("hour")
    history = counted.read_for_update().where(refresh_no < run_no)
    affected = lookup(
        history, pending.select(CASE_ID).distinct(), [CASE_ID], "left_semi"
    )
    previous = materialize(last_versions(affected, _ORDER))
    current = last_versions(pending.unionByName(previous), _ORDER)
    for table, df in ((counted, current), (progress, hourly_deltas)):
        table.replace_partitions(df.withColumn("refresh_no", F.lit(run_no)), [run_no])

    current = counted.read().where(refresh_no == run_no)
    deltas = _signed_deltas(current, 1).union(_signed_deltas(previous, -1))
    summary.replace(
        _apply_deltas(existing.where(F.lit(run_no > 1)), deltas), f"refresh-{run_no}"
    )
    return summary.read()


def _signed_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return versions.select(
        "open_date",
        or_default(F.col("department"), NOT_AVAILABLE).alias("department"),
        F.lit(sign).alias("added_cases"),
        F.when(F.col("case_status") == "OPEN", sign).alias("added_open_cases"),
        F.when(F.col("on_time") == "OVERDUE", sign).alias("added_overdue_cases"),
    )


def _apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    net_deltas = {name: or_default(F.sum(f"added_{name}"), 0) for name in _COUNTS}
    totals = [
        (or_default(F.sum(name), 0) + net_deltas[name]).alias(name) for name in _COUNTS
    ]
    changed = F.greatest(*(F.abs(delta) for delta in net_deltas.values())) > 0
    combined = existing.select(*_GROUP, *_COUNTS).unionByName(
        deltas, allowMissingColumns=True
    )
    return (
        combined.groupBy(*_GROUP)
        .agg(*totals, changed.alias("changed"))
        .where("cases > 0")
    )
