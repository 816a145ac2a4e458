"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.sizes import estimate_size_bytes, can_broadcast
from starload.operators.skew import HotKeys

_SALT = "_salt"
# Minimum table-to-keys size ratio at which prefiltering is worth an extra pass over the keys.
_PREFILTER_MIN_RATIO = 10


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nullable: Collection[str] = (),
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per join key.

    A table within the session's broadcast threshold is broadcast. A larger one goes through
    :func:`prefilter_by_keys` and a shuffle join. Hot keys are salted to spread their rows across
    tasks, and their few lookup rows are replicated to each of those tasks.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The ``nullable`` columns use
    null-safe equality. If ``rows`` is expensive to compute, pass ``drawn_from`` to read the join
    keys from instead; it must contain every value of ``on`` found in ``rows``.
    """
    if can_broadcast(table):
        return _join(rows, F.broadcast(table), on, how, nullable)
    keys = (rows if drawn_from is None else drawn_from).select(*on)
    table = prefilter_by_keys(table, keys, nullable)
    hot_keys = HotKeys.find(keys, on)
    if hot_keys is None:
        return _join(rows, table, on, how, nullable)
    return _join(
        *_salt_hot_keys(rows, table, on, hot_keys), [*on, _SALT], how, nullable
    ).drop(_SALT)


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, nullable: Collection[str] = ()
) -> DataFrame:
    """Filter ``table`` to rows matching ``keys`` when worthwhile, otherwise return it unchanged.

    A large table is filtered during the scan if the keys are small enough to broadcast. This avoids
    shuffling the full history for a small daily load.
    """
    if can_broadcast(table) or not can_broadcast(keys):
        return table
    if estimate_size_bytes(table) < estimate_size_bytes(keys) * _PREFILTER_MIN_RATIO:
        return table
    return _join(
        table, F.broadcast(keys.distinct()), keys.columns, "left_semi", nullable
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    if rows.select(*on).dtypes != table.select(*on).dtypes:
        raise TypeError(
            f"both sides must have the same types in {list(on)} to agree on hot keys"
        )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = hot_keys.with_tasks(rows, _SALT)
    table = hot_keys.with_tasks(table, _SALT)
    num_salts = F.least(_SALT, F.lit(num_partitions)).cast("int")
    # Salt by partition id because, unlike a random number, it is stable across task retries.
    row_salt = F.spark_partition_id() % num_salts
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    return rows.withColumn(_SALT, row_salt), table.withColumn(
        _SALT, F.explode(all_salts)
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    nullable: Collection[str],
) -> DataFrame:
    aliases = {name: f"_their_{name}" for name in on}
    operators = {name: "<=>" if name in nullable else "=" for name in on}
    cond = " AND ".join(f"`{name}` {operators[name]} `{aliases[name]}`" for name in on)
    return rows.join(table.withColumnsRenamed(aliases), F.expr(cond), how).drop(
        *aliases.values()
    )
