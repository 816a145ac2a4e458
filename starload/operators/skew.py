"""Data skew detection: find hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.starload.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
_SLOTS = 2**22
_SLOT, _TASKS = "_hot_slot", "_hot_tasks"
# Up to this many slots, an IN predicate is cheaper than a join.
_MAX_IN_LIST_SIZE = 1_000
# Task count for a key right at the hot-key threshold. Hotter keys get proportionally more.
_MIN_TASKS = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, stored as a table of their hash slots.

    The slot count is bounded, so the table can be broadcast regardless of how many keys are hot. A
    rare key that collides with a hot one is also treated as hot. This only affects how rows are
    distributed across tasks, so a misclassified key never changes a result.
    """

    keys: tuple[str, ...]
    slots: pa.Table

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Estimate the hot keys from a sample of ``df``; return None if there are none."""
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        slots = (
            df.sample(fraction=fraction, seed=0)
            .groupBy(F.xxhash64(*keys).alias("fingerprint"))
            .agg((F.count("*") / (threshold * fraction)).alias("heat"))
            .where("heat >= 1")
            .groupBy(F.pmod("fingerprint", F.lit(_SLOTS)).alias(_SLOT))
            .agg(F.ceil(F.max("heat") * _MIN_TASKS).alias(_TASKS))
            .toArrow()
        )
        return cls(tuple(keys), slots) if slots.num_rows else None

    def with_tasks(self, df: DataFrame, name: str) -> DataFrame:
        """Add the number of tasks to distribute each row's key across: 1 unless the key is hot."""
        slot = F.pmod(F.xxhash64(*self.keys), F.lit(_SLOTS))
        if self.slots.num_rows <= _MAX_IN_LIST_SIZE:
            hot_slots, task_counts = (
                column.to_pylist() for column in self.slots.columns
            )
            return df.withColumn(
                name, F.when(slot.isin(hot_slots), max(task_counts)).otherwise(1)
            )
        slots_df = F.broadcast(df.sparkSession.createDataFrame(self.slots))
        joined_df = df.join(slots_df, slot == F.col(_SLOT), "left")
        return joined_df.withColumn(name, F.coalesce(_TASKS, F.lit(1))).drop(
            _SLOT, _TASKS
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with hot keys and all remaining rows."""
        tagged_df = self.with_tasks(df, "_spread")
        is_hot = F.col("_spread") > 1
        return tagged_df.where(is_hot).drop("_spread"), tagged_df.where(~is_hot).drop(
            "_spread"
        )
