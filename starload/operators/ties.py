"""Null out tie-breaker columns in rows whose keys are unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.scratch import materialize

_SLOTS = 2**20
_SLOT_COLUMN = "_tied_slot"


def nullify_unless_tied(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return all rows, with ``columns`` set to null unless another row may have the same ``keys``.

    Duplicate keys are detected by shuffling one hash per row and are tracked by hash slot. The slot
    count is bounded, so the slots can be broadcast regardless of how many rows tie. A row whose slot
    collides with a duplicate key's also keeps its values, so the savings shrink as slots fill up.
    """
    if not columns:
        return rows
    key_hash = F.xxhash64(*keys)
    tied_slots_df = materialize(
        rows.groupBy(key_hash.alias("fingerprint"))
        .count()
        .where("count > 1")
        .select(F.pmod("fingerprint", F.lit(_SLOTS)).alias(_SLOT_COLUMN))
    )
    slots_df = F.broadcast(tied_slots_df.distinct())
    slot = F.col(_SLOT_COLUMN)
    joined_df = rows.join(slots_df, F.pmod(key_hash, F.lit(_SLOTS)) == slot, "left")
    masked_columns = {name: F.when(slot.isNotNull(), F.col(name)) for name in columns}
    return joined_df.withColumns(masked_columns).drop(_SLOT_COLUMN)
