"""Reference DuckDB SQL that defines the expected result of each query.

The statements live in ``sql/`` directories next to the code they describe. They favor clarity over
scalability, and the tests compare Spark job output against them. A ``{{name}}`` placeholder expands
to the named statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# Generated ID column per query. The SQL defines the set of IDs, but not which row gets each one.
GENERATED_IDS = {
    "load_dim_location": "location_key",
    "assign_surrogate_keys": "location_key",
    "assign_row_ids": "request_id",
    "load_fact_request": "request_id",
    "upsert_fact_request": "request_id",
    "backfill_fact_months": "request_id",
    "repair_fact_ids": "request_id",
    "compact_dim_location": "location_key",
}


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_expected_sql(query_name: str) -> bool:
    return query_name in _sql_files()


def expected_sql(query_name: str) -> str:
    """Return self-contained SQL over a snapshot's tables, with all placeholders expanded."""
    template = _sql_files()[query_name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
