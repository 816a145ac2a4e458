"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from starload.sources.snapshot import TABLES


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual_df: DataFrame, expected_table: pa.Table, unordered_col: str | None = None
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    ``unordered_col`` is compared separately as a multiset, so its values may belong to any rows.
    """
    actual, expected = _normalize_timestamps(
        actual_df.toArrow()
    ), _normalize_timestamps(expected_table)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    if unordered_col:
        assert Counter(actual[unordered_col].to_pylist()) == Counter(
            expected[unordered_col].to_pylist()
        )
        actual, expected = actual.drop_columns(unordered_col), expected.drop_columns(
            unordered_col
        )

    actual, expected = _counted(actual), _counted(expected)
    extra = sorted((actual - expected).elements(), key=_non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=_non_float_sort_key)
    assert len(extra) == len(missing), f"extra {extra[:2]}, missing {missing[:2]}"
    for row, expected_row in zip(extra, missing):
        assert row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-7)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC to match the reference SQL."""
    fields = [
        pa.field(
            col.name,
            pa.timestamp("us") if pa.types.is_timestamp(col.type) else col.type,
        )
        for col in table.schema
    ]
    return table.cast(pa.schema(fields))


def _counted(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
