import itertools
import shutil
import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starload.schemas import fields
from starload.session import run_concurrently, temporary_settings
from starload.sources.folders import Folder
from starload.sources.scratch import materialize, scratch_scope
from starload.sources.tables import SideOutput, MissingTableError, Partitioning, Table
from tests.building import list_data_files, make_df, stopping_before, values

ID_SCHEMA = StructType(fields(LongType(), "id"))
TENS_PARTITIONING = Partitioning("tens", LongType(), "nullif(id DIV 10, 9)")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ID_SCHEMA)


@pytest.fixture
def partitioned(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ID_SCHEMA, TENS_PARTITIONING)


def match_nth_rename(n):
    rename_counter = itertools.count(1)
    return lambda _: next(rename_counter) == n


def test_missing_table_raises_on_read_but_is_empty_on_read_for_update(table):
    with pytest.raises(MissingTableError):
        table.read()
    assert table.read_for_update().collect() == []


def test_append_writes_plain_parquet_with_declared_schema(spark, table):
    table.append(spark.range(2).selectExpr("'extra'", "CAST(id AS INT) AS id"))
    table.append(spark.range(2, 4))
    parquet_df = spark.read.parquet(table.path)
    assert parquet_df.schema == ID_SCHEMA
    assert values(parquet_df, "id") == [0, 1, 2, 3]


def test_named_append_is_idempotent_across_replace(spark, table):
    table.append(spark.range(2), "monday")
    table.replace(table.read().selectExpr("id + 5 AS id"))
    table.append(spark.range(2), "monday")
    assert values(table.read(), "id") == [5, 6]


@pytest.mark.parametrize("rename", range(1, 6))
def test_append_interrupted_at_any_rename_commits_exactly_once(spark, table, rename):
    table.append(spark.range(3))
    three_partition_df = spark.range(3, 6, numPartitions=3)
    with stopping_before(match_nth_rename(rename)):
        table.append(three_partition_df, "load")
    assert values(table.read(), "id") == list(range(3 if rename == 1 else 6))
    table.append(three_partition_df, "load")
    assert values(table.read(), "id") == list(range(6))


@pytest.mark.parametrize("rename", range(1, 5))
def test_replace_interrupted_at_any_rename_is_atomic(spark, table, rename):
    table.append(spark.range(3))
    with stopping_before(match_nth_rename(rename)):
        table.replace(spark.range(3, 6), "load")
    assert values(table.read(), "id") == ([0, 1, 2] if rename == 1 else [3, 4, 5])
    table.replace(spark.range(3, 6), "load")
    assert values(spark.read.parquet(table.path), "id") == [3, 4, 5]


@pytest.mark.parametrize("rename", range(2, 7))
def test_recover_completes_interrupted_partition_replacement(
    spark, partitioned, rename
):
    partitioned.append(spark.range(0, 40, 10))
    with stopping_before(match_nth_rename(rename)):
        partitioned.replace_partitions(spark.range(11, 13), [2])
    assert values(partitioned.read(), "id") == [0, 11, 12, 30]
    partitioned.recover()
    assert values(spark.read.parquet(partitioned.path), "id") == [0, 11, 12, 30]


def test_null_partition_can_be_written_and_replaced(spark, partitioned):
    partitioned.append(spark.range(89, 91))
    assert values(partitioned.read(), "tens", "id") == [(None, 90), (8, 89)]
    partitioned.replace_partitions(spark.range(0), [None])
    assert values(partitioned.read(), "id") == [89]


def test_failed_validation_prevents_commit(spark, table):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    with pytest.raises(ValueError, match="3 rows"):
        table.replace(spark.range(3), check=fail_validation)
    assert not table.exists()


def test_append_rejects_mismatched_partitioning(spark, table, partitioned):
    partitioned.append(spark.range(3))
    with pytest.raises(ValueError, match="partitioned by tens"):
        table.append(spark.range(3))


def test_rewrite_reports_replaced_rows_and_retains_old_files(spark, table, tmp_path):
    table.append(spark.range(2))
    old_files = {path.name for path in list_data_files(table.path)}
    report_df = table.rewrite(
        lambda df: df.selectExpr("id + 10 AS id", "id AS was"), F.lit(True)
    )
    assert values(report_df, "id", "was") == [(10, 0), (11, 1)]
    assert spark.read.parquet(table.path).columns == ["id"]
    assert old_files < {path.name for path in list_data_files(tmp_path)}


def test_rewrite_skips_unchanged_partitions(spark, partitioned):
    def transform(df):
        updated_df = df.selectExpr("if(id IN (10, 90), id + 1, id) AS id", "id AS was")
        return updated_df.union(spark.range(25, 55, 25).selectExpr("id", "-1"))

    partitioned.append(make_df(spark, "id long", [(0,), (10,), (15,), (20,), (90,)]))
    old_files = list_data_files(partitioned.path)
    report_df = partitioned.rewrite(transform, changed=F.expr("id != was"))

    assert values(partitioned.read(), "id") == [0, 11, 15, 20, 25, 50, 91]
    assert values(report_df, "was") == [-1, -1, 0, 10, 15, 20, 90]
    assert {
        file.parent.name for file in old_files & list_data_files(partitioned.path)
    } == {"tens=0"}


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def files_exist(df):
        return all(
            Path(uri.removeprefix("file://")).exists() for uri in df.inputFiles()
        )

    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert files_exist(inner_df)
    assert files_exist(outer_df) and not files_exist(inner_df)


def test_temporary_settings_restores_previous_values(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "2", "spark.made.up": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.made.up", None) is None


def test_large_append_moves_files_concurrently(spark, table, tmp_path, monkeypatch):
    table.append(spark.range(1))
    with stopping_before(lambda path: "/table/" in path):
        table.append(spark.range(1, numPartitions=1))
    (pending_file,) = list_data_files(tmp_path / "_table.changes/pending")
    for index in range(399):
        shutil.copy(pending_file, pending_file.with_name(f"part-{index}.parquet"))

    original_rename = Folder.rename
    barrier = threading.Barrier(8, timeout=30)

    def rename_with_barrier(source, target):
        if "/table/" in target.path:
            barrier.wait()
        original_rename(source, target)

    monkeypatch.setattr(Folder, "rename", rename_with_barrier)
    table.recover()
    assert len(list_data_files(table.path)) >= 401


@pytest.mark.parametrize("first_diverted", [0, 2, 5])
def test_side_output_rows_are_routed_to_callback_instead_of_table(
    spark, table, first_diverted
):
    side_ids = []
    is_side_output = F.col("id") >= first_diverted
    side_output = SideOutput(
        is_side_output, lambda df: side_ids.extend(values(df, "id"))
    )
    table.append(spark.range(5), diversion=side_output)
    assert spark.read.parquet(table.path).schema == ID_SCHEMA
    assert (values(table.read(), "id") + side_ids, len(side_ids)) == (
        [0, 1, 2, 3, 4],
        5 - first_diverted,
    )
