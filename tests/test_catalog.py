"""Tests for loading named tables in Spark's in-memory catalog."""

import uuid

import pytest

from starload.cli import main
from starload.maintenance.repairs import repair_ids
from starload.plans.facts import load_facts
from starload.plans.queries import load_catalog_tables
from starload.schemas import FACT
from starload.sources.tables import MissingTableError
from starload.sources.warehouse import GOLD_TABLES, Warehouse
from tests.building import make_silver, values


@pytest.fixture
def database(spark, tmp_path):
    name = f"gold_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/data base'")
    return name


def test_refresh_of_catalog_tables_and_paths_is_immediately_visible(
    spark, database, tmp_path
):
    targets = {name: f"{database}.the_{name}" for name in GOLD_TABLES}
    targets["dim_time"] = str(tmp_path / "seconds")
    options = [
        "--city",
        "Testville",
        "--state",
        "TS",
        "--tables",
        *map("=".join, targets.items()),
    ]
    query = (
        f"SELECT * FROM {targets['fact_request']} NATURAL JOIN {targets['dim_source']}"
    )

    for sources in ("AB", "ABC"):
        silver = str(tmp_path / sources)
        make_silver(spark, *({"source": name} for name in sources)).write.parquet(
            silver
        )
        main(["refresh", silver, str(tmp_path / "gold"), *options])
        assert values(spark.sql(query), "source") == list(sources)
    assert spark.table(targets["fact_request"]).schema == FACT
    assert spark.read.parquet(targets["dim_time"]).count() == 86_400


def test_rejects_missing_dimensions_catalog_rewrites_and_databases_in_use(
    spark, database, sample, tmp_path
):
    table_names = {name: f"{database}.{name}" for name in GOLD_TABLES}
    warehouse = Warehouse(spark, str(tmp_path), names=table_names)
    with pytest.raises(MissingTableError, match=database):
        load_facts(make_silver(spark, {}), warehouse)
    with pytest.raises(ValueError, match="by its path"):
        repair_ids(warehouse)
    with pytest.raises(FileExistsError, match="in use"):
        load_catalog_tables(spark, sample, table_names)
