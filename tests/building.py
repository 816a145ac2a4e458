"""Builders for small synthetic test tables. Each row is a dict of only the columns a test needs."""

import csv
import io
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload import schemas
from starload.dimensions import DIMENSIONS, City
from starload.operators.components import EDGES_PER_TASK_SETTING
from starload.operators.skew import HOT_KEY_ROWS_SETTING
from starload.sources.folders import Folder
from starload.star import FACT_TABLE, Star

TEST_CITY = City("Testville", "TS")
HEADER = ",".join(schemas.BRONZE.names)

# Force the large-data code paths on small inputs: salted joins, split groups, partitioned graphs.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    HOT_KEY_ROWS_SETTING: "20",
    EDGES_PER_TASK_SETTING: "40",
}


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
        rows = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_silver(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a silver DataFrame with the integer epoch schema. Case IDs default to "1", "2", ..."""
    defaults = {"db_created_datetime": 0, "process_id": 1}
    records = (
        {"case_enquiry_id": str(n), **defaults, **row} for n, row in enumerate(rows, 1)
    )
    return make_df(spark, schemas.EPOCH_SILVER, records)


def make_facts(spark: SparkSession, *rows: dict) -> DataFrame:
    keys = {name: -1 for name in schemas.FACT.names if name.endswith("_key")}
    records = (
        {"request_id": n, "case_enquiry_id": str(n), **keys, **row}
        for n, row in enumerate(rows, 1)
    )
    return make_df(spark, schemas.FACT, records)


def location(key: int, latitude=None, longitude=None, **columns) -> dict:
    point = {
        name: None if degrees is None else Decimal(f"{degrees:.7f}")
        for name, degrees in (("latitude", latitude), ("longitude", longitude))
    }
    defaults = {
        "street_name1": f"{key} ELM ST",
        "neighborhood": "DOCKS",
        "is_intersection": 0,
    }
    return {
        "location_key": key,
        "city": TEST_CITY.name,
        "state": TEST_CITY.state,
        **defaults,
        **point,
        **columns,
    }


def make_star(spark: SparkSession, facts=(), **dimension_rows) -> Star:
    tables = {
        dim.name: make_df(spark, dim.schema, dimension_rows.get(dim.name, ()))
        for dim in DIMENSIONS
    }
    return Star({**tables, FACT_TABLE: make_facts(spark, *facts)}.get)


def csv_line(case_id: str, **fields: str) -> str:
    buffer = io.StringIO()
    record = {
        **dict.fromkeys(schemas.BRONZE.names, ""),
        "case_enquiry_id": case_id,
        **fields,
    }
    csv.writer(buffer, lineterminator="").writerow(record.values())
    return buffer.getvalue()


def write_extract(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_before(should_stop):
    """Expect the block to be stopped before a rename to a path for which ``should_stop`` holds."""
    original_rename = Folder.rename

    def rename_or_crash(source: Folder, target: Folder) -> None:
        if should_stop(target.path):
            raise SimulatedCrash(f"stopped before {target.path}")
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Folder, "rename", rename_or_crash)
        yield
