"""Streaming loads that reuse the batch code and append each micro-batch exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.dimensions import City
from starload.operators.numbering import max_key
from starload.plans import cleaning
from starload.plans.facts import resolve_facts_with_ids
from starload.plans.staging import prepare_single_pass_write
from starload.plans.warehouse import load_dimensions
from starload.schemas import CONTENT_COLUMNS, SILVER
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse
from starload.streaming.distinct import deduplicate_stream
from starload.streaming.feed import Batch, Feed


def stage(feed: Feed, silver_path: str, quarantine_path: str) -> Table:
    """Stage incoming CSV extracts, quarantine malformed lines and return the silver table."""
    silver_table = Table(feed.spark, silver_path, SILVER)

    def stage_batch(batch: Batch) -> None:
        def quarantine(rejects_df: DataFrame) -> None:
            Table(feed.spark, quarantine_path, rejects_df.schema).append(
                rejects_df, batch.change_id
            )

        df, diversion = prepare_single_pass_write(
            cleaning.validate_lines(batch.rows), quarantine
        )
        silver_table.append(df, batch.change_id, diversion)

    feed.for_each_batch(feed.lines(), stage_batch, buffered=False)
    return silver_table


def deduplicate(feed: Feed, output_path: str) -> Table:
    """Append silver's deduplicated content columns to the output table and return the table."""
    distinct_df = deduplicate_stream(feed.silver().selectExpr(*CONTENT_COLUMNS))
    output_table = Table(feed.spark, output_path, distinct_df.schema)

    def append_batch(batch: Batch) -> None:
        if output_table.has_applied(batch.change_id):
            # A retried batch must still be consumed so that the state store is updated.
            batch.rows.write.save(format="noop", mode="append")
        else:
            output_table.append(batch.rows, batch.change_id)

    feed.for_each_batch(distinct_df, append_batch, buffered=False)
    return output_table


def load_warehouse(feed: Feed, warehouse: Warehouse, city: City) -> None:
    """Load each micro-batch's new dimension members, then append one fact per row."""
    max_id = 0

    def load_batch(batch: Batch) -> None:
        nonlocal max_id
        table = warehouse.facts()
        if table.has_applied(batch.change_id):
            return
        load_dimensions(batch.rows, warehouse, city)
        # Ids only increase, so after a run's first batch, min/max statistics skip older files.
        recent_df = table.read_for_update().where(F.col("request_id") >= max_id)
        max_id = max_key(recent_df, "request_id")
        table.append(
            resolve_facts_with_ids(batch.rows, warehouse, after=max_id), batch.change_id
        )

    feed.for_each_silver_batch(load_batch)
