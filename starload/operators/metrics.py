"""Observed metrics, collected while a job runs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(
    rows: DataFrame, observation: str | Observation, **metrics: Column
) -> DataFrame:
    """Report aggregate metrics to an ``Observation`` or, given a name, to the query listeners.

    This also creates a whole-stage codegen boundary. Use it to split a long chain of projections
    and broadcast joins: the JVM does not JIT-compile methods over 8,000 bytes, so they run at half
    speed.
    """
    target = (
        f"{observation}-{uuid.uuid4().hex}"
        if isinstance(observation, str)
        else observation
    )
    return rows.observe(
        target, *(metric.alias(name) for name, metric in metrics.items())
    )
