"""Storage for trained model artifacts."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from starload.sources.folders import Folder
from starload.sources.tables import overwrite_table

_log = logging.getLogger(__name__)


class ModelStore:
    """A folder holding the artifacts of one training run: a fitted pipeline and related tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def save_pipeline(self, pipeline: PipelineModel) -> None:
        """Save the pipeline. Fails if one exists, as each training run needs its own folder."""
        pipeline.save((self._folder / "pipeline").path)

    def load_pipeline(self) -> PipelineModel | None:
        """Load the saved pipeline, or return None if there was not enough data to fit one."""
        folder = self._folder / "pipeline"
        return PipelineModel.load(folder.path) if folder.exists() else None

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, (self._folder / name).path)

    def save_quality(self, metrics: DataFrame) -> None:
        """Save and log one metric per ``predictor`` (``model`` and ``baseline``)."""
        stored = self.save_table("quality", metrics)
        _log.info(
            "%s of %s: %s", stored.columns[1], self._folder.path, dict(stored.collect())
        )

    def quality(self) -> dict[str, float | None]:
        """Return the saved metric for each predictor."""
        return dict(self.load_table("quality").collect())

    def load_table(self, name: str) -> DataFrame:
        return self._spark.read.parquet((self._folder / name).path)
