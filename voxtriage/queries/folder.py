"""Helpers for reading tables from a data directory and creating workspaces from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voxtriage.runtime import spread
from voxtriage.sources.inputs import (
    REQUEST_SCHEMA,
    TRIAL_SCHEMA,
    UPLOAD_SCHEMA,
    read_stream,
)
from voxtriage.sources.model_tables import ModelTableFolder
from voxtriage.sources.workspace import Workspace

_SCHEMAS = {
    "csv_uploads": UPLOAD_SCHEMA,
    "predict_requests": REQUEST_SCHEMA,
    "trial_scores": TRIAL_SCHEMA,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", _SCHEMAS.get(name))


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(
        spark, f"{data_dir}/{name}.parquet", table(spark, data_dir, name).schema
    )


def recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "recordings")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "csv_uploads")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "predict_requests"))


def workspace_with_features(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scratch workspace with the feature list from ``data_dir``."""
    workspace = Workspace.scratch(spark)
    workspace.save_features(ModelTableFolder(spark, data_dir).features())
    return workspace


def workspace_with_models(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] | None = None
) -> Workspace:
    """Create a scratch workspace with the feature list and models from ``data_dir``, optionally filtered by kind."""
    workspace = Workspace.scratch(spark)
    workspace.save(*ModelTableFolder(spark, data_dir).stored(kinds))
    return workspace
