"""Queries over the CSV files uploaded by clinics."""

from pyspark.sql import DataFrame, SparkSession

from voxtriage.models.classifiers import LINEAR
from voxtriage.plans.ingest import ingest, line_statuses
from voxtriage.plans.patient_store import merge_uploads, store_patients, stored_means
from voxtriage.plans.predict import screen_uploads
from voxtriage.queries import folder
from voxtriage.sources.model_tables import ModelTableFolder
from voxtriage.sources.uploads import (
    accepted_lines,
    deduplicate_and_chunk_uploads,
    infer_column_types,
)
from voxtriage.sources.workspace import Workspace


def ingest_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads into a typed recordings table, quarantine invalid lines and return each line's status."""
    workspace = Workspace.scratch(spark)
    ingest(workspace, folder.uploads(spark, data_dir))
    return line_statuses(workspace)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types, to help detect schema drift."""
    return infer_column_types(
        deduplicate_and_chunk_uploads(folder.uploads(spark, data_dir))
    )


def align_to_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each valid line to the model's feature order, distinguishing absent columns from missing values."""
    features = ModelTableFolder(spark, data_dir).features()
    line_key = ["upload_id", "line_no"]
    lines = accepted_lines(
        deduplicate_and_chunk_uploads(folder.uploads(spark, data_dir)),
        features,
        [*line_key, "id", "slots"],
    )
    return lines.cells().selectExpr(
        *line_key,
        "pos",
        "id",
        "feature",
        "value as feature_value",
        "slots[pos] is null as column_absent"
    )


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the default model to score each valid line that has all required features."""
    return screen_uploads(
        folder.workspace_with_models(spark, data_dir, [LINEAR]),
        folder.uploads(spark, data_dir),
    )


def upsert_patient_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store patient means from the recordings, upsert the uploads and return the updated means."""
    workspace = folder.workspace_with_features(spark, data_dir)
    store_patients(workspace, folder.recordings(spark, data_dir))
    merge_uploads(workspace, folder.uploads(spark, data_dir))
    return stored_means(workspace)
