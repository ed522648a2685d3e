"""Queries that run each streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from voxtriage.models.classifiers import LINEAR
from voxtriage.operators.patients import unpivot_patient_means, non_id_columns
from voxtriage.plans.ingest import ACCOUNT
from voxtriage.queries import folder
from voxtriage.sources.workspace import Workspace
from voxtriage.streaming import patients, requests, trial, uploads


def predict_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming prediction service and return one response per request."""
    workspace = folder.workspace_with_models(spark, data_dir)
    requests.serve(
        workspace, folder.stream(spark, data_dir, "predict_requests")
    ).awaitTermination()
    return requests.response_log(workspace).read()


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of successful requests, rejected requests and positive predictions."""
    workspace = folder.workspace_with_models(spark, data_dir)
    requests.watch_requests(
        workspace, folder.stream(spark, data_dir, "predict_requests")
    ).awaitTermination()
    return requests.request_health(workspace).read()


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of uploads, accepted lines and rejected lines per site."""
    workspace = Workspace.scratch(spark)
    uploads.follow_uploads(
        workspace, folder.stream(spark, data_dir, "csv_uploads")
    ).awaitTermination()
    return workspace.table(ACCOUNT).read()


def stream_patient_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update patient means incrementally from the recordings stream and return them in long format."""
    workspace = Workspace.scratch(spark)
    recordings = folder.stream(spark, data_dir, "recordings")
    patients.track_means(workspace, recordings).awaitTermination()
    return unpivot_patient_means(
        patients.current_means(workspace).read(), non_id_columns(recordings)
    )


def stream_patient_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest risk score from the default model."""
    workspace = folder.workspace_with_models(spark, data_dir, [LINEAR])
    patients.track_risks(
        workspace, folder.stream(spark, data_dir, "recordings")
    ).awaitTermination()
    return patients.current_risks(workspace).read()


def stream_trial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily confusion counts, accuracy and F1 for each trial model."""
    workspace = Workspace.scratch(spark)
    trial.track_trial(
        workspace, folder.stream(spark, data_dir, "trial_scores")
    ).awaitTermination()
    return trial.daily_metrics_table(workspace).read()
