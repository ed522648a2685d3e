"""Queries over the prediction request log."""

from pyspark.sql import DataFrame, SparkSession

from voxtriage.models.classifiers import LINEAR
from voxtriage.operators import serving
from voxtriage.operators.drift import weekly_drift
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.patients import diagnosed_patient_means
from voxtriage.plans.predict import predict
from voxtriage.queries import folder
from voxtriage.runtime import run_concurrently
from voxtriage.sources.model_tables import ModelTableFolder
from voxtriage.sources.requests import parse_requests


def _features_and_model_names(spark: SparkSession, data_dir: str) -> list[list[str]]:
    model_folder = ModelTableFolder(spark, data_dir)
    return run_concurrently(spark, [model_folder.features, model_folder.names])


def _load_checked_requests(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    return serving.with_request_status(
        folder.read_requests(spark, data_dir),
        *_features_and_model_names(spark, data_dir)
    )


def predict_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch prediction on the request log with the saved models and return the responses."""
    return predict(
        folder.workspace_with_models(spark, data_dir),
        folder.read_requests(spark, data_dir),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status, including the reason for any rejection."""
    statuses = _load_checked_requests(spark, data_dir).rows.select(
        "request_id", "status", "code", "model", "missing"
    )
    return serving.distinct_requests(statuses)


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed feature values of every well-formed request, in model input order."""
    parsed = parse_requests(
        folder.read_requests(spark, data_dir),
        ModelTableFolder(spark, data_dir).features(),
    )
    vectors = (
        parsed.where("well_formed")
        .carrying("request_id")
        .transform(serving.distinct_requests)
    )
    return vectors.cells().selectExpr(
        "request_id", "pos", "feature", "value as feature_value"
    )


def missing_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required features by caller, with first-seen and last-seen timestamps."""
    return serving.missing_feature_report(_load_checked_requests(spark, data_dir))


def request_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay valid requests through all saved models and count disagreements for each pair of models."""
    bundle = ModelTableFolder(spark, data_dir).load()
    valid_requests = serving.valid_requests(
        folder.read_requests(spark, data_dir), bundle.features, bundle.names
    )
    return serving.model_agreement(valid_requests, bundle.models)


def request_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request values outside each feature's range in the recordings, which can indicate incorrect units."""
    features, model_names = _features_and_model_names(spark, data_dir)
    valid_requests = serving.valid_requests(
        folder.read_requests(spark, data_dir), features, model_names
    )
    return serving.range_check(
        valid_requests,
        FeatureMatrix.from_wide(folder.recordings(spark, data_dir), features),
    )


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three feature contributions to the log-odds for each linear model prediction."""
    bundle = ModelTableFolder(spark, data_dir).load([LINEAR])
    valid_requests = serving.valid_requests(
        folder.read_requests(spark, data_dir), bundle.features, bundle.names
    )
    patients = diagnosed_patient_means(
        folder.recordings(spark, data_dir), bundle.features
    ).complete()
    return serving.top_feature_contributions(valid_requests, bundle.models, patients)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's weekly distribution drift in valid requests relative to the recordings."""
    features, model_names = _features_and_model_names(spark, data_dir)
    valid_requests = serving.valid_requests(
        folder.read_requests(spark, data_dir), features, model_names
    )
    return weekly_drift(
        valid_requests,
        FeatureMatrix.from_wide(folder.recordings(spark, data_dir), features),
    )
