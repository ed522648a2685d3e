"""Queries for scoring patients and evaluating the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtriage.models.classifiers import LINEAR, MARGIN
from voxtriage.operators import scoring
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.metrics import classification_report
from voxtriage.operators.patients import all_patient_means
from voxtriage.operators.roc import binary_metrics
from voxtriage.plans.evaluate import evaluate, report
from voxtriage.plans.predict import screen_patients
from voxtriage.plans.preprocess import validation_patients
from voxtriage.plans.upkeep import recalibrate
from voxtriage.queries import folder
from voxtriage.sources.model_tables import ModelTableFolder
from voxtriage.study import LOGISTIC_REGRESSION


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models and return their validation metrics."""
    return evaluate(
        folder.workspace_with_models(spark, data_dir),
        folder.recordings(spark, data_dir),
    ).drop("place")


def evaluate_one_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate only the logistic regression model, loaded from its file, and return its classification report."""
    workspace = folder.workspace_with_models(spark, data_dir, [LINEAR])
    metrics = evaluate(
        workspace,
        folder.recordings(spark, data_dir),
        workspace.model_path(LOGISTIC_REGRESSION),
    )
    report_df = classification_report(metrics)
    return report_df.select(
        "row_name", "model", "precision_score", "recall_score", "f1_score", "support"
    )


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the evaluation report tables and return the final model comparison."""
    return report(
        folder.workspace_with_models(spark, data_dir),
        folder.recordings(spark, data_dir),
    )


def score_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's predicted probability for every patient."""
    return screen_patients(
        folder.workspace_with_models(spark, data_dir),
        folder.recordings(spark, data_dir),
    )


def score_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score individual recordings and summarize their agreement per patient."""
    bundle = ModelTableFolder(spark, data_dir).load()
    recordings = FeatureMatrix.from_wide(
        folder.recordings(spark, data_dir), bundle.features, ["id"]
    )
    return scoring.recording_agreement(
        scoring.score_all(recordings.where("id is not null").complete(), bundle.models)
    )


def decision_score_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive probabilities for models that only output a decision score."""
    bundle = ModelTableFolder(spark, data_dir).load([MARGIN])
    patients = all_patient_means(folder.recordings(spark, data_dir), bundle.features)
    return scoring.predict_from_decision_scores(patients.complete(), bundle.models)


def missed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation patients with a false negative, the most harmful error, from any saved model."""
    bundle = ModelTableFolder(spark, data_dir).load()
    patients = validation_patients(folder.recordings(spark, data_dir), bundle.features)
    return scoring.false_negative_patients(patients.complete(), bundle.models)


def metrics_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's validation metrics by gender."""
    bundle = ModelTableFolder(spark, data_dir).load()
    patients = validation_patients(
        folder.recordings(spark, data_dir),
        list(dict.fromkeys([*bundle.features, "gender"])),
    )
    gender = patients.value_of("gender")
    patients_with_gender = patients.where(gender.isin(0.0, 1.0)).with_column(
        "gender", gender.cast("int")
    )
    scored = scoring.score_all(
        patients_with_gender.select(bundle.features).complete(), bundle.models
    )
    return binary_metrics(
        scored.withColumnRenamed("probability", "score"), ["model", "gender"]
    ).select(
        "model",
        "gender",
        F.col("n_rows").alias("n_patients"),
        "accuracy",
        "sensitivity",
        "specificity",
        "roc_auc",
    )


def recalibrate_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's validation probabilities before and after recalibration to the current cohort."""
    return recalibrate(
        folder.workspace_with_models(spark, data_dir),
        folder.recordings(spark, data_dir),
    )
