"""Queries for evaluating candidate models from their field trial scores."""

from pyspark.sql import DataFrame, SparkSession

from voxtriage.operators import comparison, metrics, roc
from voxtriage.plans.evaluate import rank_trial_models
from voxtriage.queries import folder
from voxtriage.sources.workspace import Workspace


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.table(spark, data_dir, "trial_scores").where(
        metrics.is_valid_score_row()
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class for each model."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_load_valid_scores(spark, data_dir))
    )


def accuracy_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, positive-class F1 and the number of skipped rows for each model."""
    model_metrics = metrics.with_classification_metrics(
        metrics.confusion_counts(folder.table(spark, data_dir, "trial_scores"))
    )
    return metrics.round_headline_metrics(
        model_metrics.where("n_rows > 0").select(
            "model", "n_rows", "n_skipped", "accuracy", "f1"
        )
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, along with their averages."""
    return metrics.classification_report(
        metrics.confusion_counts(_load_valid_scores(spark, data_dir))
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed positive rate."""
    return metrics.calibration_table(_load_valid_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC for each model."""
    return roc.binary_metrics(_load_valid_scores(spark, data_dir)).select(
        "model", "n_positive", "n_negative", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC to within 0.002, for score logs too large to rank."""
    return roc.approximate_auc(_load_valid_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return roc.roc_curve(_load_valid_scores(spark, data_dir))


def screening_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold with at least 95% sensitivity and report its false positives."""
    return roc.screening_threshold(_load_valid_scores(spark, data_dir))


def metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy, F1 and ROC-AUC across models, including the gap to the best value of each metric."""
    return metrics.metric_comparison(
        metrics.round_headline_metrics(
            roc.binary_metrics(_load_valid_scores(spark, data_dir))
        )
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranking of the models by ROC-AUC."""
    return rank_trial_models(
        Workspace.scratch(spark), folder.table(spark, data_dir, "trial_scores")
    )


def patient_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics on each patient's mean score, so that frequently scored patients don't dominate."""
    model_metrics = metrics.round_headline_metrics(
        roc.binary_metrics(
            metrics.average_scores_by_patient(_load_valid_scores(spark, data_dir))
        )
    )
    return model_metrics.selectExpr(
        "model", "n_rows as n_patients", *metrics.HEADLINE_METRICS
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's patient-level ROC-AUC, to quantify sampling noise."""
    return roc.bootstrap_auc(
        metrics.average_scores_by_patient(_load_valid_scores(spark, data_dir))
    ).withColumnRenamed("n_rows", "n_patients")


def paired_auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether pairs of models differ significantly in ROC-AUC on the patients scored by both."""
    return comparison.paired_auc_difference(
        metrics.average_scores_by_patient(_load_valid_scores(spark, data_dir))
    )
