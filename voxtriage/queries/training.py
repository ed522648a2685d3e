"""Queries that train new models."""

from pyspark.sql import DataFrame, SparkSession

from voxtriage.operators.importance import feature_importance, top_features
from voxtriage.operators.scoring import score_all
from voxtriage.operators.shapley import shapley_values
from voxtriage.plans import model_studies, upkeep
from voxtriage.plans.evaluate import overfitting_check
from voxtriage.plans.predict import predict
from voxtriage.plans.preprocess import split_patients
from voxtriage.plans.report import report_models
from voxtriage.plans.train import TrainingRun, retrain, train
from voxtriage.queries import folder
from voxtriage.runtime import create_local_dataframe
from voxtriage.sources.model_tables import ModelTableFolder
from voxtriage.sources.workspace import Workspace
from voxtriage.study import GRADIENT_BOOSTING, LOGISTIC_REGRESSION, RANDOM_FOREST


def _run_training(spark: SparkSession, data_dir: str, **options) -> TrainingRun:
    return train(
        Workspace.scratch(spark), folder.recordings(spark, data_dir), **options
    )


def _run_retraining(spark: SparkSession, data_dir: str, **options) -> TrainingRun:
    return retrain(
        folder.workspace_with_features(spark, data_dir),
        folder.recordings(spark, data_dir),
        **options
    )


def _score_validation_set(run: TrainingRun) -> DataFrame:
    return score_all(run.split.validation, run.trained.models)


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with default settings and score the validation set with the three saved models."""
    return _score_validation_set(_run_training(spark, data_dir))


def train_one_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train only the logistic regression, using 20 features and a 25% validation split."""
    run = _run_training(
        spark, data_dir, model=LOGISTIC_REGRESSION, k_features=20, test_size=0.25
    )
    return _score_validation_set(run).select(
        "id", "model", "class", "probability", "prediction"
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced logistic regression on the saved feature list and return its coefficients."""
    [model] = _run_retraining(spark, data_dir, model=LOGISTIC_REGRESSION).trained.models
    terms = zip(
        ["(intercept)", *model.features],
        range(-1, len(model.features)),
        [model.intercept, *model.weights],
    )
    return create_local_dataframe(
        spark, terms, "term string, pos int, coefficient double"
    )


def train_scaled_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on scaled features and return validation probabilities.

    Scaling lets features with small magnitudes contribute to the model.
    """
    run = _run_retraining(spark, data_dir, model=LOGISTIC_REGRESSION, scaled=True)
    return _score_validation_set(run).drop("model", "prediction")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the saved feature list and score the validation set."""
    return _score_validation_set(
        _run_retraining(spark, data_dir, model=RANDOM_FOREST)
    ).drop("model")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on the saved feature list and score the validation set."""
    return _score_validation_set(
        _run_retraining(spark, data_dir, model=GRADIENT_BOOSTING)
    ).drop("model")


def trained_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models and rank the selected features by importance for each model."""
    workspace = Workspace.scratch(spark)
    trained = train(workspace, folder.recordings(spark, data_dir)).trained
    return top_features(
        feature_importance(workspace.scan_models()), len(trained.features)
    )


def trained_model_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models and compute Shapley values for each validation patient's predicted probabilities."""
    run = _run_training(spark, data_dir)
    return shapley_values(run.split.validation, run.trained.models).drop("pos", "value")


def train_then_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, then check the saved models for overfitting using the gap between training and validation ROC-AUC."""
    workspace = Workspace.scratch(spark)
    recordings = folder.recordings(spark, data_dir)
    train(workspace, recordings)
    return overfitting_check(workspace, recordings)


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain all three models on the saved feature list and use them to score the request log."""
    workspace = folder.workspace_with_features(spark, data_dir)
    retrain(workspace, folder.recordings(spark, data_dir))
    responses = predict(workspace, folder.read_requests(spark, data_dir))
    return responses.select(
        "request_id", "status", "model", "probability_positive", "prediction"
    )


def feature_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for 5 to 50 selected features, to help choose the feature count."""
    return model_studies.feature_count_sweep(folder.recordings(spark, data_dir))


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's out-of-fold probability from a cross-validated logistic regression."""
    workspace = folder.workspace_with_features(spark, data_dir)
    return model_studies.cross_validate(workspace, folder.recordings(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest and logistic regression at increasing training set sizes."""
    features = ModelTableFolder(spark, data_dir).features()
    return model_studies.learning_curve(
        split_patients(folder.recordings(spark, data_dir), features)
    )


def report_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three models and summarize their hyperparameters and training data from the saved artifacts."""
    workspace = Workspace.scratch(spark)
    train(workspace, folder.recordings(spark, data_dir))
    param_columns = "class_weight max_iterations n_trees eval_metric max_depth seed test_size".split()
    training_data_columns = ["features", "n_training", "n_resampled"]
    return report_models(workspace).select(
        "model", "display_name", *param_columns, *training_data_columns
    )


def promote_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the default model on newly selected features and promote it if it outperforms the saved model."""
    return upkeep.promote(
        folder.workspace_with_models(spark, data_dir),
        folder.recordings(spark, data_dir),
    )


def tune_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine model configurations using only training patients and report the best one's validation ROC-AUC."""
    return upkeep.tune(
        folder.workspace_with_features(spark, data_dir),
        folder.recordings(spark, data_dir),
    )
