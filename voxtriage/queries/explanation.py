"""Catalog and explainability queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession

from voxtriage.models.classifiers import BOOSTED, FOREST, LINEAR
from voxtriage.operators import importance, shapley
from voxtriage.plans import catalog
from voxtriage.plans.preprocess import validation_patients
from voxtriage.queries import folder
from voxtriage.sources.model_tables import ModelTableFolder


def _compute_shapley_values(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    bundle = ModelTableFolder(spark, data_dir).load(kinds)
    patients = validation_patients(folder.recordings(spark, data_dir), bundle.features)
    return shapley.shapley_values(patients.complete().materialize(), bundle.models)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features required in a request, in model input order."""
    return catalog.list_features(folder.workspace_with_features(spark, data_dir))


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved models and whether each is available for serving."""
    return catalog.list_models(folder.workspace_with_models(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's built-in importance for every feature in the feature list."""
    return importance.feature_importance(ModelTableFolder(spark, data_dir).tables())


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features of each saved model."""
    return importance.top_features(feature_importance(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's drop in validation ROC-AUC when a feature is permuted across patients."""
    bundle = ModelTableFolder(spark, data_dir).load()
    patients = validation_patients(folder.recordings(spark, data_dir), bundle.features)
    return importance.permutation_importance(patients.complete(), bundle.models)


def forest_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values of the forest models' probabilities for every validation patient."""
    return _compute_shapley_values(spark, data_dir, FOREST).drop("pos", "value")


def sampled_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Shapley values of the linear and boosted models for every validation patient."""
    return _compute_shapley_values(spark, data_dir, LINEAR, BOOSTED).drop(
        "pos", "value"
    )


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value in the forest models and report their direction of effect."""
    return shapley.shapley_summary(_compute_shapley_values(spark, data_dir, FOREST))
