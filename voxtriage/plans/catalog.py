"""List and import a workspace's features and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtriage.operators.importance import model_catalog
from voxtriage.sources.model_tables import ModelTableFolder
from voxtriage.sources.workspace import Workspace


def list_features(workspace: Workspace) -> DataFrame:
    """Return a single row listing the features required in a request, in model input order."""
    return workspace.scan_features().select(
        F.size("features").alias("feature_count"), "features"
    )


def list_models(workspace: Workspace) -> DataFrame:
    """Return one row per saved model, or an empty DataFrame if there are none."""
    return model_catalog(workspace.scan_models())


def import_models(workspace: Workspace, tables: str) -> DataFrame:
    """Validate and save the feature list and models from a model table folder, then return the updated catalog."""
    model_set = ModelTableFolder(workspace.spark, tables).load()
    workspace.save(model_set.features, model_set.models)
    return list_models(workspace)
