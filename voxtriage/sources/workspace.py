"""The workspace directory where jobs share their outputs.

feature_names.json           the ordered features selected by the latest training run
models/<name>.model.json     one file per model, with its own features and settings
models/nodes/<token>/        the tree nodes referenced by a model file, as Parquet
tables/<name>/               Parquet or JSON outputs, see ``Table``
streams/<name>/              streaming checkpoints
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, fields
from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtriage.errors import ArtifactMissing
from voxtriage.models.classifiers import (
    SETTINGS_SCHEMA,
    LinearModel,
    Model,
    ModelSet,
    Settings,
    StoredModel,
    StoredTrees,
)
from voxtriage.runtime import run_concurrently, scratch_folder, create_local_dataframe
from voxtriage.sources import files
from voxtriage.sources.model_tables import (
    SCHEMAS,
    ModelTables,
    load_model_set,
    read_nodes,
    ready_to_score,
)
from voxtriage.sources.tables import Table

MODEL_SUFFIX = ".model.json"

_MODEL_FILE_SCHEMA = f"kind string, features array<string>, weights array<double>, settings struct<{SETTINGS_SCHEMA}>"


def _read_stored_model(spark: SparkSession, path: str) -> StoredModel:
    if not files.is_file(spark, path):
        raise ArtifactMissing(f"No model is saved at {path}. Train or import it first.")
    folder, _, file_name = path.rpartition("/")
    name = unquote(file_name.removesuffix(MODEL_SUFFIX))
    content = json.loads(files.read_text(spark, path))
    content["settings"] = Settings(**content["settings"])
    if "weights" in content:
        return LinearModel(name, **content)
    return StoredTrees(
        name, **content | {"node_table": f"{folder or '.'}/{content['node_table']}"}
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model, deriving its name from the file name."""
    return ready_to_score(spark, _read_stored_model(spark, path))


def scan_models(spark: SparkSession, paths: Sequence[str]) -> ModelTables:
    """Return DataFrames that read the given model files in place."""
    models_by_path = {path: _read_stored_model(spark, path) for path in paths}
    reader = spark.read.schema(_MODEL_FILE_SCHEMA)
    models_df = reduce(
        DataFrame.unionByName,
        [
            reader.json(path).withColumn("model", F.lit(model.name))
            for path, model in models_by_path.items()
        ],
        create_local_dataframe(spark, [], f"model string, {_MODEL_FILE_SCHEMA}"),
    )
    nodes_df = reduce(
        DataFrame.unionByName,
        [
            read_nodes(spark, model)
            for model in models_by_path.values()
            if isinstance(model, StoredTrees)
        ],
        create_local_dataframe(spark, [], SCHEMAS["tree_nodes"]),
    )
    weights_df = models_df.select(
        "model",
        F.inline(F.arrays_zip("features", "weights")).alias("feature", "weight"),
    )
    return ModelTables(models_df.drop("weights"), weights_df, nodes_df)


class Workspace:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.feature_path = f"{self.path}/feature_names.json"

    @staticmethod
    def scratch(spark: SparkSession) -> "Workspace":
        """Create an empty workspace under the cluster's shared directory."""
        return Workspace(spark, scratch_folder(spark, "workspace"))

    def table(
        self, name: str, keys: Sequence[str] = (), file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, f"{self.path}/tables/{name}", keys, file_format)

    def publish(self, **dataframes: DataFrame) -> dict[str, DataFrame]:
        """Replace several tables concurrently and return the written DataFrames by table name."""
        writes = [
            partial(self.table(name).replace, df) for name, df in dataframes.items()
        ]
        return dict(zip(dataframes, run_concurrently(self.spark, writes)))

    def stream_path(self, name: str) -> str:
        return f"{self.path}/streams/{name}"

    def has_features(self) -> bool:
        return files.is_file(self.spark, self.feature_path)

    def _saved_feature_path(self) -> str:
        if not self.has_features():
            raise ArtifactMissing(
                f"No feature list is saved at {self.feature_path}. Run preprocessing first."
            )
        return self.feature_path

    def save_features(self, features: Sequence[str]) -> None:
        self.save(features, [])

    def load_features(self) -> list[str]:
        return json.loads(files.read_text(self.spark, self._saved_feature_path()))

    def scan_features(self) -> DataFrame:
        """Read the saved feature list as a single row with a ``features`` array column."""
        raw_df = self.spark.read.text(self._saved_feature_path(), wholetext=True)
        return raw_df.select(F.from_json("value", "array<string>").alias("features"))

    def model_path(self, name: str) -> str:
        # Spark ignores files whose names begin with a dot or an underscore.
        encoded_name = re.sub(
            "^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe="")
        )
        return f"{self.path}/models/{encoded_name}{MODEL_SUFFIX}"

    def model_names(self) -> list[str]:
        """Return the sorted names of the saved models, ignoring unrelated files and a missing directory."""
        entries = files.list_directory(self.spark, f"{self.path}/models")
        names = [
            unquote(entry.removesuffix(MODEL_SUFFIX))
            for entry in entries
            if entry.endswith(MODEL_SUFFIX)
        ]
        return sorted(
            name for name in names if files.is_file(self.spark, self.model_path(name))
        )

    def _model_file(self, model: StoredModel) -> str:
        """Serialize a model to JSON, first copying any tree nodes to a new, unreferenced directory."""
        model_class = LinearModel if isinstance(model, LinearModel) else StoredTrees
        content = {
            field.name: getattr(model, field.name)
            for field in fields(model_class)
            if field.name != "name"
        }
        if model_class is StoredTrees:
            content |= {
                "node_table": f"nodes/{uuid.uuid4().hex}",
                "node_key": model.name,
            }
            read_nodes(self.spark, model).write.save(
                f"{self.path}/models/{content['node_table']}", "parquet"
            )
        return json.dumps(content, default=asdict)

    def save(
        self, features: Sequence[str] | None, models: Sequence[StoredModel]
    ) -> None:
        """Save the models, overwriting any with the same name, then the feature list if provided.

        No changes become visible until all files have been written.
        """
        serialized_models = run_concurrently(
            self.spark, [partial(self._model_file, model) for model in models]
        )
        text_by_path = {
            self.model_path(model.name): text
            for model, text in zip(models, serialized_models)
        }
        if features is not None:
            text_by_path[self.feature_path] = json.dumps(list(features))
        files.write_texts_atomically(self.spark, text_by_path)

    def save_model(self, model: StoredModel) -> None:
        self.save(None, [model])

    def load_model(self, name: str) -> Model:
        return load_model(self.spark, self.model_path(name))

    def load(self, names: Sequence[str] | None = None) -> ModelSet:
        """Load the feature list and saved models, optionally filtered by ``names``. Unknown names are ignored."""
        paths = [
            self.model_path(name)
            for name in self.model_names()
            if names is None or name in names
        ]
        return load_model_set(
            self.spark,
            self.load_features(),
            [_read_stored_model(self.spark, path) for path in paths],
        )

    def scan_models(self) -> ModelTables:
        return scan_models(
            self.spark, [self.model_path(name) for name in self.model_names()]
        )
