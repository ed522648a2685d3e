"""Tabular model format, used to exchange models with other tools and to inspect them with SQL.

``saved_models`` has one row per model, ``model_weights`` one per linear model and feature, and ``tree_nodes``
one per node. ``feature_list`` defines the input feature order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.models.classifiers import (
    LINEAR,
    MARGIN,
    MAX_MODEL_NODES,
    LinearModel,
    Model,
    ModelSet,
    Nodes,
    StoredModel,
    StoredTrees,
    TreeModel,
)
from voxtriage.runtime import run_concurrently

SCHEMAS = {
    "feature_list": "feature string, pos long",
    "saved_models": "model string, kind string, intercept double",
    "model_weights": "model string, feature string, weight double",
    "tree_nodes": "model string, tree long, node long, is_leaf boolean, feature string, threshold double,"
    " left_node long, right_node long, leaf_value double, gain double, cover long",
}

LINEAR_KINDS = (LINEAR, MARGIN)


def _collect_model_parameters(table: DataFrame) -> pa.Table:
    """Collect model parameters to the driver with a bounded read, raising if they exceed ``MAX_MODEL_NODES`` rows."""
    rows = table.limit(MAX_MODEL_NODES + 1).toArrow()
    if len(rows) > MAX_MODEL_NODES:
        raise InvalidInput(
            f"A model has more than {MAX_MODEL_NODES} rows, too many to send to tasks."
        )
    return rows


def read_nodes(spark: SparkSession, trees: StoredTrees) -> DataFrame:
    """Read a model's ``tree_nodes`` rows, with the ``model`` column set to its current name."""
    nodes_df = spark.read.schema(SCHEMAS["tree_nodes"]).parquet(trees.node_table)
    return nodes_df.where(F.col("model") == trees.node_key).withColumn(
        "model", F.lit(trees.name)
    )


def ready_to_score(spark: SparkSession, model: StoredModel) -> Model:
    """Return an in-memory model that tasks can score with, loading its tree nodes if needed."""
    if isinstance(model, Model):
        return model
    rows = _collect_model_parameters(read_nodes(spark, model))
    feature_index = pc.if_else(
        rows["is_leaf"],
        -1,
        pc.index_in(rows["feature"], pa.array(model.features, pa.string())),
    )
    renamed = rows.rename_columns(
        {"left_node": "left", "right_node": "right", "leaf_value": "value"}
    )
    nodes = Nodes.from_table(
        renamed.drop_columns("feature").append_column("feature", feature_index)
    )
    return TreeModel(**vars(model), nodes=nodes)


def load_model_set(
    spark: SparkSession, features: Sequence[str], models: Sequence[StoredModel]
) -> ModelSet:
    return ModelSet(
        features,
        run_concurrently(
            spark, [partial(ready_to_score, spark, model) for model in models]
        ),
    )


@dataclass(frozen=True)
class ModelTables:
    """DataFrames over stored models. ``saved_models`` also includes each model's ordered ``features``."""

    saved_models: DataFrame
    model_weights: DataFrame
    tree_nodes: DataFrame


class ModelTableFolder:
    """A directory containing the four model tables as ``<name>.parquet``. Each table is read only when needed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def tables(self) -> ModelTables:
        features_df = self._read("feature_list").agg(
            F.sort_array(F.collect_list(F.struct("pos", "feature")))["feature"]
        )
        models_df = self._read("saved_models").withColumn(
            "features", features_df.scalar()
        )
        return ModelTables(
            models_df, self._read("model_weights"), self._read("tree_nodes")
        )

    def features(self) -> list[str]:
        return (
            _collect_model_parameters(self._read("feature_list"))
            .sort_by("pos")["feature"]
            .to_pylist()
        )

    def names(self) -> list[str]:
        return sorted(
            _collect_model_parameters(self._read("saved_models"))["model"].to_pylist()
        )

    def stored(
        self, kinds: Sequence[str] | None = None
    ) -> tuple[list[str], list[StoredModel]]:
        """Return the feature list and stored models, optionally filtered by ``kinds``, without reading tree nodes."""
        reads = [
            partial(_collect_model_parameters, self._read(name))
            for name in ("saved_models", "model_weights")
        ]
        features, model_rows, weight_rows = run_concurrently(
            self.spark, [self.features, *reads]
        )
        weights = {
            (row["model"], row["feature"]): row["weight"]
            for row in weight_rows.to_pylist()
        }

        def build_stored_model(model: str, kind: str, intercept: float) -> StoredModel:
            if kind in LINEAR_KINDS:
                return LinearModel(
                    model,
                    kind,
                    features,
                    intercept,
                    [weights[model, name] for name in features],
                )
            return StoredTrees(
                model,
                kind,
                features,
                intercept,
                f"{self.path}/tree_nodes.parquet",
                model,
            )

        selected_rows = [
            row
            for row in model_rows.sort_by("model").to_pylist()
            if kinds is None or row["kind"] in kinds
        ]
        return features, [build_stored_model(**row) for row in selected_rows]

    def load(self, kinds: Sequence[str] | None = None) -> ModelSet:
        """Load the models for scoring, optionally filtered by ``kinds``."""
        return load_model_set(self.spark, *self.stored(kinds))
