"""Linear and tree representations of fitted classifiers, whether trained here or imported from tables.

Scoring, serving and explanation depend only on these classes. Models are small and don't grow with the data, so they
are serialized to tasks with the query plan; ``MAX_MODEL_NODES`` and ``MAX_SET_NODES`` enforce the size limits.
Each model stores its own ordered feature list and training settings.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from voxtriage.errors import InvalidInput
from voxtriage.functions.arrays import sigmoid
from voxtriage.study import TEST_SIZE

# A linear model outputs a probability. A margin model outputs a decision score, to which the logistic link is applied.
LINEAR, MARGIN = "linear", "margin"

# A forest averages leaf probabilities; boosted trees sum log-odds.
FOREST, BOOSTED = "forest", "boosted"

# Node limits per model (about 110 MB, never exceeded by a forest trained with default options) and per model set.
MAX_MODEL_NODES = 2_000_000
MAX_SET_NODES = 4 * MAX_MODEL_NODES

SETTINGS_SCHEMA = (
    "test_size double, seed int, class_weight string, loss_weight double, max_iterations int, eval_metric string,"
    " max_depth int, max_bins int, n_training long, n_resampled long"
)


@dataclass(frozen=True)
class Settings:
    """Training settings of a model. Fields are None if unknown or not applicable.

    ``n_training`` is the number of training patients and ``n_resampled`` is the row count after oversampling.
    """

    test_size: float | None = None
    seed: int | None = None
    class_weight: str | None = None
    loss_weight: float | None = None
    max_iterations: int | None = None
    eval_metric: str | None = None
    max_depth: int | None = None
    max_bins: int | None = None
    n_training: int | None = None
    n_resampled: int | None = None


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier whose score is the intercept plus the weighted sum of its inputs.

    Each input is the raw feature value, or ``(value - offset) * scale`` if the model uses feature scaling.
    """

    name: str
    kind: str
    features: Sequence[str]
    intercept: float
    weights: Sequence[float]
    offsets: Sequence[float] | None = None
    scales: Sequence[float] | None = None
    settings: Settings = Settings()

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients with respect to the unscaled features."""
        return np.multiply(self.weights, self.scales or 1.0)

    @property
    def origin(self) -> np.ndarray:
        """The feature values at which the score equals the intercept."""
        return np.array(self.offsets or [0.0] * len(self.features))

    def used_positions(self) -> np.ndarray:
        return np.flatnonzero(self.slopes)

    def link(self, total: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + total)


class Nodes(NamedTuple):
    """The nodes of all trees as parallel arrays. A row goes ``left`` if its value is at most ``threshold``.

    ``feature`` indexes the model's features, and ``left`` and ``right`` index these arrays; all three are -1 at a
    leaf. ``gain`` is a split's weighted impurity decrease and ``cover`` is the amount of training data that reached
    the node.
    """

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray

    @staticmethod
    def from_table(table: pa.Table) -> "Nodes":
        """Build the arrays from unordered rows that reference children by per-tree ``node`` id, where 0 is the root."""
        node_ids = table["node"].to_numpy()
        order = np.lexsort((node_ids, node_ids != 0, table["tree"].to_numpy()))
        nodes = Nodes(*(table[name].to_numpy()[order] for name in Nodes._fields))
        tree_ids = nodes.tree.tolist()
        position_by_key = {
            key: pos for pos, key in enumerate(zip(tree_ids, node_ids[order].tolist()))
        }
        left, right = (
            np.where(
                nodes.feature < 0,
                -1,
                [
                    position_by_key.get(key, -1)
                    for key in zip(tree_ids, children.tolist())
                ],
            )
            for children in (nodes.left, nodes.right)
        )
        if (np.minimum(left, right)[nodes.feature >= 0] < 0).any():
            raise InvalidInput("A tree has a split whose child is not among its nodes.")
        return nodes._replace(left=left, right=right)


@dataclass(frozen=True, eq=False)
class StoredTrees:
    """Tree ensemble whose nodes are stored under model key ``node_key`` in the Parquet table at ``node_table``.

    This is enough to copy, list and inspect it with Spark. Only scoring and explanation need the nodes in memory.
    """

    name: str
    kind: str
    features: Sequence[str]
    intercept: float
    node_table: str
    node_key: str
    settings: Settings = Settings()


@dataclass(frozen=True, eq=False)
class TreeModel(StoredTrees):
    nodes: Nodes = field(kw_only=True)

    @cached_property
    def roots(self) -> np.ndarray:
        return np.unique(self.nodes.tree, return_index=True)[1]

    def used_positions(self) -> np.ndarray:
        return np.unique(self.nodes.feature[self.nodes.feature >= 0])

    def link(self, total: np.ndarray) -> np.ndarray:
        """Convert a sum of leaf values to a probability."""
        return (
            total / len(self.roots)
            if self.kind == FOREST
            else sigmoid(self.intercept + total)
        )


Model = LinearModel | TreeModel
StoredModel = LinearModel | StoredTrees


@dataclass(frozen=True)
class ModelSet:
    """A feature list and models sorted by name. Models from an earlier feature selection may use other features."""

    features: Sequence[str]
    models: Sequence[Model]

    def __post_init__(self):
        if (
            sum(len(model.nodes.tree) for model in self.of_kind(FOREST, BOOSTED))
            > MAX_SET_NODES
        ):
            raise InvalidInput(
                f"The models have more than {MAX_SET_NODES} nodes, too many to send to tasks together."
            )

    @property
    def inputs(self) -> list[str]:
        """The distinct input features across all models, or ``features`` if there are no models."""
        return list(
            dict.fromkeys(
                feature for model in self.models for feature in model.features
            )
            or self.features
        )

    @property
    def names(self) -> list[str]:
        return [model.name for model in self.models]

    @property
    def test_size(self) -> float:
        """The fraction of patients held out from every model. Holdout sets are nested, so this is the minimum."""
        return min(
            (model.settings.test_size or TEST_SIZE for model in self.models),
            default=TEST_SIZE,
        )

    def of_kind(self, *kinds: str) -> list[Model]:
        return [model for model in self.models if model.kind in kinds]

    def get(self, name: str) -> Model | None:
        return next((model for model in self.models if model.name == name), None)
