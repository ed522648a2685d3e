"""Feature importance based on linear weights, tree gain or permutation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtriage.functions.columns import random_sort_key, name_at
from voxtriage.models.classifiers import Model
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.ranking import with_place
from voxtriage.operators.roc import binary_metrics
from voxtriage.operators.scoring import score_all
from voxtriage.runtime import spread
from voxtriage.sources.model_tables import LINEAR_KINDS, ModelTables
from voxtriage.study import MODEL_NAMES, MODEL_SEED

N_TOP_FEATURES = 20


def _gain_shares(nodes_df: DataFrame) -> DataFrame:
    """Compute the normalized gain per model and feature, averaged over the trees with positive gain."""
    splits_df = nodes_df.where("not is_leaf and gain > 0")
    share = F.col("gain") / F.sum("gain").over(Window.partitionBy("model", "tree"))
    totals_df = (
        splits_df.withColumn("share", share)
        .groupBy("model", "feature")
        .agg(F.sum("share").alias("share"))
    )
    # Shares sum to 1 within each tree, so their grand total is the number of trees with positive gain.
    n_trees = F.round(F.sum("share").over(Window.partitionBy("model")))
    return totals_df.select(
        "model", "feature", (F.col("share") / n_trees).alias("importance")
    )


def feature_importance(tables: ModelTables) -> DataFrame:
    """Return importance per model and feature: absolute weight for linear models, mean normalized gain for trees."""
    weights_df = tables.model_weights.selectExpr(
        "model", "feature", "abs(weight) as importance", "true as is_linear"
    )
    gains_df = _gain_shares(tables.tree_nodes).withColumn("is_linear", F.lit(False))
    return (
        tables.saved_models.withColumn("is_linear", F.col("kind").isin(*LINEAR_KINDS))
        .select("model", "is_linear", F.posexplode("features").alias("pos", "feature"))
        .join(weights_df.union(gains_df), ["model", "is_linear", "feature"], "left")
        .select(
            "model", "feature", "pos", F.zeroifnull("importance").alias("importance")
        )
    )


def top_features(
    importance_df: DataFrame, n: int = N_TOP_FEATURES, least: bool = False
) -> DataFrame:
    """Return each model's ``n`` most (or ``least``) important features, breaking ties by feature position."""
    window = Window.partitionBy("model").orderBy(
        F.asc("importance") if least else F.desc("importance"), "pos"
    )
    ranked_df = importance_df.select(
        "model", F.row_number().over(window).alias("place"), "feature", "importance"
    )
    return ranked_df.where(F.col("place") <= n)


def permutation_importance(
    patients: FeatureMatrix, models: Sequence[Model], seed: int = MODEL_SEED
) -> DataFrame:
    """Compute each model's ROC-AUC with each feature permuted, and the drop from the baseline.

    Unlike weights and gains, the drop is comparable across units and model types. Patients are ordered randomly
    and each takes its values from the next (a cyclic shift), so a single join covers all features.
    """
    shuffled = patients.transform(with_place, random_sort_key(seed)).materialize()
    previous_index = F.pmod(F.col("place") - 1, F.lit(max(shuffled.rows.count(), 1)))
    shifted_df = shuffled.rows.select(
        previous_index.alias("place"), F.col("values").alias("borrowed")
    )
    # Position -1 permutes no feature and provides the baseline.
    positions = F.explode(F.sequence(F.lit(-1), F.lit(len(patients.features) - 1)))
    permuted = F.transform(
        "values",
        lambda x, pos: F.when(pos == F.col("pos"), F.get("borrowed", pos)).otherwise(x),
    )
    pairs = shuffled.join(shifted_df, "place").materialize().transform(spread)
    scored_df = score_all(
        pairs.with_column("pos", positions)
        .with_column("values", permuted)
        .carrying("class", "pos"),
        models,
    )
    baseline_auc = F.first("roc_auc").over(Window.partitionBy("model").orderBy("pos"))
    return (
        binary_metrics(
            scored_df.withColumnRenamed("probability", "score"), ["model", "pos"]
        )
        .withColumn("auc_drop", baseline_auc - F.col("roc_auc"))
        .where("pos >= 0")
        .select(
            "model", name_at(patients.features).alias("feature"), "roc_auc", "auc_drop"
        )
    )


def model_catalog(tables: ModelTables) -> DataFrame:
    """Return each model's kind, its size and whether it is available for serving."""
    inputs_df = tables.tree_nodes.selectExpr(
        "model", "node", "if(is_leaf, null, feature) as feature"
    ).unionByName(
        tables.model_weights.where("weight != 0").select("model", "feature"),
        allowMissingColumns=True,
    )
    return (
        tables.saved_models.join(inputs_df, "model", "left")
        .groupBy("model", "kind")
        .agg(
            F.count_if(F.col("node") == 0).cast("int").alias("n_trees"),
            F.count_distinct("feature").cast("int").alias("n_features_used"),
        )
        .withColumn("servable", F.col("model").isin(*MODEL_NAMES))
    )
