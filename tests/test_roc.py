import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from voxtriage.operators import roc
from voxtriage.operators.ranking import with_slice
from voxtriage.queries import trial


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so small shuffles keep eight partitions and groups are split as they would be at scale."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    labels = (rng.random(1500) < 0.7).astype(int)
    base_scores = by_hand.sigmoid(labels + rng.normal(size=len(labels)))
    scores_by_model = {
        "smooth": base_scores,
        "tied": base_scores.round(1),
        "crowded": 0.6 + base_scores * 1e-9,
        "extreme": base_scores**200,
    }
    return pd.concat(
        pd.DataFrame({"model": name, "class": labels, "score": score})
        for name, score in scores_by_model.items()
    )


def _exact_aucs(scores: pd.DataFrame) -> dict[str, float]:
    return {
        model: by_hand.auc(group["class"], group.score)
        for model, group in scores.groupby("model")
    }


def test_auc_is_exact_across_slices(spark, scores, many_slices):
    actual = (
        roc.binary_metrics(spark.createDataFrame(scores))
        .select("model", "roc_auc")
        .collect()
    )
    assert dict(actual) == pytest.approx(_exact_aucs(scores), abs=1e-12)


def test_roc_curve_is_exact_across_slices(spark, scores, many_slices):
    curve = roc.roc_curve(spark.createDataFrame(scores)).toPandas()
    assert len(curve) == len(scores.drop_duplicates(["model", "score"]))
    for model, group in scores.groupby("model"):
        points = curve[curve.model == model]
        predicted_positive = (
            group.score.to_numpy() >= points.threshold.to_numpy()[:, None]
        )
        np.testing.assert_array_equal(
            points.tp, predicted_positive @ group["class"].to_numpy()
        )
        np.testing.assert_array_equal(
            points.fp, predicted_positive @ (1 - group["class"].to_numpy())
        )


def test_slices_are_balanced_for_single_model_with_clustered_scores(spark, many_slices):
    scores_df = spark.range(80_000).selectExpr(
        "'only' as model", "0.5D + id * 1e-15D as score"
    )
    slice_sizes = [
        row["count"]
        for row in with_slice(scores_df, ["model"], F.col("score"))
        .groupBy("slice")
        .count()
        .collect()
    ]
    assert len(slice_sizes) == 8 and max(slice_sizes) < 15_000


def test_approximate_auc_is_within_tolerance_across_score_distributions(
    spark, scores, monkeypatch
):
    monkeypatch.delattr(roc, "with_slice")
    actual = (
        roc.approximate_auc(spark.createDataFrame(scores))
        .select("model", "roc_auc")
        .collect()
    )
    assert len(actual) == 4
    assert dict(actual) == pytest.approx(_exact_aucs(scores), abs=0.002)


def test_approximate_auc_rebins_nested_score_clusters(spark):
    clustered_rows = [("m", i // 50, 0.5 + i * 1e-15) for i in range(100)]
    scores_df = spark.createDataFrame(
        [*clustered_rows, ("m", 1, 0.5 + 1e-9), ("m", 1, 0.501)],
        ["model", "class", "score"],
    )
    assert roc.approximate_auc(scores_df).first().roc_auc == pytest.approx(1, abs=0.002)


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approximate_auc_is_within_tolerance_for_trial_models(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates, exact = (
        sorted(query(spark, data_dir).collect())
        for query in (trial.approx_roc_auc, trial.roc_auc)
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row.roc_auc for row in estimates] == pytest.approx(
        [row.roc_auc for row in exact], abs=0.002
    )


def test_screening_threshold_accepts_sensitivity_equal_to_target(spark):
    rows = [("m", 1, i / 100) for i in range(1, 21)] + [("m", 0, 0.02), ("m", 0, 0.01)]
    actual = roc.screening_threshold(
        spark.createDataFrame(rows, "model string, class int, score double")
    )
    assert actual.collect() == [("m", 0.02, 19, 1, 0.95, 0.5)]


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_auc_interval_matches_stratified_patient_bootstrap(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rng = np.random.default_rng(5)
    actual = {
        row.model: row
        for row in trial.bootstrap_auc_interval(spark, data_dir).collect()
    }
    trial_scores = by_hand.table(data_dir, "trial_scores")
    means = (
        trial_scores[
            trial_scores["class"].isin([0, 1]) & trial_scores.score.between(0, 1)
        ]
        .groupby(["model", "id"])[["class", "score"]]
        .mean()
    )
    for model, patients in means.round(12).groupby("model"):
        scores_by_class = [
            patients.score[patients["class"] == label].to_numpy() for label in (0, 1)
        ]
        if min(map(len, scores_by_class)) < 20:
            assert model not in actual
            continue
        labels, row = (
            np.repeat([0, 1], [len(stratum) for stratum in scores_by_class]),
            actual[model],
        )
        resamples = [
            np.concatenate(
                [rng.choice(stratum, len(stratum)) for stratum in scores_by_class]
            )
            for _ in range(1500)
        ]
        low, high = np.quantile(
            [by_hand.auc(labels, sample) for sample in resamples], [0.025, 0.975]
        )
        assert row.n_patients == len(labels)
        assert row.roc_auc == pytest.approx(
            by_hand.auc(labels, np.concatenate(scores_by_class)), abs=1e-12
        )
        assert (row.auc_low, row.auc_high) == pytest.approx(
            (low, high), abs=0.001 + (high - low) / 10
        )
