"""Tests for physical plan properties that determine performance at scale."""

import re
import shutil

import pytest
from pyspark.sql import DataFrame

from voxtriage.errors import InvalidInput
from voxtriage.operators.patients import diagnosed_patient_means, patient_labels
from voxtriage.plans.preprocess import validation_patients
from voxtriage.queries import evaluation, folder, requests, selection, trial, uploads
from voxtriage.runtime import CHECKPOINT_SETTING, materialize, shared_folder


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def _parse_scanned_columns(formatted_plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: struct<(.*)>", formatted_plan)
    ]


def test_splitting_reads_only_id_and_class(spark, small_dir, plan_of):
    assert _parse_scanned_columns(
        plan_of(patient_labels(folder.recordings(spark, small_dir)), "formatted")
    ) == [["id", "class"]]


def test_each_feature_is_scanned_once_with_vectorized_reader(spark, small_dir, plan_of):
    recordings = folder.recordings(spark, small_dir)
    plan = plan_of(diagnosed_patient_means(recordings).rows, "formatted")
    assert [
        name for scan in _parse_scanned_columns(plan) for name in scan[1:-1]
    ] == recordings.columns[1:-1]
    assert "Batched: false" not in plan


def test_evaluation_filters_and_aggregates_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        validation_patients(folder.recordings(spark, small_dir), ["ppe", "dfa"]).rows
    )
    _, before_shuffle = plan.split("Exchange")
    assert "partial_avg" in before_shuffle and "md5" in before_shuffle


def test_scaling_reuses_aggregation_exchange(spark, odd_dir, plan_of):
    scaled_df = selection.minmax_scale(spark, odd_dir)
    scaled_df.collect()
    assert "ReusedExchange" in plan_of(scaled_df)


def test_well_partitioned_log_is_parsed_once_without_shuffling_bodies(
    spark, odd_dir, tmp_path, plan_of
):
    requests_df = folder.table(spark, odd_dir, "predict_requests").repartition(
        spark.sparkContext.defaultParallelism
    )
    requests_df.write.parquet(str(tmp_path / "predict_requests.parquet"))
    for name in ("feature_list", "saved_models"):
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path)
    plan = plan_of(requests.validate_requests(spark, str(tmp_path)))
    after_shuffle, _ = plan.split("Exchange")
    assert "body" not in after_shuffle
    assert plan.count("from_json(StructField(model") == 1


@pytest.mark.parametrize(
    "query",
    [
        uploads.align_to_feature_list,
        uploads.infer_csv_schema,
        selection.chi2_scores,
        evaluation.decision_score_fallback,
        requests.validate_requests,
        requests.request_range_check,
        requests.explain_requests,
        trial.roc_auc,
        trial.roc_curve,
        trial.patient_level_metrics,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, plan_of, query
):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(query(spark, small_dir)),
    )


def test_materialize_checkpoints_to_shared_folder(spark):
    materialize(spark.range(3))
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch, master):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(InvalidInput, match=CHECKPOINT_SETTING):
        shared_folder(spark)
