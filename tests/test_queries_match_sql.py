"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pyarrow.compute as pc
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.odd_study import copy_with_transforms
from voxtriage.errors import VoxtriageError
from voxtriage.queries import (
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    exploration,
    exploration_sql,
    requests,
    requests_sql,
    selection,
    selection_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    trial,
    trial_sql,
    uploads,
    uploads_sql,
)

SQL_BY_QUERY = {
    uploads.ingest_csv_job: uploads_sql.INGEST_CSV_JOB,
    uploads.infer_csv_schema: uploads_sql.INFER_CSV_SCHEMA,
    uploads.align_to_feature_list: uploads_sql.ALIGN_TO_FEATURE_LIST,
    uploads.score_uploads: uploads_sql.SCORE_UPLOADS,
    uploads.upsert_patient_means: uploads_sql.UPSERT_PATIENT_MEANS,
    exploration.explore_job: exploration_sql.EXPLORE_JOB,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.class_distribution: exploration_sql.CLASS_DISTRIBUTION,
    exploration.correlation_heatmap: exploration_sql.CORRELATION_HEATMAP,
    exploration.patient_label_audit: exploration_sql.PATIENT_LABEL_AUDIT,
    exploration.patient_means: exploration_sql.PATIENT_MEANS,
    selection.preprocess_job: selection_sql.PREPROCESS_JOB,
    selection.preprocessing_funnel: selection_sql.PREPROCESSING_FUNNEL,
    selection.correlation_matrix: selection_sql.CORRELATION_MATRIX,
    selection.approx_correlated_pairs: selection_sql.APPROX_CORRELATED_PAIRS,
    selection.drop_correlated: selection_sql.DROP_CORRELATED,
    selection.drop_correlated_absolute: selection_sql.DROP_CORRELATED_ABSOLUTE,
    selection.minmax_scale: selection_sql.MINMAX_SCALE,
    selection.chi2_scores: selection_sql.CHI2_SCORES,
    selection.select_k_best: selection_sql.SELECT_K_BEST,
    selection.correlation_threshold_sweep: selection_sql.CORRELATION_THRESHOLD_SWEEP,
    selection.leak_free_selection: selection_sql.LEAK_FREE_SELECTION,
    selection.selection_stability: selection_sql.SELECTION_STABILITY,
    splits.train_validation_split: splits_sql.TRAIN_VALIDATION_SPLIT,
    splits.split_and_resample: splits_sql.SPLIT_AND_RESAMPLE,
    splits.balanced_class_weights: splits_sql.BALANCED_CLASS_WEIGHTS,
    evaluation.evaluate_job: evaluation_sql.EVALUATE_JOB,
    evaluation.evaluate_one_model_job: evaluation_sql.EVALUATE_ONE_MODEL_JOB,
    evaluation.report_job: evaluation_sql.REPORT_JOB,
    evaluation.score_patients: evaluation_sql.SCORE_PATIENTS,
    evaluation.score_recordings: evaluation_sql.SCORE_RECORDINGS,
    evaluation.decision_score_fallback: evaluation_sql.DECISION_SCORE_FALLBACK,
    evaluation.missed_patients: evaluation_sql.MISSED_PATIENTS,
    evaluation.metrics_by_gender: evaluation_sql.METRICS_BY_GENDER,
    explanation.feature_catalog: explanation_sql.FEATURE_CATALOG,
    explanation.model_catalog: explanation_sql.MODEL_CATALOG,
    explanation.feature_importance: explanation_sql.FEATURE_IMPORTANCE,
    explanation.top_feature_importances: explanation_sql.TOP_FEATURE_IMPORTANCES,
    explanation.permutation_importance: explanation_sql.PERMUTATION_IMPORTANCE,
    requests.predict_batch_job: requests_sql.PREDICT_BATCH_JOB,
    requests.validate_requests: requests_sql.VALIDATE_REQUESTS,
    requests.request_feature_vectors: requests_sql.REQUEST_FEATURE_VECTORS,
    requests.missing_feature_report: requests_sql.MISSING_FEATURE_REPORT,
    requests.request_model_agreement: requests_sql.REQUEST_MODEL_AGREEMENT,
    requests.request_range_check: requests_sql.REQUEST_RANGE_CHECK,
    requests.explain_requests: requests_sql.EXPLAIN_REQUESTS,
    trial.confusion_matrix: trial_sql.CONFUSION_MATRIX,
    trial.accuracy_and_f1: trial_sql.ACCURACY_AND_F1,
    trial.classification_report: trial_sql.CLASSIFICATION_REPORT,
    trial.calibration_table: trial_sql.CALIBRATION_TABLE,
    trial.roc_auc: trial_sql.ROC_AUC,
    trial.roc_curve: trial_sql.ROC_CURVE,
    trial.screening_threshold: trial_sql.SCREENING_THRESHOLD,
    trial.metric_comparison: trial_sql.METRIC_COMPARISON,
    trial.leaderboard: trial_sql.LEADERBOARD,
    trial.patient_level_metrics: trial_sql.PATIENT_LEVEL_METRICS,
    streams.predict_stream_job: streams_sql.PREDICT_STREAM_JOB,
    streams.stream_request_health: streams_sql.STREAM_REQUEST_HEALTH,
    streams.stream_ingest_uploads: streams_sql.STREAM_INGEST_UPLOADS,
    streams.stream_patient_means: streams_sql.STREAM_PATIENT_MEANS,
    streams.stream_patient_risk: streams_sql.STREAM_PATIENT_RISK,
    streams.stream_trial_metrics: streams_sql.STREAM_TRIAL_METRICS,
}

QUERIES_BY_NAME = {query.__name__: query for query in SQL_BY_QUERY}


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query = QUERIES_BY_NAME[name]
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(SQL_BY_QUERY[query], data_dir)
    )


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory) -> str:
    transforms = dict.fromkeys(
        ["recordings", "csv_uploads", "predict_requests", "trial_scores"],
        lambda table: table[:0],
    )
    return copy_with_transforms(odd_dir, tmp_path_factory.mktemp("empty"), **transforms)


@pytest.fixture(scope="module")
def modelless_dir(odd_dir, tmp_path_factory) -> str:
    transforms = dict.fromkeys(
        ["saved_models", "model_weights", "tree_nodes"], lambda table: table[:0]
    )
    return copy_with_transforms(
        odd_dir, tmp_path_factory.mktemp("modelless"), **transforms
    )


@pytest.mark.parametrize("name", QUERIES_BY_NAME)
def test_matches_sql_on_study_tables(spark, small_dir, name):
    _assert_query_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", QUERIES_BY_NAME)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    _assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    "ingest_csv_job upsert_patient_means explore_job column_profile chi2_scores select_k_best preprocess_job"
    " train_validation_split balanced_class_weights evaluate_job predict_batch_job request_model_agreement"
    " request_range_check explain_requests leaderboard roc_curve stream_request_health stream_ingest_uploads".split(),
)
def test_matches_sql_on_empty_input(spark, empty_dir, name):
    _assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name",
    "score_uploads score_patients decision_score_fallback missed_patients model_catalog feature_importance"
    " predict_batch_job request_model_agreement explain_requests stream_patient_risk".split(),
)
def test_matches_sql_without_saved_models(spark, modelless_dir, name):
    _assert_query_matches_sql(spark, name, modelless_dir)


@pytest.mark.parametrize(
    "name", ["evaluate_job", "evaluate_one_model_job", "report_job"]
)
def test_evaluation_raises_without_saved_models(spark, modelless_dir, name):
    with pytest.raises(VoxtriageError, match="No model"):
        QUERIES_BY_NAME[name](spark, modelless_dir)


@pytest.mark.parametrize(
    "name",
    ["chi2_scores", "balanced_class_weights", "evaluate_job", "metrics_by_gender"],
)
def test_matches_sql_with_single_class(spark, odd_dir, tmp_path, name):
    _assert_query_matches_sql(
        spark,
        name,
        copy_with_transforms(
            odd_dir,
            tmp_path,
            recordings=lambda table: table.filter(pc.field("class") == 1),
        ),
    )
