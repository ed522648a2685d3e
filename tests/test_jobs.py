"""Tests for the workspace output of batch jobs, including idempotency and failure recovery."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.compare import assert_same_rows, run_sql
from tests.faults import failing_writes
from tests.odd_study import SELECTED_FEATURES
from voxtriage.cli import JOBS, main
from voxtriage.plans import ingest, patient_store, steps
from voxtriage.plans.catalog import import_models
from voxtriage.plans.predict import predict
from voxtriage.queries import folder, streams_sql, training, uploads_sql
from voxtriage.sources.workspace import Workspace
from voxtriage.study import MODEL_NAMES


def _list_tables(workspace: Workspace) -> set[str]:
    return {path.name for path in Path(workspace.path, "tables").iterdir()}


def test_ingest_is_idempotent_and_recovers_from_failure(
    spark, workspace, odd_dir, monkeypatch
):
    monkeypatch.setattr("voxtriage.sources.uploads.LINES_PER_PIECE", 2)
    uploads = folder.table(spark, odd_dir, "csv_uploads")
    ingest.ingest(workspace, uploads.where("upload_id < 2"), SELECTED_FEATURES)
    with failing_writes(ingest.LEDGER), pytest.raises(OSError):
        ingest.ingest(workspace, uploads, SELECTED_FEATURES)
    for batch_df in (uploads, uploads, uploads.limit(0)):
        ingest.ingest(workspace, batch_df, SELECTED_FEATURES)

    assert_same_rows(
        ingest.line_statuses(workspace).toArrow(),
        run_sql(uploads_sql.INGEST_CSV_JOB, odd_dir),
    )
    ingest_summary = workspace.table(ingest.ACCOUNT).read().toArrow()
    assert_same_rows(
        ingest_summary, run_sql(streams_sql.STREAM_INGEST_UPLOADS, odd_dir)
    )
    assert (2, 1, "bad_width", "1,2") in workspace.table(
        ingest.QUARANTINE
    ).read().collect()
    recordings = ingest.ingested_recordings(workspace)
    assert recordings.columns == ["id", *SELECTED_FEATURES, "class"]
    assert recordings.where("id = 901").collect() == [
        (901, None, None, 1.0, None, None, None, 0.0)
    ]


def test_upsert_handles_batching_failure_and_feature_list_change(
    spark, workspace, odd_dir
):
    uploads = folder.table(spark, odd_dir, "csv_uploads")
    workspace.save_features(SELECTED_FEATURES)
    patient_store.store_patients(workspace, folder.recordings(spark, odd_dir))
    patient_store.merge_uploads(workspace, uploads.where("upload_id > 0"))
    workspace.save_features(["signal"])
    with failing_writes(patient_store.LEDGER_TABLE), pytest.raises(OSError):
        patient_store.merge_uploads(workspace, uploads)
    for _ in range(2):
        patient_store.merge_uploads(workspace, uploads)
    means = patient_store.stored_means(workspace).toArrow()
    assert_same_rows(means, run_sql(uploads_sql.UPSERT_PATIENT_MEANS, odd_dir))


def _read_and_check_patients(
    workspace: Workspace, table_name: str, data_dir: str
) -> pd.DataFrame:
    """Return a workspace table after asserting that its values match the reference patient means."""
    actual = workspace.table(table_name).read().drop("copy").toPandas().set_index("id")
    np.testing.assert_allclose(
        actual, by_hand.patients(data_dir).loc[actual.index, actual.columns], rtol=1e-11
    )
    return actual


def test_training_and_validation_splits_are_disjoint(workspace, odd_dir):
    workspace.save_features(SELECTED_FEATURES)
    steps.split_and_resample(workspace, f"{odd_dir}/recordings.parquet")
    patients = by_hand.patients(odd_dir, SELECTED_FEATURES)
    for table_name, held_out in [("training", False), ("validation", True)]:
        actual = _read_and_check_patients(workspace, table_name, odd_dir)
        assert list(actual.columns) == [*SELECTED_FEATURES, "class"]
        assert set(actual.index) == set(patients.index[patients.held_out == held_out])


@pytest.mark.parametrize(
    "step, table, order",
    [
        (steps.prune_features, "pruned_patients", "new_pos"),
        (steps.keep_best_features, "selected_patients", "pos"),
    ],
)
def test_selection_steps_write_features_in_order(
    workspace, odd_dir, step, table, order
):
    selected = (
        step(workspace, f"{odd_dir}/recordings.parquet")
        .dropna(subset=order)
        .sort(order)
        .toPandas()
    )
    assert list(_read_and_check_patients(workspace, table, odd_dir).columns) == [
        *selected.feature,
        "class",
    ]


@pytest.mark.parametrize(
    "step, table",
    [
        (steps.oversample_training, "resampled_training"),
        (steps.draw_background, "background"),
    ],
)
def test_sampling_steps_write_one_row_per_sample(workspace, odd_dir, step, table):
    sample_counts = step(
        workspace, f"{odd_dir}/recordings.parquet", test_size=0.5
    ).collect()
    actual = _read_and_check_patients(workspace, table, odd_dir)
    assert actual.index.value_counts().to_dict() == {
        patient_id: count for patient_id, _, count in sample_counts if count
    }


def test_predict_rerun_overwrites_previous_output(spark, workspace, odd_dir):
    import_models(workspace, odd_dir)
    requests_df = folder.table(spark, odd_dir, "predict_requests")
    for _ in range(2):
        predict(workspace, requests_df)
    responses_df = workspace.table("responses", file_format="json").read()
    rejected_df = workspace.table("rejected_requests").read()
    assert responses_df.count() == requests_df.distinct().count()
    assert rejected_df.count() == responses_df.where("status != 'ok'").count()
    assert (
        '{"features": {}}',
        "missing_features",
        SELECTED_FEATURES,
    ) in rejected_df.select("body", "status", "missing").collect()


def test_cli_end_to_end_from_training_to_serving(workspace, odd_dir, capsys):
    def run_job(job: str, table: str | None = None, *options: str) -> int:
        data_args = ["--data", f"{odd_dir}/{table}.parquet"] if table else []
        return main([job, "--workspace", workspace.path, *data_args, *options])

    assert run_job("report", "recordings") == 1
    assert "No feature list" in capsys.readouterr().err
    assert (
        run_job(
            "train",
            "recordings",
            "--model",
            "random_forest",
            "--k-features",
            "2",
            "--n-trees",
            "2",
        )
        == 0
    )
    assert run_job("report", "recordings", "--recommended", "random_forest") == 0
    assert "Random Forest" in capsys.readouterr().out
    assert run_job("serve", "predict_requests") == 0
    assert {"final_comparison", "response_log"} <= _list_tables(workspace)


def test_job_input_defaults_to_ingested_recordings(spark, workspace, odd_dir):
    assert main(["explore", "--workspace", workspace.path]) == 1
    ingest.ingest(workspace, folder.uploads(spark, odd_dir), SELECTED_FEATURES)
    assert main(["explore", "--workspace", workspace.path]) == 0
    n_accepted = ingest.line_statuses(workspace).where("status = 'ok'").count()
    assert workspace.table("exploration_summary").read().first()[:2] == (
        n_accepted,
        len(SELECTED_FEATURES) + 2,
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "--workspace" in capsys.readouterr().out
