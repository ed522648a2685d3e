"""Check that streaming results stay exact despite out-of-order rows, backdated files and a mid-stream failure."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql
from tests.faults import failing_writes
from tests.odd_study import SELECTED_FEATURES, recordings
from voxtriage.operators.patients import unpivot_patient_means
from voxtriage.plans.catalog import import_models
from voxtriage.plans.ingest import ACCOUNT
from voxtriage.queries import folder, streams_sql
from voxtriage.sources.inputs import read_stream
from voxtriage.streaming import patients, requests, runner, trial, uploads

SECONDS_PER_YEAR = 365 * 24 * 3600


@pytest.fixture
def disturbed_run(spark, workspace, odd_dir, tmp_path):
    """Return a job runner that processes one file, fails after writing the second, then restarts with two more."""
    import_models(workspace, odd_dir)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, source_table: str, output_table: str, **options) -> None:
        rows = pq.read_table(f"{odd_dir}/{source_table}.parquet")
        schema = folder.table(spark, odd_dir, source_table).schema
        row_indices_by_file = np.array_split(
            np.random.default_rng(0).permutation(len(rows)), 4
        )

        def write_and_process_files(*file_indices: int) -> None:
            for file_index in file_indices:
                path = input_dir / f"{file_index}.parquet"
                mtime = time.time() - file_index * SECONDS_PER_YEAR
                pq.write_table(rows.take(row_indices_by_file[file_index]), path)
                os.utime(path, (mtime, mtime))
            job(
                workspace,
                read_stream(spark, str(input_dir), schema, files_per_batch=1),
                **options,
            ).awaitTermination()

        write_and_process_files(0)
        with failing_writes(output_table, after_writing=True), pytest.raises(
            StreamingQueryException, match="made up"
        ):
            write_and_process_files(1)
        write_and_process_files(2, 3)

    return run


def test_requests_are_processed_exactly_once(disturbed_run, workspace, odd_dir):
    disturbed_run(requests.serve, "predict_requests", "response_log")
    responses_df = requests.response_log(workspace).read()
    assert_same_rows(
        responses_df.toArrow(), run_sql(streams_sql.PREDICT_STREAM_JOB, odd_dir)
    )
    assert (
        requests.rejection_log_table(workspace).read().count()
        == responses_df.where("status != 'ok'").count()
    )


def test_late_requests_update_hourly_metrics(disturbed_run, workspace, odd_dir):
    disturbed_run(requests.watch_requests, "predict_requests", "request_health")
    actual = requests.request_health(workspace).read()
    assert_same_rows(
        actual.toArrow(), run_sql(streams_sql.STREAM_REQUEST_HEALTH, odd_dir)
    )


def test_uploads_are_recorded_exactly_once(disturbed_run, workspace, odd_dir):
    disturbed_run(
        uploads.follow_uploads, "csv_uploads", ACCOUNT, features=SELECTED_FEATURES
    )
    assert_same_rows(
        workspace.table(ACCOUNT).read().toArrow(),
        run_sql(streams_sql.STREAM_INGEST_UPLOADS, odd_dir),
    )


def test_patient_means_include_recordings_from_all_batches(
    disturbed_run, workspace, odd_dir
):
    disturbed_run(patients.track_means, "recordings", "current_means")
    actual = unpivot_patient_means(
        patients.current_means(workspace).read(), recordings().column_names[1:]
    )
    assert_same_rows(
        actual.toArrow(), run_sql(streams_sql.STREAM_PATIENT_MEANS, odd_dir)
    )


def test_patient_risks_include_recordings_from_all_batches(
    disturbed_run, workspace, odd_dir
):
    disturbed_run(patients.track_risks, "recordings", "current_risks")
    actual = patients.current_risks(workspace).read()
    assert_same_rows(
        actual.toArrow(), run_sql(streams_sql.STREAM_PATIENT_RISK, odd_dir)
    )


def test_late_scores_update_daily_metrics(disturbed_run, spark, workspace, odd_dir):
    disturbed_run(trial.track_trial, "trial_scores", "daily_trial_metrics")
    actual = trial.daily_metrics_table(workspace).read()
    assert_same_rows(
        actual.toArrow(), run_sql(streams_sql.STREAM_TRIAL_METRICS, odd_dir)
    )
    assert spark.conf.get(runner.STATE_STORE_SETTING, None) is None
