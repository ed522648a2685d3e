"""Batch inference on requests, uploads and patients using saved models."""

from pyspark.sql import DataFrame

from voxtriage.operators.patients import all_patient_means
from voxtriage.operators.scoring import score, score_all
from voxtriage.operators.serving import (
    score_requests,
    distinct_requests,
    select_rejections,
    select_responses,
)
from voxtriage.runtime import run_concurrently, materialize
from voxtriage.sources.inputs import read_recordings
from voxtriage.sources.uploads import accepted_lines, deduplicate_and_chunk_uploads
from voxtriage.sources.workspace import Workspace
from voxtriage.study import DEFAULT_MODEL, MODEL_NAMES


def predict(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Score a request log, overwriting the JSON responses and rejected requests from earlier runs."""
    scored = materialize(
        distinct_requests(score_requests(requests, workspace.load(MODEL_NAMES)))
    )
    writes = [
        lambda: workspace.table("responses", file_format="json").replace(
            select_responses(scored)
        ),
        lambda: workspace.table("rejected_requests").replace(select_rejections(scored)),
    ]
    return run_concurrently(workspace.spark, writes)[0]


def screen_uploads(
    workspace: Workspace, uploads: DataFrame, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Score every valid line of the uploads, or report its missing features."""
    model_set = workspace.load([model])
    lines = accepted_lines(
        deduplicate_and_chunk_uploads(uploads),
        model_set.inputs,
        ["upload_id", "line_no", "id"],
    )
    scored = score(lines.with_column("missing", lines.lacking()), model_set.get(model))
    return workspace.table("scored_uploads").replace(scored)


def screen_patients(workspace: Workspace, data: str | DataFrame) -> DataFrame:
    """Score every patient, diagnosed or not, with every saved model."""
    model_set = workspace.load()
    patients = all_patient_means(
        read_recordings(workspace.spark, data), model_set.inputs
    )
    return workspace.table("patient_scores").replace(
        score_all(patients.carrying("id"), model_set.models)
    )
