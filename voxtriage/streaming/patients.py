"""Incrementally update patient means and risk scores from a stream of recordings.

Running sums and counts are kept in the state store, and each micro-batch writes only the patients it updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.patients import (
    aggregate_blocks,
    join_blocks,
    mean_blocks,
    non_id_columns,
    patient_table,
)
from voxtriage.operators.scoring import score
from voxtriage.sources.tables import Table
from voxtriage.sources.workspace import Workspace
from voxtriage.streaming.runner import start
from voxtriage.study import DEFAULT_MODEL


def current_means(workspace: Workspace) -> Table:
    return workspace.table("current_means", keys=["id"])


def current_risks(workspace: Workspace) -> Table:
    return workspace.table("current_risks", keys=["id"])


def track_means(
    workspace: Workspace, recordings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the running mean of every column per patient as recordings arrive."""
    columns = non_id_columns(recordings)

    def write_batch(blocks_df: DataFrame, batch_id: int) -> None:
        current_means(workspace).upsert(patient_table(blocks_df, columns), batch_id)

    return start(
        workspace, "track_means", mean_blocks(recordings, columns), write_batch, every
    )


def track_risks(
    workspace: Workspace,
    recordings: DataFrame,
    every: str | None = None,
    model: str = DEFAULT_MODEL,
) -> StreamingQuery:
    """Rescore a patient on the means of all their recordings whenever a new recording arrives."""
    model_set = workspace.load([model])
    features = model_set.inputs

    def write_batch(blocks_df: DataFrame, batch_id: int) -> None:
        patients = FeatureMatrix(
            join_blocks(blocks_df, len(features)).drop("class"), features
        )
        current_risks(workspace).upsert(score(patients, model_set.get(model)), batch_id)

    return start(
        workspace,
        "track_risks",
        aggregate_blocks(recordings, features, values="avg"),
        write_batch,
        every,
    )
