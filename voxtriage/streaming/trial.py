"""Incrementally update daily field trial metrics from a stream of scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxtriage.operators.metrics import (
    CONFUSION_CELLS,
    round_headline_metrics,
    confusion_counts,
    is_valid_score_row,
    with_classification_metrics,
)
from voxtriage.sources.tables import Table
from voxtriage.sources.workspace import Workspace
from voxtriage.streaming.runner import start

KEYS = ("model", "score_day")


def daily_metrics_table(workspace: Workspace) -> Table:
    return workspace.table("daily_trial_metrics", keys=KEYS)


def track_trial(
    workspace: Workspace, scores: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain confusion counts, accuracy and F1 per model and day. Late scores update their event date's metrics."""
    valid_scores_df = scores.where(is_valid_score_row()).withColumn(
        "score_day", F.col("scored_at").cast("date")
    )
    metrics_df = round_headline_metrics(
        with_classification_metrics(confusion_counts(valid_scores_df, KEYS)).select(
            *KEYS, *CONFUSION_CELLS, "accuracy", "f1"
        )
    )
    return start(
        workspace,
        "track_trial",
        metrics_df,
        daily_metrics_table(workspace).upsert,
        every,
    )
