"""Streaming prediction service and its hourly health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxtriage.functions.columns import truncate_to_hour
from voxtriage.operators.serving import (
    score_requests,
    select_rejections,
    select_responses,
)
from voxtriage.runtime import cached
from voxtriage.sources.tables import Table
from voxtriage.sources.workspace import Workspace
from voxtriage.streaming.runner import deduplicate_stream, start
from voxtriage.study import MODEL_NAMES


def response_log(workspace: Workspace) -> Table:
    return workspace.table("response_log")


def rejection_log_table(workspace: Workspace) -> Table:
    return workspace.table("rejection_log")


def request_health(workspace: Workspace) -> Table:
    return workspace.table("request_health", keys=["hour_start", "status"])


def serve(
    workspace: Workspace, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Log one response or rejection per distinct request, using the models loaded when the stream starts."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            response_log(workspace).append(select_responses(batch_df), batch_id)
            rejection_log_table(workspace).append(select_rejections(batch_df), batch_id)

    scored_df = deduplicate_stream(
        score_requests(requests, workspace.load(MODEL_NAMES)), "request_id"
    )
    return start(workspace, "serve", scored_df, write_batch, every)


def watch_requests(
    workspace: Workspace, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count distinct requests and positive predictions per hour and status."""
    scored_df = score_requests(requests, workspace.load(MODEL_NAMES)).select(
        "request_id",
        truncate_to_hour(F.col("received_at")).alias("hour_start"),
        "status",
        "prediction",
    )
    counts_df = (
        deduplicate_stream(scored_df, "request_id")
        .groupBy("hour_start", "status")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("prediction") == 1).alias("n_positive"),
        )
    )
    return start(
        workspace, "watch_requests", counts_df, request_health(workspace).upsert, every
    )
