"""Streaming ingestion of CSV uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voxtriage.plans.ingest import ingest
from voxtriage.sources.workspace import Workspace
from voxtriage.streaming.runner import start
from voxtriage.study import STANDARD_FEATURES


def follow_uploads(
    workspace: Workspace,
    uploads: DataFrame,
    every: str | None = None,
    features: Sequence[str] = STANDARD_FEATURES,
) -> StreamingQuery:
    """Run the ingest job on every micro-batch. Its ledger deduplicates redelivered uploads and replayed batches."""
    return start(
        workspace,
        "follow_uploads",
        uploads,
        lambda batch_df, _: ingest(workspace, batch_df, features),
        every,
    )
