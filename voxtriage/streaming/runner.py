"""Start streaming queries with exactly-once output across restarts.

Spark replays an unfinished micro-batch with the same batch ID. Every output uses that ID as its table version,
so the replay supersedes any output from the first attempt.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voxtriage.sources.workspace import Workspace

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes new and updated rows to ``write_batch``.

    ``every`` is a trigger interval such as "1 minute". Without it, the query processes all available data and stops.
    Per-patient or per-request state outgrows the heap, so RocksDB is used unless the session sets another state store.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", workspace.stream_path(name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(write_batch)
    )
    conf = stream_df.sparkSession.conf
    if conf.get(STATE_STORE_SETTING, None):
        return writer.start()
    # The query copies the session config on start, so the setting can be unset afterwards.
    conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_SETTING)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep only the first row for each key.

    Streaming ``dropDuplicates`` shuffles all rows of a key to one task, so each Arrow batch is deduplicated
    locally first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
