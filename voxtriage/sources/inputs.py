"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voxtriage.operators.matrix import require_columns
from voxtriage.sources import files
from voxtriage.sources.exports import read_export

UPLOAD_SCHEMA = "upload_id long, received_at timestamp_ntz, site string, content string"
REQUEST_SCHEMA = (
    "request_id long, received_at timestamp_ntz, caller string, body string"
)
TRIAL_SCHEMA = (
    "model string, id long, class long, score double, scored_at timestamp_ntz"
)

# Limit files per micro-batch so that a failure only requires reprocessing one batch rather than the whole backlog.
FILES_PER_BATCH = 1000


def read_recordings(spark: SparkSession, data: str | DataFrame) -> DataFrame:
    """Load recordings from a DataFrame, a Parquet path, or a path to ``*.csv`` files with a header."""
    if isinstance(data, str):
        is_csv = "csv" in files.first_data_file(spark, data).lower().split(".")[1:]
        data = (
            read_export(spark, data).recordings if is_csv else spark.read.parquet(data)
        )
    require_columns(data, ["id", "class"])
    return data


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. If the path is a file, stream only that file."""
    # Spark's file stream source requires a directory or glob, so convert a file path to a glob matching only that file.
    pattern = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    # Raise maxFileAge because by default Spark ignores files more than a week older than the newest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)
