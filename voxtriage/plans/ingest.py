"""Idempotent ingestion of uploaded CSV files into a typed recording table.

A ledger tracks the ingested files. Each load writes its outputs under the ledger's next version and commits the
ledger last, so an interrupted load is superseded by the next one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import quoted
from voxtriage.runtime import run_concurrently, materialize, spread
from voxtriage.sources.tables import Table
from voxtriage.sources.uploads import (
    OK,
    accepted_lines,
    deduplicate_and_chunk_uploads,
    upload_metadata,
    parse_uploads,
)
from voxtriage.sources.workspace import Workspace
from voxtriage.study import STANDARD_FEATURES

RECORDINGS = "uploaded_recordings"
QUARANTINE = "quarantine"
ACCOUNT = "upload_account"
LEDGER = "loaded_uploads"

# Columns of the recording table other than id, features and class.
PROVENANCE_COLUMNS = ("upload_id", "line_no", "n_missing", "other_columns")

MAX_OTHER_COLUMNS = 4096


def new_upload_chunks(uploads: DataFrame, ledger: Table) -> DataFrame:
    """Return the chunks of uploads not yet in the ledger, materialized so all outputs of a load share one snapshot."""
    new_chunks = deduplicate_and_chunk_uploads(uploads)
    if ledger.exists():
        # IDs mostly increase over time, so the range filter lets the scan skip old data in a large ledger.
        min_id, max_id = uploads.agg(F.min("upload_id"), F.max("upload_id")).first()
        new_chunks = new_chunks.join(
            ledger.read().where(F.col("upload_id").between(min_id, max_id)),
            "upload_id",
            "left_anti",
        )
    return materialize(new_chunks)


def _update_ingest_summary(
    summary_table: Table, upload_chunks: DataFrame, rejected: DataFrame, version: int
) -> None:
    n_rejected = F.zeroifnull("count")
    upload_counts = (
        upload_metadata(upload_chunks)
        .join(rejected.groupBy("upload_id").count(), "upload_id", "left")
        .select(
            "site",
            F.col("received_at").cast("date").alias("upload_day"),
            F.lit(1).alias("n_uploads"),
            (F.col("n_lines") - n_rejected).alias("n_accepted"),
            n_rejected.alias("n_rejected"),
        )
    )
    if version > 0:
        upload_counts = upload_counts.unionByName(summary_table.read(before=version))
    totals = [
        F.sum(name).alias(name) for name in ("n_uploads", "n_accepted", "n_rejected")
    ]
    summary_table.replace(
        upload_counts.groupBy("site", "upload_day").agg(*totals), version
    )


def ingest(
    workspace: Workspace,
    uploads: DataFrame,
    features: Sequence[str] = STANDARD_FEATURES,
) -> None:
    """Append valid lines to the recording table, quarantine invalid ones, and update the daily summary.

    The table has a column for each of ``features``. Extra columns are stored in a map, which
    ``ingested_recordings`` expands back into columns.
    """
    ledger = workspace.table(LEDGER)
    version = ledger.next_version()
    new_chunks = new_upload_chunks(uploads, ledger)

    def write_accepted() -> None:
        accepted = accepted_lines(
            spread(new_chunks), features, [*PROVENANCE_COLUMNS, "id", "class"]
        )
        workspace.table(RECORDINGS).append(accepted.wide(), version)

    def write_rejected() -> None:
        lines = parse_uploads(new_chunks, []).rows.select(
            "upload_id", "line_no", "status", "line"
        )
        rejected = workspace.table(QUARANTINE).append(
            lines.where(F.col("status") != OK), version
        )
        _update_ingest_summary(workspace.table(ACCOUNT), new_chunks, rejected, version)

    run_concurrently(workspace.spark, [write_accepted, write_rejected])
    ledger.upsert(upload_metadata(new_chunks).select("upload_id"), version)


def ingested_recordings(workspace: Workspace) -> DataFrame:
    """Return all accepted lines in the schema that downstream jobs expect: id, features and class.

    Extra columns with at least one numeric value follow the table's features, sorted by name. Spark column names are
    case-insensitive, so columns that differ only by case are coalesced, with the table's column taking precedence.
    """
    lines = workspace.table(RECORDINGS).read()
    extras = lines.select(F.explode("other_columns")).where(
        "value is not null and lower(key) not in ('id', 'class')"
    )
    names = sorted(
        row.key
        for row in extras.select("key")
        .distinct()
        .limit(MAX_OTHER_COLUMNS + 1)
        .collect()
    )
    if len(names) > MAX_OTHER_COLUMNS:
        raise InvalidInput(
            f"Uploads have over {MAX_OTHER_COLUMNS} unknown columns, such as {', '.join(names[:5])}."
        )
    table_features = [
        name
        for name in lines.columns
        if name not in (*PROVENANCE_COLUMNS, "id", "class")
    ]
    canonical_names = {name.lower(): name for name in table_features}
    source_columns = {}
    for name in names:
        column = canonical_names.setdefault(
            name.lower() or "unnamed", name or "unnamed"
        )
        source_columns.setdefault(
            column, [F.col(quoted(column))] if column in table_features else []
        )
        source_columns[column].append(F.try_element_at("other_columns", F.lit(name)))
    coalesced = {
        column: F.coalesce(*values).alias(column)
        for column, values in source_columns.items()
    }
    return lines.select(
        "id",
        *[coalesced.get(column, quoted(column)) for column in canonical_names.values()],
        "class",
    )


def line_statuses(workspace: Workspace) -> DataFrame:
    """Return the status of every ingested line, whether accepted or quarantined."""
    accepted = workspace.table(RECORDINGS).read()
    rejected = workspace.table(QUARANTINE).read()
    return accepted.select(
        "upload_id", "line_no", F.lit(OK).alias("status"), "id", "class", "n_missing"
    ).unionByName(rejected.drop("line"), allowMissingColumns=True)
