"""A store of per-patient means, updated incrementally from uploads without rescanning old recordings.

The store covers the workspace's saved features and the class. It holds sums and counts because, unlike means, they
are additive. Merges use a ledger in the same way as ingestion, so they are idempotent: it is safe to merge a file
again or rerun an interrupted merge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.columns import name_at
from voxtriage.operators.patients import aggregate_blocks, join_blocks
from voxtriage.plans.ingest import new_upload_chunks
from voxtriage.runtime import create_local_dataframe, materialize_as_parquet
from voxtriage.sources.inputs import read_recordings
from voxtriage.sources.tables import Table
from voxtriage.sources.uploads import accepted_lines, upload_metadata
from voxtriage.sources.workspace import Workspace

LEDGER_TABLE = "merged_uploads"


def _patient_totals_table(workspace: Workspace) -> Table:
    return workspace.table("patient_totals", keys=["id"])


def _aggregate_patient_totals(
    recordings: DataFrame, features: Sequence[str]
) -> DataFrame:
    columns = [*features, "class"]
    blocks = aggregate_blocks(recordings, columns, counts="count", sums="sum")
    return join_blocks(blocks, len(columns)).select("id", "counts", "sums")


def _with_feature_metadata(totals: DataFrame, features: Sequence[str]) -> DataFrame:
    """Record feature names in the column metadata, so the store stays readable if training saves a different list."""
    return totals.withMetadata("sums", {"features": list(features)})


def _get_stored_features(stored: DataFrame) -> list[str]:
    return stored.schema["sums"].metadata["features"]


def store_patients(workspace: Workspace, data: str | DataFrame) -> None:
    """Rebuild the patient store from recordings and reset the ledger of merged uploads."""
    features = workspace.load_features()
    ledger = workspace.table(LEDGER_TABLE)
    totals = _aggregate_patient_totals(read_recordings(workspace.spark, data), features)
    version = ledger.next_version()
    _patient_totals_table(workspace).replace(
        _with_feature_metadata(
            totals.withColumn("merge_action", F.lit("unchanged")), features
        ),
        version,
    )
    ledger.replace(
        create_local_dataframe(workspace.spark, [], "upload_id long"), version
    )


def merge_uploads(workspace: Workspace, uploads: DataFrame) -> None:
    """Merge the valid lines of new uploads into the patient store, upserting only the patients they contain."""
    ledger = workspace.table(LEDGER_TABLE)
    version = ledger.next_version()
    stored = _patient_totals_table(workspace).read(before=version)
    features = _get_stored_features(stored)
    new_chunks = new_upload_chunks(uploads, ledger)
    # Materializing gives Spark size statistics, so it broadcasts a small batch instead of shuffling the store.
    incoming = materialize_as_parquet(
        _aggregate_patient_totals(
            accepted_lines(new_chunks, features, ["id", "class"]).wide(), features
        )
    )
    existing = stored.join(incoming.select("id"), "id", "left_semi").select(
        "id", F.struct("*").alias("old")
    )

    def merge_totals(name: str) -> Column:
        summed = F.zip_with(
            name, f"old.{name}", lambda new, old: F.zeroifnull(new) + F.zeroifnull(old)
        )
        return F.coalesce(summed, name).alias(name)

    action = (
        F.when(F.col("old.merge_action") != "inserted", "updated")
        .otherwise("inserted")
        .alias("merge_action")
    )
    upserts = incoming.join(existing, "id", "left").select(
        "id", merge_totals("counts"), merge_totals("sums"), action
    )
    _patient_totals_table(workspace).upsert(
        _with_feature_metadata(upserts, features), version
    )
    ledger.upsert(upload_metadata(new_chunks).select("upload_id"), version)


def stored_means(workspace: Workspace) -> DataFrame:
    """Return the mean per patient and column. ``merge_action`` shows how the patient changed since the last rebuild."""
    stored = _patient_totals_table(workspace).read()
    return stored.select("*", F.posexplode("counts").alias("pos", "n_values")).select(
        "id",
        name_at([*_get_stored_features(stored), "class"]).alias("column_name"),
        "n_values",
        F.try_divide(F.get("sums", "pos"), "n_values").alias("mean_value"),
        "merge_action",
    )
