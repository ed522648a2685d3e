"""Versioned Parquet output tables that support replace, append and upsert without deleting files."""

import re
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxtriage.errors import ArtifactMissing
from voxtriage.sources import files

# How often a table that is read in every batch checks whether to compact its deltas into a new full snapshot.
VERSIONS_PER_CHECK = 16

# Each live version adds a file system call to every read, so this many deltas are compacted regardless of size.
MAX_DELTAS = 64

_VERSION_FOLDER_PATTERN = r"v(\d{10})-\d{3}-(full|delta)"


class Version(NamedTuple):
    number: int
    is_full: bool
    folder: str


class Table:
    """A versioned table stored as one plain Parquet (or JSON) subdirectory per write.

    The table consists of its latest full snapshot plus subsequent deltas; with ``keys``, reads return the
    latest row per key. A version is committed only once Spark writes its ``_SUCCESS`` marker, so a failed write
    leaves the table unchanged. Rewriting a version number supersedes the earlier attempt, which makes
    streaming batch replays idempotent. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.file_format = file_format

    def exists(self) -> bool:
        return self.next_version() > 0

    def next_version(self) -> int:
        latest = next(self._newest_first(), None)
        return 0 if latest is None else latest.number + 1

    def live_versions(self, before: int | None = None) -> list[Version]:
        """Return the versions that make up the table, currently or just prior to version ``before``, oldest first."""
        versions = []
        for version in self._newest_first():
            if before is None or version.number < before:
                versions.append(version)
                if version.is_full:
                    break
        return versions[::-1]

    def read(self, before: int | None = None) -> DataFrame:
        folders = [version.folder for version in self.live_versions(before)]
        if not folders:
            raise ArtifactMissing(f"No table has been written at {self.path}.")
        df = self.spark.read.load(folders, self.file_format)
        if not self.keys or len(folders) == 1:
            return df
        # File paths sort by version, and keys are unique within each version.
        dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc("_file"))
        return (
            df.withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_age", F.row_number().over(dedup_window))
            .where("_age = 1")
            .drop("_file", "_age")
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a full snapshot and return the written rows, read back from storage."""
        return self._write(
            df, self.next_version() if version is None else version, "full"
        )

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append ``df`` as a delta and return the written rows, read back from storage."""
        return self._write(df, version, "delta")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert rows with new keys and update rows with existing keys. Keys must be unique in ``df``.

        The table is compacted only when the deltas reach the snapshot's size or ``MAX_DELTAS``, so reads stay fast and
        most writes are proportional to the changes. Without keys, all rows are inserted.
        """
        self.append(df, version)
        if version > 0 and version % VERSIONS_PER_CHECK == 0:
            base_size, *delta_sizes = [
                files.size(self.spark, live_version.folder)
                for live_version in self.live_versions()
            ]
            if sum(delta_sizes) >= base_size or len(delta_sizes) >= MAX_DELTAS:
                self.replace(self.read(), version)

    def _write(self, df: DataFrame, version: int, kind: str) -> DataFrame:
        for attempt in count():
            prefix = f"{self.path}/v{version:010d}-{attempt:03d}"
            if not (
                files.exists(self.spark, f"{prefix}-full")
                or files.exists(self.spark, f"{prefix}-delta")
            ):
                break
        folder = f"{prefix}-{kind}"
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            folder, self.file_format
        )
        return self.spark.read.load(folder, self.file_format, df.schema)

    def _newest_first(self) -> Iterator[Version]:
        last_version = None
        for name in reversed(files.list_directory(self.spark, self.path)):
            match = re.fullmatch(_VERSION_FOLDER_PATTERN, name)
            if (
                match
                and int(match[1]) != last_version
                and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
            ):
                last_version = int(match[1])
                yield Version(last_version, match[2] == "full", f"{self.path}/{name}")
