"""Small-file I/O through the Hadoop FileSystem API, supporting any file system that Spark can read."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if the path is missing or is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.isDirectory(hadoop_path):
        return []
    entries = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not entries:
        return []
    # Fetch all paths as one string, "{folder/a,folder/b}", to avoid several JVM calls per entry.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        entries
    )
    return sorted(
        f",{listing[1:-1]}".split(f",{entries[0].getParent().toString().rstrip('/')}/")[
            1:
        ]
    )


def first_data_file(spark: SparkSession, path: str) -> str:
    """Return the name of an arbitrary non-hidden directory entry, or the basename of a file or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.isDirectory(hadoop_path):
        for status in file_system.listStatus(hadoop_path):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return hadoop_path.getName()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _without_checksums(file_system):
    """Bypass checksums on the local file system, since a file and its checksum sidecar can't be replaced atomically."""
    return (
        file_system.getRawFileSystem()
        if file_system.getScheme() == "file"
        else file_system
    )


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = _without_checksums(file_system).create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _rename_with_overwrite(spark: SparkSession, src_path: str, dst_path: str) -> None:
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, src_path
    ), _resolve_hadoop_path(spark, dst_path)
    if not _without_checksums(file_system).rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), spark._jsc.hadoopConfiguration()
        )
        context.rename(source, target, options)


def write_texts_atomically(spark: SparkSession, text_by_path: dict[str, str]) -> None:
    """Write all files to temporary paths, then rename each into place so that readers never see a partial file."""
    temp_paths = {path: f"{path}.{uuid.uuid4().hex}.draft" for path in text_by_path}
    for path, temp_path in temp_paths.items():
        _write_text(spark, temp_path, text_by_path[path])
    for path, temp_path in temp_paths.items():
        _rename_with_overwrite(spark, temp_path, path)
