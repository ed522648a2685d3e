"""Fault injection helpers for simulating job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@contextmanager
def failing_writes(table: str, after_writing: bool = False) -> Iterator[None]:
    """Make every write to ``table`` raise ``OSError``, either before writing or just after the write succeeds."""
    original_save = DataFrameWriter.save

    def failing_save(writer: DataFrameWriter, path: str, *args) -> None:
        is_target_table = f"/{table}/" in path
        if after_writing or not is_target_table:
            original_save(writer, path, *args)
        if is_target_table:
            raise OSError("failure made up for the test")

    with patch.object(DataFrameWriter, "save", failing_save):
        yield
