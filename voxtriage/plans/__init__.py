"""Batch jobs. Each job composes operators and writes its results to a ``Workspace`` for downstream jobs."""
