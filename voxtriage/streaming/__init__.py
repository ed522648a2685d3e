"""Structured Streaming jobs that keep tables in a ``Workspace`` up to date.

None of them uses a watermark: late rows and duplicates must be handled correctly no matter how late they arrive.
"""
