"""Exceptions for user-actionable errors."""


class VoxtriageError(Exception):
    """Base class for all errors that the library raises explicitly."""


class InvalidInput(VoxtriageError, ValueError):
    """Raised when the input data or an option is invalid for the requested operation."""


class ArtifactMissing(VoxtriageError):
    """Raised when a feature list, model or table expected from an upstream job is missing."""
