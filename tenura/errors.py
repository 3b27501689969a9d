"""Exceptions for errors the caller can fix. Each is raised with an actionable message."""


class TenuraError(Exception):
    """Base class for all Tenura errors."""


class MissingInputError(TenuraError, FileNotFoundError):
    """An input, or the output of an upstream phase, does not exist."""


class InvalidInputError(TenuraError, ValueError):
    """An input exists but is not valid for the job."""
