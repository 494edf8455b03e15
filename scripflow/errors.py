"""Exceptions that abort a job with a user-facing message."""


class JobError(Exception):
    """Base class for errors that abort a job."""


class InputError(JobError):
    """An input or a setting is missing or unreadable."""


class EmptyAnalysisError(JobError):
    """The inputs were read successfully, but no rows remain to analyze."""
