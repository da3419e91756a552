"""Exceptions that callers can handle."""


class MissingColumnsError(ValueError):
    """A table is missing columns that a job requires."""


class MissingInputError(FileNotFoundError):
    """An input table does not exist or was only partially written."""


class UnreadableInputError(ValueError):
    """A file has no valid header, or contains malformed lines and no quarantine location is configured."""
