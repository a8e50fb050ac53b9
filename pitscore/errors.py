"""Exceptions that fail a job before it can publish incorrect results."""


class SourceError(Exception):
    """Raised when an export is missing or lacks the required columns, types or rows."""


class LeakageError(Exception):
    """Raised when a history contains rows timestamped at or after the lending decision."""
