"""Exceptions that abort a job with a user-facing message."""


class TillbookError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class SettingsError(TillbookError):
    """A setting is malformed, out of range or refers to something that does not exist."""


class InputError(TillbookError):
    """An input table is missing or too malformed to produce reliable results."""


class RowCountMismatchError(TillbookError):
    """A table's clean and rejected row counts do not add up to its raw row count."""


class FitError(TillbookError):
    """An iterative model failed to converge."""
