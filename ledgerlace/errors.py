"""Errors that callers may want to handle."""


class LedgerError(Exception):
    """Base class of this library's errors."""


class InvalidBlockFileError(LedgerError):
    """Strict ingestion encountered a file that is not a valid block."""


class CheckFailedError(LedgerError):
    """A data quality check found invalid rows."""


class NotConvergedError(LedgerError):
    """An iterative computation reached its pass limit; no partial result is returned."""


class IncompleteWriteError(LedgerError):
    """The database row count does not match the number of rows sent; the target table is unchanged."""
