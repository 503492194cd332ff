"""Exceptions for expected job failures. None of them leaves a target partially written."""


class LoadbayError(Exception):
    """Base class for all errors raised by this library."""


class SetupError(LoadbayError):
    """The job cannot start because the session configuration or an argument is invalid."""


class SchemaMismatchError(LoadbayError):
    """The input columns do not match the target table's schema."""


class InvalidDescriptorError(LoadbayError):
    """A descriptor file does not define a valid table schema."""


class BadRecordsError(LoadbayError):
    """An all-or-nothing batch contains invalid records."""

    def __init__(self, count: int, example: str):
        super().__init__(f"{count} bad record(s), for example {example}")
        self.count = count
        self.example = example


class RowCountMismatchError(LoadbayError):
    """A load's output row count does not reconcile with its input row count."""


class WriteConflictError(LoadbayError):
    """A concurrent writer modified the table first."""
