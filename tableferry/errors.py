"""Errors that callers are expected to handle."""

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    SparkRuntimeException,
    SparkUpgradeException,
    UnsupportedOperationException,
)


class MigrationError(Exception):
    """Base class of all errors raised by this library."""


class ExportError(MigrationError):
    """An export is missing a declared column or cannot be read."""


class PlanError(MigrationError):
    """The plan is missing a table or requires something the source cannot provide."""


class CopyError(MigrationError):
    """A table was not published because it contains rows that the target would reject."""


class ReplayError(MigrationError):
    """A strict catch-up could not apply some change log rows, so nothing was published."""


class StateError(MigrationError):
    """The persisted state does not allow the requested step."""


# Errors caused by a single object's definition or data. The migration logs these and continues,
# whereas cluster or storage failures abort the run, which can be resumed later.
OBJECT_ERRORS = (
    MigrationError,
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    SparkRuntimeException,
    SparkUpgradeException,
    UnsupportedOperationException,
)


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, omitting the query plan that Spark appends."""
    return str(error).strip().partition("\n")[0] or type(error).__name__
