"""Exception types raised by titlemill."""

from collections.abc import Iterable


class CatalogueError(Exception):
    """Base class for all errors explicitly raised by the library."""


class MissingInputError(CatalogueError, FileNotFoundError):
    """Raised when an input file or table does not exist."""


class UnreadableInputError(CatalogueError, RuntimeError):
    """Raised when the input exists but cannot be parsed unambiguously as CSV."""


class MissingColumnsError(CatalogueError, ValueError):
    """Raised when the input is missing columns required for cleaning."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"Required columns are missing: {', '.join(self.columns)}")


class ExtraColumnsError(CatalogueError, ValueError):
    """Raised when an appended batch has columns that are not in the target table's schema."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(
            f"The table has no place for these columns: {', '.join(self.columns)}"
        )


class SettingsError(CatalogueError, ValueError):
    """Raised when a path, ID, range or setting is invalid."""


class WriteModeError(SettingsError):
    """Raised when the write mode is not 'replace', 'append' or 'fail'."""


class TableExistsError(CatalogueError, ValueError):
    """Raised when the table already exists and the write mode is 'fail'."""


class StepOrderError(CatalogueError):
    """Raised when a step of the daily job starts before its upstream step has finished."""
