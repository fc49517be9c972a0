"""Date parsing that returns null for text that is not a valid date in the expected format.

Formats are explicit, never inferred from the data, so parsing is consistent across tasks. Results are
``timestamp_ntz`` values and don't depend on the session's time zone or locale.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    trim,
    try_to_timestamp,
    unix_seconds,
    when,
)

# English month names.
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_SECONDS_PER_DAY = 24 * 60 * 60


def _parse_day(text: Column, regex: str, date_format: str) -> Column:
    # Check the regex first because Spark rejects invalid dates by throwing an exception, which is slow.
    # Parse in UTC because some time zones have skipped calendar days.
    timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{date_format} X"))
    parsed_date = date_from_unix_date(
        (unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
    return when(text.rlike(rf"(?i)\A{regex}\z"), parsed_date.cast("timestamp_ntz"))


def parse_long_date(text: Column) -> Column:
    """Parse the export's native format, e.g. 'March 4, 2021' (case-insensitive, single spaces, no padding)."""
    return _parse_day(text, rf"(?:{_MONTHS}) \d\d?, {_YEAR}", "MMMM d, yyyy")


def parse_short_date(text: Column) -> Column:
    """Parse a date with an abbreviated month, e.g. 'Mar 4, 2021'."""
    return _parse_day(text, rf"[a-z]{{3}} \d\d?, {_YEAR}", "MMM d, yyyy")


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date, e.g. '2021-03-04'."""
    return _parse_day(text, rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd")


def parse_day_first_date(text: Column) -> Column:
    """Parse a dd/MM/yyyy date, e.g. '04/03/2021'."""
    return _parse_day(text, rf"\d\d/\d\d/{_YEAR}", "dd/MM/yyyy")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time; allow leading spaces, and trailing spaces only after a time."""
    matches_format = text.rlike(rf"\A *{_YEAR}-\d\d-\d\d(?:[ T]{_TIME} *)?\z")
    return when(matches_format, trim(text).try_cast("timestamp_ntz"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as an ISO string, omitting the time if it is midnight."""
    date = timestamp.cast("date")
    return when(timestamp == date.cast("timestamp_ntz"), date.cast("string")).otherwise(
        timestamp.cast("string")
    )


# Parsers for the supported date formats, in the order they are tried.
DATE_FORMS: dict[str, Callable[[Column], Column]] = {
    "long": parse_long_date,
    "short": parse_short_date,
    "iso": parse_iso_date,
    "day_first": parse_day_first_date,
}

# By default, cleaning accepts only the export's native date format.
EXPORT_DATE_FORMATS = ("long",)
