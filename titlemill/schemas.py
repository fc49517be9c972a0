"""Catalogue schemas, column lists, keys and sentinel values."""

from collections.abc import Iterable

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CATALOGUE_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "country",
    "date_added",
    "release_year",
    "rating",
    "listed_in",
    "description",
)

# The daily feed and the SQL models include every column except director and rating.
CORE_COLUMNS = tuple(
    name for name in CATALOGUE_COLUMNS if name not in ("director", "rating")
)

# Cleaning requires these columns; any others pass through as strings.
REQUIRED_COLUMNS = ("country", "date_added", "release_year", "title", "type")

# Deduplication key, compared after parsing.
DUPLICATE_KEY = ("title", "date_added")

MOVIE = "Movie"
TV_SHOW = "TV Show"
TITLE_TYPES = (MOVIE, TV_SHOW)

# Valid release year range, inclusive.
MIN_YEAR = 1900
MAX_YEAR = 2030

UNKNOWN = "Unknown"
PLACEHOLDER_TITLE = "Untitled"

# Strings that represent a missing value in an export. Matching is exact: a whitespace-padded marker isn't null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_PARSED_TYPES = {"date_added": TimestampNTZType(), "release_year": LongType()}


def text_schema(columns: Iterable[str]) -> StructType:
    """Build the all-string schema of a raw export with the given columns."""
    return StructType([StructField(name, StringType()) for name in columns])


def cleaned_schema(columns: Iterable[str]) -> StructType:
    """Build the schema for cleaned rows: date and year are typed, and all other columns are strings."""
    return StructType(
        [StructField(name, _PARSED_TYPES.get(name, StringType())) for name in columns]
    )


def seed_schema(columns: Iterable[str]) -> StructType:
    """Build the schema for the cleaned file that seeds the SQL models: all strings except the year."""
    return StructType(
        [
            StructField(name, LongType() if name == "release_year" else StringType())
            for name in columns
        ]
    )
