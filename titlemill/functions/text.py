"""Text column helpers: missing-value markers, comma-separated lists and text normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    trim,
    when,
)

from titlemill.schemas import MISSING_MARKERS, PLACEHOLDER_TITLE, UNKNOWN

# A SQL string sends the list to the JVM in one call, whereas Column.isin makes several calls per value.
_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted because CSV headers may contain dots and backticks."""
    return col(_quote_identifier(name))


def is_missing_marker(name: str) -> Column:
    """Check whether the column value is a missing-value marker. Returns null for null input."""
    return expr(f"{_quote_identifier(name)} IN ({_MARKER_LIST})")


def null_if_missing_marker(name: str) -> Column:
    """Replace missing-value markers in the column with null."""
    return expr(
        f"if({_quote_identifier(name)} IN ({_MARKER_LIST}), NULL, {_quote_identifier(name)})"
    )


def is_valid_title(title_col: str) -> Column:
    """Check that the title is neither blank nor the placeholder."""
    return (col(title_col) != PLACEHOLDER_TITLE) & (trim(title_col) != "")


def trimmed_or_unknown(text: Column | str) -> Column:
    """Trim the text, defaulting to 'Unknown' if the result is null or empty."""
    return coalesce(nullif(trim(text), lit("")), lit(UNKNOWN))


def split_distinct_entries(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty entries, preserving their order."""
    entries = split(trim(coalesce(text, lit(""))), " *, *")
    return array_remove(array_distinct(entries), "")


def entries_or_unknown(text: Column | str) -> Column:
    """Split a comma-separated list into distinct entries, defaulting to ['Unknown'] if there are none."""
    return split_distinct_entries(
        when(regexp_like(text, lit("[^, ]")), trim(text)).otherwise(UNKNOWN)
    )


def extract_known_countries(text: Column | str) -> Column:
    """Split a country list into distinct entries, excluding 'Unknown'."""
    return array_remove(split_distinct_entries(text), UNKNOWN)


def words(text: Column | str) -> Column:
    """Tokenise text in any script into distinct lowercase words. Returns an empty array for null input."""
    tokens = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return array_distinct(tokens)


def fold_spelling(text: Column) -> Column:
    """Normalise text to Unicode NFC, lowercase it, and collapse and trim whitespace."""

    # Spark has no built-in Unicode normalisation.
    @pandas_udf("string")
    def to_lowercase_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return trim(regexp_replace(to_lowercase_nfc(text), r"[ \t\r\n\xa0]+", " "))
