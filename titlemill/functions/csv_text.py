"""Parse CSV text in a string column using Spark regular expressions.

Fields are comma-separated and records end in LF or CRLF. A field that starts with a double quote extends
to its closing quote and may contain commas, line breaks and doubled quotes; text after the closing quote is
appended to the field. All other quotes and all backslashes are treated as literals.

All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'

_RECORD = (
    rf'\G(?:\r?\n)*+((?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"?|"|\r(?!\n))++)'
)
_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?+[^,]*+)'
_QUOTED_PART = rf'\A"({_QUOTED_TEXT})"'
_ALL_QUOTES_CLOSED = rf'\A(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"|(?<=[^,\n])")*+\z'
_STANDARD_LINE = (
    rf'\A(?:[^"\x00]++|{_OPENING_QUOTE}(?:[^"\x00]++|"")*+(?:"(?![^,])|\z))*+\z'
)


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping terminators and empty lines; an unclosed quote consumes the rest."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside them."""
    unescaped = replace(regexp_extract(field, _QUOTED_PART, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_replace(field, _QUOTED_PART, "")),
    ).otherwise(field)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a field boundary ends inside a quoted field."""
    return ~text.rlike(_ALL_QUOTES_CLOSED)


def with_open_quote(line: Column) -> Column:
    """Prepend a quote so the line parses as the continuation of a multiline quoted field."""
    return concat(lit('"'), line)


def is_standard_line(line: Column) -> Column:
    """Check that quotes only enclose entire fields and the line contains no NUL characters."""
    return line.rlike(_STANDARD_LINE)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark doesn't inline it into every filter that uses it."""
    return explode(array(expr))
