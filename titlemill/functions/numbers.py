"""Number parsing that returns null for non-numeric text instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error, rint, when

# Spark's cast also accepts '0.9f', 'inf' and hexadecimal floats, so validate with a regex first.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"

# A double represents every integer below this magnitude exactly.
_EXACT_INTEGER_LIMIT = 1e15


def is_number(text: Column) -> Column:
    """Check whether text is an ASCII decimal, with optional sign, fraction, exponent and surrounding whitespace."""
    return text.rlike(_NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    """Check whether text is a 64-bit integer, with optional sign and surrounding whitespace."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def parse_number(text: Column) -> Column:
    """Parse text to the nearest double, returning null if it is not numeric."""
    return when(is_number(text), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number such as '2010.0' or '2e3' as a bigint; values like '2010.5' and 'inf' return null."""
    value = text.try_cast("double")
    is_whole = (
        is_number(text) & (F.abs(value) < _EXACT_INTEGER_LIMIT) & (value == rint(value))
    )
    return when(text.rlike(r"\A\d{1,15}\z"), text.cast("bigint")).when(
        is_whole, value.cast("bigint")
    )


def strict_int(value: Column, name: str) -> Column:
    """Cast to a 32-bit integer, failing the job on invalid or out-of-range values regardless of ANSI mode."""
    int_value = value.try_cast("int")
    error_message = concat(
        lit(f"{name} is not a 32-bit integer: "), value.cast("string")
    )
    return when(
        value.isNotNull() & int_value.isNull(), raise_error(error_message)
    ).otherwise(int_value)
