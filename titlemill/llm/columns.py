"""Column helpers that avoid name collisions between an operator's intermediate columns and its input."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, translate, unhex, xxhash64


def unwrap_row(wrapped: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, which replace input columns of the same name."""
    input_columns = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return wrapped.select(
        *[col("row")[name].alias(name) for name in input_columns], *result_columns
    )


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as columns, evaluating the struct only once."""
    wrapped = df.select(F.struct("*").alias("row"), struct.alias("result"))
    return unwrap_row(wrapped.select("row", "result.*"), fields)


def fingerprint(*values: Column | str) -> Column:
    """Return a 16-byte hash of the values. A 64-bit hash would have collisions across trillions of rows."""
    halves = [lpad(F.hex(xxhash64(lit(seed), *values)), 16, "0") for seed in range(2)]
    return unhex(concat(*halves))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
