"""Top-k selection per group and across a whole table.

Filtering on ``row_number`` lets Spark apply the group limit in each map task, before the shuffle. Even a
heavily skewed key therefore shuffles only ``k`` rows per task, and column pruning still applies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Columns, order: Columns, k: int, place: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows per key in the given order, with a 1-based rank. Null keys compare equal."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(place, row_number().over(window)).filter(col(place) <= k)


def first_per_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row per key. Unlike ``dropDuplicates``, the result doesn't depend on partitioning."""
    return top_per_key(df, keys, order, 1, place="_place").drop("_place")


def top(df: DataFrame, order: Columns, k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order, with the 1-based rank ``place`` as the first column."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )
