"""Data tests for the SQL models. Each test queries for failing rows and passes if there are none."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from titlemill.operators import validation
from titlemill.schemas import TITLE_TYPES


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return rows.filter(isnull(column))


def unaccepted_values(
    rows: DataFrame, column: str, values: Sequence[str] = TITLE_TYPES
) -> DataFrame:
    """Return each non-null value that has no exact match in ``values``, with its ``row_count``."""
    invalid_rows = rows.filter(validation.accepted_values(column, values).fails())
    return invalid_rows.groupBy(column).agg(count("*").alias("row_count"))


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its ``row_count``."""
    counts = (
        rows.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return counts.filter(col("row_count") > 1)


_FAILURE_FINDERS = {
    "not_null": null_rows,
    "accepted_values": unaccepted_values,
    "unique": repeated_values,
}


@dataclass(frozen=True)
class DataTest:
    model: str
    column: str
    name: str


MODEL_TESTS = (
    DataTest("seed", "title", "not_null"),
    DataTest("seed", "type", "accepted_values"),
    DataTest("staging", "title", "not_null"),
    DataTest("staging", "release_year", "not_null"),
    DataTest("mart", "country", "not_null"),
    DataTest("mart", "country", "unique"),
)


def run_data_tests(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest] = MODEL_TESTS
) -> DataFrame:
    """Return one row per test with its ``failures`` count and ``passed`` flag. Tests run in parallel in one job."""
    results = [
        _FAILURE_FINDERS[test.name](models[test.model], test.column).select(
            lit(test.model).alias("model"),
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test_name"),
            count("*").alias("failures"),
        )
        for test in tests
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def failing_seed_rows(seed: DataFrame) -> DataFrame:
    """Return the unmodified seed rows that cause model test failures, once per failed ``test_name``.

    Staging drops null titles and the mart is grouped by a non-null country, so the other tests can't fail.
    """
    failure_conditions = {
        "seed_title_not_null": isnull("title"),
        "seed_type_accepted_values": validation.accepted_values(
            "type", TITLE_TYPES
        ).fails(),
        "staging_release_year_not_null": isnotnull("title") & isnull("release_year"),
    }
    failed_tests = array(
        *[when(condition, name) for name, condition in failure_conditions.items()]
    )
    return seed.select(explode(failed_tests).alias("test_name"), "*").filter(
        isnotnull("test_name")
    )


def find_duplicate_show_ids(titles: DataFrame) -> DataFrame:
    """Return show IDs that fail the uniqueness test, with row count, distinct title count and ``row_id`` range."""
    return (
        titles.filter(isnotnull("show_id"))
        .groupBy("show_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("title").alias("distinct_titles"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter(col("row_count") > 1)
    )
