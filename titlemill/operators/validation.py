"""Row-level data quality checks, reported as individual failure cases, a summary, or logged warnings."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from titlemill.schemas import (
    MAX_YEAR,
    MIN_YEAR,
    REQUIRED_COLUMNS,
    TITLE_TYPES,
    cleaned_schema,
)
from titlemill.sources.scratch import scratch_path
from titlemill.sources.table import Table

log = logging.getLogger(__name__)

_FAILURE_CASE_TYPE = (
    "struct<column_name: string, check_name: string, failure_case: string>"
)


@dataclass(frozen=True)
class Check:
    """A validation rule for a single column."""

    column: str
    name: str
    rejects: Callable[[Column], Column]

    def fails(self) -> Column:
        return coalesce(self.rejects(col(self.column)), lit(False))

    def labels(self) -> list[Column]:
        return [
            lit(self.column).alias("column_name"),
            lit(self.name).alias("check_name"),
        ]


def not_null(column: str) -> Check:
    return Check(column, "not_null", isnull)


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Build a check that the value exactly matches one of ``values``. Nulls pass."""
    return Check(column, "accepted_values", lambda value: ~value.isin(*values))


def in_range(column: str, min_value: int, max_value: int) -> Check:
    """Build a check that the value is between ``min_value`` and ``max_value``, inclusive. Nulls pass."""
    return Check(column, "in_range", lambda value: ~value.between(min_value, max_value))


CLEANED_TYPES = cleaned_schema(REQUIRED_COLUMNS)
CLEANED_CHECKS = (
    not_null("title"),
    accepted_values("type", TITLE_TYPES),
    not_null("country"),
    in_range("release_year", MIN_YEAR, MAX_YEAR),
)


def fails_any(checks: Sequence[Check] = CLEANED_CHECKS) -> Column:
    return reduce(or_, (check.fails() for check in checks), lit(False))


def find_type_mismatches(
    df: DataFrame, expected: StructType = CLEANED_TYPES
) -> dict[str, str]:
    """Map each column that doesn't match ``expected`` to its actual type, or 'absent'. Only the schema is inspected."""
    actual = dict(df.dtypes)
    return {
        f.name: actual.get(f.name, "absent")
        for f in expected
        if actual.get(f.name) != f.dataType.simpleString()
    }


def failure_cases(
    df: DataFrame, keep: Sequence[str], checks: Sequence[Check] = CLEANED_CHECKS
) -> DataFrame:
    """Return one row for each check that an input row fails.

    The output has the ``keep`` columns, ``column_name``, ``check_name`` and ``failure_case``. Checks on columns
    missing from ``df`` are skipped.
    """
    checks = [check for check in checks if check.column in df.columns]
    cases = [
        when(check.fails(), struct(*check.labels(), col(check.column).cast("string")))
        for check in checks
    ]
    case_array = array(*[case.cast(_FAILURE_CASE_TYPE) for case in cases]).cast(
        f"array<{_FAILURE_CASE_TYPE}>"
    )
    return (
        df.filter(fails_any(checks))
        .select(*keep, inline(case_array))
        .filter(isnotnull("check_name"))
    )


def summarize_checks(
    df: DataFrame, checks: Sequence[Check] = CLEANED_CHECKS
) -> DataFrame:
    """Return each check's failure rate and its counts of checked rows, failing rows and distinct failing values."""
    # Null out passing values so that all valid rows collapse into one group before the distinct count.
    cases = {f"case_{index}": check for index, check in enumerate(checks)}
    outcomes = df.groupBy(
        *[
            when(check.fails(), array(check.column)).alias(case)
            for case, check in cases.items()
        ]
    ).count()
    summaries = [
        struct(
            *check.labels(),
            zeroifnull(F.sum("count")).alias("checked_rows"),
            zeroifnull(F.sum(when(isnotnull(case), col("count")))).alias(
                "failing_rows"
            ),
            count_distinct(get(case, 0)).alias("failing_values"),
        )
        for case, check in cases.items()
    ]
    return (
        outcomes.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .withColumn("failure_rate", try_divide("failing_rows", "checked_rows"))
    )


class Failures(NamedTuple):
    """The persisted :func:`failure_cases` and the total count of failure cases and column type mismatches."""

    cases: DataFrame
    total: int


def validate(
    df: DataFrame,
    keep: Sequence[str],
    table: Table | None = None,
    load_id: str | None = None,
    checks: Sequence[Check] = CLEANED_CHECKS,
) -> Failures:
    """Persist every failure with its row's ``keep`` columns and log a warning per failed check. No rows are dropped.

    Each warning gives the exact number of failing rows and the table that contains them. Columns with a type
    mismatch also get a warning; their values are neither cast nor checked.

    :param table: the table to append failures to, once per ``load_id``. Defaults to a new table in scratch space.
    """
    type_mismatches = find_type_mismatches(df)
    for column, actual in type_mismatches.items():
        log.warning(
            "Validation: %s is %s, expected %s",
            column,
            actual,
            CLEANED_TYPES[column].dataType.simpleString(),
        )
    table = table or Table(df.sparkSession, scratch_path(df.sparkSession, "failures"))
    applicable_checks = [
        check for check in checks if check.column not in type_mismatches
    ]
    cases = table.write(
        failure_cases(df, keep, applicable_checks), "append", load_id=load_id
    )
    failure_counts = sorted(
        cases.groupBy("column_name", "check_name").count().collect()
    )
    for column, check, count in failure_counts:
        log.warning(
            "Validation: %d rows fail %s on %s; see the table %s",
            count,
            check,
            column,
            table.location,
        )
    if not failure_counts:
        log.info("Validation: no value fails a check")
    return Failures(
        cases, len(type_mismatches) + sum(count for *_, count in failure_counts)
    )
