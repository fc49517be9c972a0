"""Audits of the rows and values that cleaning silently drops or sets to null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from titlemill.functions.dates import DATE_FORMS, parse_long_date
from titlemill.functions.numbers import parse_whole_number
from titlemill.functions.text import (
    is_missing_marker,
    named,
    null_if_missing_marker,
    trimmed_or_unknown,
)
from titlemill.operators.cleaning import drop_untitled, apply_row_rules
from titlemill.operators.ranking import first_per_key
from titlemill.operators.skew import lookup_join
from titlemill.schemas import CATALOGUE_COLUMNS, DUPLICATE_KEY
from titlemill.sources.scratch import materialize

_DATE_LOSS_COLUMNS = ("row_count", "lost_dates", "dropped_rows", "recoverable_rows")


def _with_duplicate_groups(
    df: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    """Join each row to the ``kept_seq`` and ``group_rows`` of its duplicate group (same title and date), if any.

    Only the key columns are shuffled to find the duplicate keys, which are usually few.
    """
    duplicate_groups = (
        df.filter(isnotnull(key_columns[0]))
        .groupBy(*key_columns)
        .agg(F.min("seq").alias("kept_seq"), count("*").alias("group_rows"))
        .filter(col("group_rows") > 1)
    )
    return lookup_join(
        df,
        materialize(duplicate_groups, "duplicate-groups"),
        key_columns,
        spread_by="seq",
        how=how,
    )


def dropped_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, with the ``reason`` and, for duplicates, the ``kept_seq``."""
    key_exprs = {
        "_title": null_if_missing_marker("title"),
        "_date": parse_long_date(col("date_added")),
    }
    reason = when(isnull("_title"), "no_title").when(
        col("seq") > col("kept_seq"), "duplicate"
    )
    return (
        _with_duplicate_groups(raw.withColumns(key_exprs), list(key_exprs), "left")
        .select(
            "seq",
            reason.alias("reason"),
            "kept_seq",
            *map(named, raw.drop("seq").columns),
        )
        .filter(isnotnull("reason"))
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Count the rows whose value differs from the retained row's, per duplicate group and column.

    The count is the group size minus the number of rows that share the retained row's value.
    """
    typed = apply_row_rules(raw)
    value_columns = [
        named(name).cast("string").alias(name)
        for name in typed.drop("seq", *DUPLICATE_KEY).columns
    ]
    group_columns = ["kept_seq", "title", "group_rows"]
    return (
        _with_duplicate_groups(typed, DUPLICATE_KEY, "inner")
        .unpivot([*group_columns, "seq"], value_columns, "column_name", "value")
        .groupBy(*group_columns, "column_name", "value")
        .agg(
            F.min("seq").alias("first_seq"),
            (col("group_rows") - count("*")).alias("differing_rows"),
        )
        .filter((col("first_seq") == col("kept_seq")) & (col("differing_rows") > 0))
        .select("kept_seq", "column_name", "title", "group_rows", "differing_rows")
    )


def find_parse_failures(raw: DataFrame) -> DataFrame:
    """Return each non-missing date or year string that parses to null, with its row count and first ``seq``."""
    failures = [
        when(
            parse(col(name)).isNull() & ~is_missing_marker(name),
            struct(lit(name).alias("column_name"), col(name).alias("raw_value")),
        )
        for name, parse in (
            ("date_added", parse_long_date),
            ("release_year", parse_whole_number),
        )
    ]
    return (
        raw.select("seq", inline(array(*failures)))
        .filter(isnotnull("column_name"))
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"), F.min("seq").alias("first_seq"))
    )


def recover_dates(
    raw: DataFrame, forms: Sequence[str] = tuple(DATE_FORMS)
) -> DataFrame:
    """Parse the trimmed ``date_added`` with the first matching format in ``forms``, recorded in ``date_form``.

    ``date_form`` is 'missing' for null or a missing-value marker, and 'unreadable' if no format matches.
    """
    raw_date = col("date_added")
    parsed_dates = {f"_{form}": DATE_FORMS[form](trim(raw_date)) for form in forms}
    matched_format = coalesce(
        *[
            when(isnotnull(parsed_column), name)
            for parsed_column, name in zip(parsed_dates, forms)
        ],
        when(~is_missing_marker("date_added"), "unreadable").otherwise("missing"),
    )
    recovered = {"date_added": coalesce(*parsed_dates), "date_form": matched_format}
    return raw.withColumns(parsed_dates).withColumns(recovered).drop(*parsed_dates)


def summarize_date_losses(raw: DataFrame) -> DataFrame:
    """Summarize the data lost by parsing only the export's date format, per ``date_form`` of :func:`recover_dates`.

    ``row_count`` counts the rows with a title, ``lost_dates`` those whose date cleaning sets to null, and
    ``dropped_rows`` those removed as duplicates. ``recoverable_rows`` counts the dropped rows that would be
    retained if all known formats were parsed.
    """
    titled = drop_untitled(raw).select(
        "seq", "title", "date_added", parse_long_date(col("date_added")).alias("read")
    )
    groups = recover_dates(titled).groupBy("title", "read", "date_added", "date_form")
    groups = materialize(
        groups.agg(F.min("seq").alias("seq"), count("*").alias("rows")), "date-forms"
    )
    retained, retained_all_formats = (
        first_per_key(groups, ["title", date], ["seq"])
        for date in ("read", "date_added")
    )
    lost_dates = when(
        isnull("read") & (col("date_form") != "missing"), col("rows")
    ).otherwise(0)
    return (
        groups.select("date_form", "rows", lost_dates, "rows", lit(0))
        .union(retained.selectExpr("date_form", "0", "0", "-1", "0"))
        .union(
            retained_all_formats.join(retained, "seq", "left_anti").selectExpr(
                "date_form", "0", "0", "0", "1"
            )
        )
        .toDF("date_form", *_DATE_LOSS_COLUMNS)
        .groupBy("date_form")
        .agg(*[F.sum(name).alias(name) for name in _DATE_LOSS_COLUMNS])
    )


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = CATALOGUE_COLUMNS
) -> DataFrame:
    """Profile each string column: null, missing-marker and exact distinct counts, maximum length and mode."""
    counts = (
        raw.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_columns = raw.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    row_count = col("count")
    non_missing = null_if_missing_marker("value")
    most_frequent = F.min(
        when(non_missing.isNotNull(), struct((-row_count).alias("fewer"), "value"))
    )
    null_rows = zeroifnull(F.sum(when(isnull("value"), row_count)))
    marker_rows = zeroifnull(F.sum(when(is_missing_marker("value"), row_count)))
    return (
        counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            null_rows.alias("null_rows"),
            marker_rows.alias("marker_rows"),
            try_divide(null_rows + marker_rows, F.sum(row_count)).alias("missing_rate"),
            count(non_missing).alias("distinct_values"),
            F.max(length(non_missing)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["fewer"]).alias("top_rows"),
        )
    )


def find_country_count_mismatches(titles: DataFrame) -> DataFrame:
    """Return countries with a higher row count in the mart (trimmed values) than in the report (untrimmed values)."""
    spellings = titles.groupBy(col("country").alias("spelling")).count()
    exact_match_count = when(col("spelling") == col("country"), col("count")).otherwise(
        0
    )
    return (
        spellings.withColumn("country", trimmed_or_unknown("spelling"))
        .groupBy("country")
        .agg(
            F.sum("count").alias("mart_rows"),
            F.sum(exact_match_count).alias("report_rows"),
            (F.sum("count") - F.sum(exact_match_count)).alias("gap"),
            count("*").alias("spellings"),
        )
        .filter(col("gap") > 0)
    )
