"""Operators for the daily export feed: per-day cleaning, latest record per show and run metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from titlemill.functions.text import null_if_missing_marker
from titlemill.operators import cleaning, validation
from titlemill.operators.ranking import first_per_key
from titlemill.schemas import CORE_COLUMNS, DUPLICATE_KEY

EXPORT_DAY = "export_day"

# The order in which the source wrote its records, regardless of arrival order.
EXPORT_ORDER = ("exported_at", "seq")


def latest_first() -> list[Column]:
    return [desc(name) for name in EXPORT_ORDER]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, so comparisons with feed timestamps don't depend on the time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def with_export_day(feed: DataFrame) -> DataFrame:
    """Add each record's export date; late-arriving records are also assigned to the day they were exported."""
    return feed.withColumn(EXPORT_DAY, col("exported_at").cast("date"))


def clean_by_day(feed: DataFrame) -> DataFrame:
    """Clean each day's export independently, using a single shuffle for all days."""
    return cleaning.clean(with_export_day(feed), within=[EXPORT_DAY]).select(
        EXPORT_DAY, "seq", *CORE_COLUMNS
    )


def arrived_on_time() -> Column:
    """Return a predicate for records that arrived in time for their export day's run."""
    return col("received_at").cast("date") <= col("exported_at").cast("date")


def compute_backfill_impact(feed: DataFrame) -> DataFrame:
    """Compute how backfilling late-arriving records would change each export day's same-day load.

    Of the day's ``cleaned_rows``, ``added_rows`` are new and ``displaced_rows`` replace a record with the same
    title and date. ``settled_at`` is the latest arrival time among the cleaned rows.
    """
    deduplicated = (
        cleaning.apply_row_rules(with_export_day(feed))
        .groupBy(EXPORT_DAY, *DUPLICATE_KEY)
        .agg(
            F.min("seq").alias("final"),
            F.min(when(arrived_on_time(), col("seq"))).alias("loaded"),
            min_by("received_at", "seq").alias("received_at"),
        )
    )
    return deduplicated.groupBy(EXPORT_DAY).agg(
        count("*").alias("cleaned_rows"),
        count_if(isnull("loaded")).alias("added_rows"),
        count_if(col("loaded") != col("final")).alias("displaced_rows"),
        F.max("received_at").alias("settled_at"),
    )


def typed_records(feed: DataFrame) -> DataFrame:
    """Apply the row-level cleaning rules and select ``seq``, ``exported_at`` and the core columns."""
    return cleaning.apply_row_rules(feed).select("seq", "exported_at", *CORE_COLUMNS)


def show_records(feed: DataFrame) -> DataFrame:
    """Return the typed records with a non-null ``show_id``."""
    return typed_records(feed).filter(isnotnull("show_id"))


def latest_per_show(feed: DataFrame) -> DataFrame:
    """Return the most recently exported record for each show."""
    return first_per_key(show_records(feed), ["show_id"], latest_first())


def snapshot_as_of(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a point-in-time snapshot: each show's latest record among those received before ``cutoff``."""
    return latest_per_show(
        feed.filter(col("received_at") < timestamp_ntz_literal(cutoff))
    )


def summarize_runs(raw: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Summarize cleaning per run: dropped row counts by reason, and data quality metrics for the remaining rows.

    :param runs: the columns that identify a run; if empty, all rows are treated as one run.
    """
    typed = (
        raw.withColumns(
            {name: null_if_missing_marker(name) for name in ("title", "type")}
        )
        .transform(cleaning.parse_date_added)
        .transform(cleaning.parse_release_year)
        .transform(cleaning.fill_country)
    )
    groups = typed.groupBy(*runs, *DUPLICATE_KEY).agg(
        count("*").alias("copies"),
        min_by(validation.fails_any(), "seq").alias("invalid"),
    )
    has_title = isnotnull("title")
    group_size = col("copies")
    return groups.groupBy(*runs).agg(
        zeroifnull(F.sum(group_size)).alias("raw_rows"),
        zeroifnull(F.sum(when(~has_title, group_size))).alias("no_title_rows"),
        zeroifnull(F.sum(when(has_title, group_size - 1))).alias("duplicate_rows"),
        count_if(has_title).alias("cleaned_rows"),
        count_if(has_title & col("invalid")).alias("invalid_rows"),
        try_divide(
            count_if(has_title & isnull("date_added")), count_if(has_title)
        ).alias("missing_date_rate"),
    )
