"""The staging model and the data marts used by dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode_outer,
    isnotnull,
    lit,
    size,
    trim,
    when,
)

from titlemill.functions.dates import parse_iso_timestamp
from titlemill.functions.numbers import strict_int
from titlemill.functions.text import entries_or_unknown, trimmed_or_unknown
from titlemill.schemas import MOVIE, TV_SHOW


def build_staging(seed: DataFrame) -> DataFrame:
    """Select the eight staging columns, trimmed and cast, from the seed rows with a non-null title.

    An unparseable date becomes null, but a year that overflows a 32-bit integer fails the job.
    """
    return seed.filter(isnotnull("title")).select(
        col("show_id").cast("string"),
        *[trim(name).alias(name) for name in ("title", "type", "country")],
        strict_int(col("release_year"), "release_year").alias("release_year"),
        parse_iso_timestamp(col("date_added").cast("string")).alias("date_added"),
        "listed_in",
        "description",
    )


def mart_aggregates(weight: Column | int = 1) -> list[Column]:
    """Return the aggregates shared by all marts: title, movie and TV show counts, and the release year range.

    Each row counts ``weight`` times.
    """
    weight = lit(weight)
    return [
        F.sum(weight).alias("title_count"),
        F.sum(when(trim("type") == MOVIE, weight).otherwise(0)).alias("movie_count"),
        F.sum(when(trim("type") == TV_SHOW, weight).otherwise(0)).alias(
            "tv_show_count"
        ),
        F.min("release_year").alias("min_release_year"),
        F.max("release_year").alias("max_release_year"),
    ]


def _rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up rows produced by :func:`mart_aggregates`."""
    return [
        *[
            F.sum(name).alias(name)
            for name in ("title_count", "movie_count", "tv_show_count")
        ],
        F.min("min_release_year").alias("min_release_year"),
        F.max("max_release_year").alias("max_release_year"),
    ]


def build_country_mart(titles: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate titles by trimmed country; null and empty values become 'Unknown', and country lists aren't split."""
    return titles.groupBy(trimmed_or_unknown("country").alias("country")).agg(
        *mart_aggregates(weight)
    )


def add_to_country_mart(mart: DataFrame, batch: DataFrame) -> DataFrame:
    """Incrementally merge ``batch`` into the existing mart, reporting each country's ``batch_rows``."""
    batch_mart = build_country_mart(batch).withColumn("batch_rows", col("title_count"))
    return (
        mart.withColumn("batch_rows", lit(0))
        .unionByName(batch_mart)
        .groupBy("country")
        .agg(*_rollup_aggregates(), F.sum("batch_rows").alias("batch_rows"))
    )


def build_exploded_mart(
    titles: DataFrame, list_column: str, entry_column: str
) -> DataFrame:
    """Explode a comma-separated column and aggregate by entry; a title counts in full for each of its entries.

    ``weighted_titles`` instead splits each title evenly across its entries, so it sums to the number of titles.
    Rows are pre-aggregated by the unsplit list, so each distinct list is split only once.
    """
    list_totals = titles.groupBy(col(list_column).alias("entries")).agg(
        *mart_aggregates()
    )
    return (
        list_totals.withColumn("entries", entries_or_unknown("entries"))
        .withColumn("share", col("title_count") / size("entries"))
        .withColumn(entry_column, explode_outer("entries"))
        .groupBy(entry_column)
        .agg(*_rollup_aggregates(), F.sum("share").alias("weighted_titles"))
    )


def sort_by_title_count(mart: DataFrame) -> DataFrame:
    """Sort a mart for display: by title count descending, then by its key column."""
    return mart.orderBy(desc("title_count"), mart.columns[0])
