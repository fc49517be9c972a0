"""Counts and rankings of the stored titles."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    percentile,
    when,
    year,
)

from titlemill.functions.text import entries_or_unknown
from titlemill.operators.ranking import top, top_per_key
from titlemill.operators.skew import split_by_hot_keys
from titlemill.schemas import MAX_YEAR, MIN_YEAR

_CUBE_DIMENSIONS = ("type", "country", "release_year")


def top_countries(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unsplit country values by title count, breaking ties by country."""
    counts = titles.groupBy("country").agg(count("title").alias("title_count"))
    return top(counts, [desc("title_count"), asc_nulls_last("country")], k)


def top_countries_per_year(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by title count per release year, with their ``share`` of that year's titles."""
    counts = (
        titles.filter(isnotnull("release_year"))
        .groupBy("release_year", "country")
        .count()
    )
    year_totals = counts.groupBy("release_year").agg(F.sum("count").alias("year_count"))
    return (
        top_per_key(counts, ["release_year"], [desc("count"), "country"], k)
        .join(year_totals, "release_year")
        .select(
            "release_year",
            "place",
            "country",
            col("count").alias("title_count"),
            (col("count") / col("year_count")).alias("share"),
        )
    )


def top_genres_per_country(titles: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` genres per individual country; a title counts for each of its countries and genres."""
    counts = (
        titles.groupBy("country", "listed_in")
        .count()
        .withColumn("country", explode(entries_or_unknown("country")))
        .withColumn("genre", explode(entries_or_unknown("listed_in")))
        .groupBy("country", "genre")
        .agg(F.sum("count").alias("title_count"))
    )
    top_genres = top_per_key(counts, ["country"], [desc("title_count"), "genre"], k)
    return top_genres.select("country", "place", "genre", "title_count")


def build_cube(titles: DataFrame) -> DataFrame:
    """Build a cube of row counts, distinct titles and missing date rates over type, country and release year.

    ``grouped_by`` names the grouping set, which distinguishes a subtotal from a null value.

    ``DataFrame.cube`` with a distinct count would shuffle every title eight times. Instead, the distinct dimension
    combinations are partitioned by title, and the eight grouping sets are expanded and deduplicated within each
    partition. Only hot keys, such as placeholder titles, are shuffled by cube cell to avoid skewed tasks.
    """
    regular_counts, hot_counts = map(
        _count_title_combinations, split_by_hot_keys(titles, ["title"])
    )
    return (
        _expand_to_cube_cells(regular_counts.repartition("title"))
        .union(_expand_to_cube_cells(hot_counts))
        .groupBy("grouped_by", *_CUBE_DIMENSIONS)
        .agg(
            F.sum("rows").alias("title_count"),
            count("title").alias("distinct_titles"),
            (F.sum("undated") / F.sum("rows")).alias("missing_date_rate"),
        )
    )


def _count_title_combinations(titles: DataFrame) -> DataFrame:
    aggregates = count("*").alias("rows"), count_if(isnull("date_added")).alias(
        "undated"
    )
    return titles.groupBy("title", *_CUBE_DIMENSIONS).agg(*aggregates)


def _expand_to_cube_cells(counts: DataFrame) -> DataFrame:
    """Sum each title's ``rows`` and ``undated`` counts for every cube cell that it belongs to."""
    subsets = [
        subset
        for size in range(len(_CUBE_DIMENSIONS) + 1)
        for subset in combinations(_CUBE_DIMENSIONS, size)
    ]
    labels = [",".join(subset) or "all" for subset in subsets]
    masked_dimensions = {
        name: when(col("grouped_by").contains(name), col(name))
        for name in _CUBE_DIMENSIONS
    }
    return (
        counts.withColumn("grouped_by", explode(lit(labels)))
        .withColumns(masked_dimensions)
        .groupBy("title", "grouped_by", *_CUBE_DIMENSIONS)
        .agg(F.sum("rows").alias("rows"), F.sum("undated").alias("undated"))
    )


def release_lag(titles: DataFrame) -> DataFrame:
    """Summarize the lag in years between a title's release and its addition to the catalogue, by year added and type.

    Out-of-range release years are excluded. The exact median comes from a histogram of at most 131 lags per group.
    """
    lag, row_count = col("lag"), col("count")
    histogram = (
        titles.filter(
            isnotnull("date_added") & col("release_year").between(MIN_YEAR, MAX_YEAR)
        )
        .withColumn("added_year", year("date_added"))
        .groupBy(
            "added_year", "type", (col("added_year") - col("release_year")).alias("lag")
        )
        .count()
    )
    return histogram.groupBy("added_year", "type").agg(
        F.sum(row_count).alias("title_count"),
        (F.sum(lag * row_count) / F.sum(row_count)).alias("mean_lag"),
        percentile(lag, 0.5, row_count).alias("median_lag"),
        F.max(lag).alias("max_lag"),
        (F.sum(when(lag <= 1, row_count).otherwise(0)) / F.sum(row_count)).alias(
            "fresh_share"
        ),
    )
