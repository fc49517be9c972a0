"""SQL queries against the ``stored_titles`` table."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.jobs import statements
from titlemill.sources.datasets import read_dataset

TITLES_BY_DECADE = """
    SELECT release_year - release_year % 10 AS decade, type, count(*) AS title_count, max(date_added) AS last_added
    FROM titles
    WHERE release_year BETWEEN 1900 AND 2030
    GROUP BY ALL
    ORDER BY decade, title_count DESC
"""


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_titles")


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = TITLES_BY_DECADE
) -> DataFrame:
    """Run a query with the stored table exposed as ``titles``; the default counts titles by decade and type."""
    return statements.run_query(_stored(spark, data_dir), statement)


def stored_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows by running an empty statement, which defaults to a full table scan."""
    return statements.run_query(_stored(spark, data_dir), "")


def titles_of_year(
    spark: SparkSession, data_dir: str, year: int = statements.SAMPLE_YEAR
) -> DataFrame:
    """Return the stored titles released in ``year``."""
    return statements.titles_of_year(_stored(spark, data_dir), year)


def titles_and_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and type of every stored row."""
    return statements.titles_and_types(_stored(spark, data_dir))


def recent_movies(
    spark: SparkSession, data_dir: str, year: int = statements.SAMPLE_YEAR
) -> DataFrame:
    """Return the stored movies released in or after ``year``."""
    return statements.movies_since(_stored(spark, data_dir), year)


def country_title_count(
    spark: SparkSession, data_dir: str, country: str = statements.SAMPLE_COUNTRY
) -> DataFrame:
    """Count the stored titles for ``country``."""
    return statements.count_titles_for_country(_stored(spark, data_dir), country)
