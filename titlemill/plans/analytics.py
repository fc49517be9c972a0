"""Breakdowns of the stored titles by country, genre, year and month."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators import breakdowns, coproductions, trends
from titlemill.sources.datasets import read_dataset


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_titles")


def stored_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by number of stored titles."""
    return breakdowns.top_countries(_stored(spark, data_dir))


def top_countries_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries for each release year."""
    return breakdowns.top_countries_per_year(_stored(spark, data_dir))


def top_genres_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three genres for each individual country."""
    return breakdowns.top_genres_per_country(_stored(spark, data_dir))


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report counts for every combination of type, country and release year, including all subtotals."""
    return breakdowns.build_cube(_stored(spark, data_dir))


def release_to_added_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between a title's release and its addition to the catalogue, by type and year added."""
    return breakdowns.release_lag(_stored(spark, data_dir))


def catalog_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly catalogue growth for movies, TV shows and all titles."""
    return trends.growth_by_month(_stored(spark, data_dir))


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-productions for each pair of countries."""
    return coproductions.country_pairs(_stored(spark, data_dir))


def country_coproduction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's centrality in the co-production graph."""
    return coproductions.country_centrality(_stored(spark, data_dir))
