"""Plans that grade the manually entered scores in ``score_entries``."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators import scores
from titlemill.sources.datasets import read_dataset


def score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each score a grade from A to F, or flag it as invalid."""
    return scores.grade_entries(read_dataset(spark, data_dir, "score_entries"))


def score_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of grades."""
    return scores.grade_distribution(read_dataset(spark, data_dir, "score_entries"))


def grades_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grades and mean score of each country's shows."""
    scores_df = read_dataset(spark, data_dir, "score_entries")
    return scores.grades_by_country(
        scores_df, read_dataset(spark, data_dir, "stored_titles")
    )


def orphan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scored shows that are missing from the catalogue; their scores are not attributed to any country."""
    scores_df = read_dataset(spark, data_dir, "score_entries")
    return scores.find_unknown_shows(
        scores_df, read_dataset(spark, data_dir, "stored_titles")
    )
