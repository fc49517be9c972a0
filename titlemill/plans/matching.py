"""Entity resolution plans that find stored titles likely to refer to the same work."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators import matching
from titlemill.sources.datasets import read_dataset


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that differ only in case, whitespace or Unicode normalization form."""
    return matching.find_spelling_variants(
        read_dataset(spark, data_dir, "stored_titles")
    )


def title_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of titles with the same release year and an edit distance of one."""
    return matching.find_typo_pairs(read_dataset(spark, data_dir, "stored_titles"))


def title_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a group ID shared by all rows for the same work, across renamed titles and reissued IDs."""
    return matching.assign_identity_groups(
        read_dataset(spark, data_dir, "stored_titles")
    )
