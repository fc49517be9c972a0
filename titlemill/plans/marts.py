"""Plans that build the staging view and the data marts."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.jobs.dimensions import Dimensions
from titlemill.jobs.models import Models, refresh_mart
from titlemill.operators import cleaning, marts
from titlemill.plans.workspace import create_scratch_table
from titlemill.sources.datasets import read_dataset
from titlemill.sources.scratch import scratch_path


def stg_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``title_handover`` as the seed table and return the staging view over it."""
    models = Models(spark, scratch_path(spark, "models"))
    return models.publish_staging(
        models.load_seed(read_dataset(spark, data_dir, "title_handover"))
    )


def mart_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country mart table from ``title_handover`` and return it sorted by descending title count."""
    models = Models(spark, scratch_path(spark, "models"))
    staging_df = models.publish_staging(read_dataset(spark, data_dir, "title_handover"))
    return marts.sort_by_title_count(models.build_mart(staging_df))


def mart_by_single_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country mart from the stored titles, counting a co-production under each of its countries."""
    mart_df = marts.build_exploded_mart(
        read_dataset(spark, data_dir, "stored_titles"), "country", "country"
    )
    return create_scratch_table(spark, "mart-by-single-country", mart_df).read()


def mart_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart metrics for each genre in the stored titles."""
    mart_df = marts.build_exploded_mart(
        read_dataset(spark, data_dir, "stored_titles"), "listed_in", "genre"
    )
    return create_scratch_table(
        spark, "mart-by-genre", mart_df.drop("weighted_titles")
    ).read()


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country mart from the stored titles, then refresh it incrementally with the cleaned export."""
    mart_table = create_scratch_table(
        spark,
        "mart-by-country",
        marts.build_country_mart(read_dataset(spark, data_dir, "stored_titles")),
    )
    return refresh_mart(
        mart_table,
        cleaning.clean(read_dataset(spark, data_dir, "titles_raw")),
        batch_id="export",
    )


def catalog_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the stored titles into title, country, genre and bridge tables, and read back the relationships."""
    dimensions = Dimensions(spark, scratch_path(spark, "dimensions"))
    dimensions.build(read_dataset(spark, data_dir, "stored_titles"))
    return dimensions.links()
