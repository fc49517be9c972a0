"""Scratch tables and job settings for named queries that write data."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.jobs.settings import Settings
from titlemill.schemas import CATALOGUE_COLUMNS
from titlemill.session import run_concurrently
from titlemill.sources.csv_files import write_csv
from titlemill.sources.datasets import read_dataset
from titlemill.sources.scratch import scratch_path
from titlemill.sources.table import Table


def create_scratch_table(
    spark: SparkSession, label: str, df: DataFrame | None = None
) -> Table:
    """Return a new scratch table populated from ``df``. Without ``df``, the table doesn't exist until written."""
    table = Table(spark, scratch_path(spark, label))
    if df is not None:
        table.write(df)
    return table


def read_stored_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue columns of ``stored_titles``."""
    return read_dataset(spark, data_dir, "stored_titles").select(*CATALOGUE_COLUMNS)


def prepare_job_settings(
    spark: SparkSession,
    data_dir: str,
    if_exists: str,
    stored_df: DataFrame | None = None,
) -> Settings:
    """Return settings for a scratch run, staging ``titles_raw`` as CSV input and ``stored_df``, if given, as the table."""
    run_dir = scratch_path(spark, "run")
    settings = Settings(
        input=f"{run_dir}/export.csv",
        cleaned_output=f"{run_dir}/cleaned.csv",
        table=f"{run_dir}/catalogue",
        report=f"{run_dir}/reports/report.json",
        if_exists=if_exists,
    )
    export_df = read_dataset(spark, data_dir, "titles_raw").orderBy("seq")
    writes = [lambda: write_csv(export_df, settings.input, CATALOGUE_COLUMNS)]
    if stored_df is not None:
        writes.append(lambda: Table(spark, settings.table).write(stored_df))
    run_concurrently(spark, *writes)
    return settings
