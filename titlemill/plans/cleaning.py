"""Cleaning plans for the ``titles_raw`` export: full cleaning, individual rules and data loss audits."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators import audits, cleaning, feed, validation
from titlemill.plans.workspace import create_scratch_table
from titlemill.sources.datasets import read_dataset
from titlemill.sources.scratch import materialize


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "titles_raw")


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing values, dates, years and countries, deduplicate the export and log validation failures."""
    cleaned_df = materialize(cleaning.clean(_read_export(spark, data_dir)), "cleaned")
    validation.validate(cleaned_df, keep=["seq"])
    return cleaned_df


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the export's missing-value markers with null, without any other cleaning."""
    return cleaning.markers_to_null(_read_export(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the row-level cleaning rules to the export without deduplicating it."""
    return cleaning.apply_row_rules(_read_export(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a cleaning dry run in one row: dropped row counts by reason and validation metrics for the rest."""
    return feed.summarize_runs(_read_export(spark, data_dir))


def dropped_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarantine table of rows dropped by cleaning, with the reason and the ``seq`` of the row kept instead."""
    return create_scratch_table(
        spark, "quarantine", audits.dropped_rows(_read_export(spark, data_dir))
    ).read()


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns where deduplication loses data because dropped rows differ from the retained row."""
    return audits.duplicate_conflicts(_read_export(spark, data_dir))


def completed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export and fill each retained row's missing values from its dropped duplicates."""
    return cleaning.clean_and_fill_nulls(_read_export(spark, data_dir))


def parse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date and year strings that fail to parse and become null."""
    return audits.find_parse_failures(_read_export(spark, data_dir))


def recover_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date with all known formats to recover dates that don't match the export format."""
    return audits.recover_dates(
        _read_export(spark, data_dir).select("seq", "date_added")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: missing and distinct counts, maximum length and most frequent value."""
    return audits.profile_columns(_read_export(spark, data_dir))
