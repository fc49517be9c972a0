"""Validation and data tests."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.jobs.models import Models
from titlemill.operators import audits, cleaning, data_tests, validation
from titlemill.sources.datasets import read_dataset
from titlemill.sources.scratch import scratch_path


def validation_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed checks for each row of the cleaned export and log the failures as warnings."""
    return validation.validate(
        cleaning.clean(read_dataset(spark, data_dir, "titles_raw")), keep=["seq"]
    ).cases


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-cleaning validation checks on ``title_handover`` and summarize the results per check."""
    return validation.summarize_checks(read_dataset(spark, data_dir, "title_handover"))


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data tests on the seed, staging view and mart built from ``title_handover``."""
    models = Models(spark, scratch_path(spark, "models"))
    return models.build(read_dataset(spark, data_dir, "title_handover")).test_results


def model_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``title_handover`` rows that fail data tests, for manual correction."""
    failures_df = data_tests.failing_seed_rows(
        read_dataset(spark, data_dir, "title_handover")
    )
    return failures_df.select("test_name", "show_id", "title", "type", "release_year")


def unaccepted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``type`` values in ``title_handover`` that fail the accepted-values test, with their row counts."""
    return data_tests.unaccepted_values(
        read_dataset(spark, data_dir, "title_handover"), "type"
    )


def repeated_show_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored show IDs that fail the uniqueness test."""
    return data_tests.find_duplicate_show_ids(
        read_dataset(spark, data_dir, "stored_titles")
    )


def report_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries whose report and mart counts differ because of inconsistent whitespace padding."""
    return audits.find_country_count_mismatches(
        read_dataset(spark, data_dir, "stored_titles")
    )
