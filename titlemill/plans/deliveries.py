"""Plans that parse, validate and load the delivered CSV files in ``export_files``."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.jobs.deliveries import inspect_deliveries, load_deliveries
from titlemill.operators import cleaning, file_checks
from titlemill.plans.workspace import create_scratch_table
from titlemill.sources.datasets import read_dataset
from titlemill.sources.deliveries import extract_catalogue_records, parse_deliveries


def _read_parsed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_deliveries(read_dataset(spark, data_dir, "export_files"))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each readable file into string columns using its own header, replacing missing-value markers with null."""
    return cleaning.markers_to_null(
        extract_catalogue_records(_read_parsed_deliveries(spark, data_dir))
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file exists and is readable, along with its column and record counts."""
    return file_checks.file_shapes(_read_parsed_deliveries(spark, data_dir))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns and the unexpected columns of each readable file."""
    return file_checks.check_headers(_read_parsed_deliveries(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types as a read without a schema would, to reveal schema drift between files."""
    return file_checks.infer_column_types(_read_parsed_deliveries(spark, data_dir))


def file_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw, cleaned and dropped row counts per file, including files for which a step failed."""
    return file_checks.summarize_file_row_counts(
        _read_parsed_deliveries(spark, data_dir)
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that are byte-identical to an earlier one and would therefore be loaded twice."""
    return file_checks.resent_files(read_dataset(spark, data_dir, "export_files"))


def export_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into an empty table and return it, rejecting files that are unreadable or fail schema checks."""
    files_df = read_dataset(spark, data_dir, "export_files")
    table = create_scratch_table(spark, "titles")
    load_deliveries(
        inspect_deliveries(files_df), table, create_scratch_table(spark, "load-log")
    )
    return table.read()
