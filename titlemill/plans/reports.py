"""Reporting plans for the cleaned export: JSON and HTML reports, and their sections as typed DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from titlemill.operators import cleaning, report
from titlemill.sources.datasets import read_dataset
from titlemill.sources.reports import read_report, write_reports
from titlemill.sources.scratch import materialize, scratch_path


def _read_cleaned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(read_dataset(spark, data_dir, "titles_raw"))


def _count_by_dimension(
    spark: SparkSession, data_dir: str, dimension: str
) -> DataFrame:
    return report.tally(_read_cleaned_export(spark, data_dir), dimensions=[dimension])


def _write_and_read_report(spark: SparkSession, data_dir: str, page: bool) -> DataFrame:
    path = f"{scratch_path(spark, 'reports')}/report.json"
    write_reports(_read_cleaned_export(spark, data_dir), path, page=page)
    return read_report(spark, path)


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON report and read it back, one row per entry."""
    return _write_and_read_report(spark, data_dir, page=False)


def report_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the HTML page alongside the JSON report and return its entries: cards, types, country bars and years."""
    return report.build_page_entries(_write_and_read_report(spark, data_dir, page=True))


def report_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's title count, distinct country count and missing date rate in one row."""
    return report.totals(_count_by_dimension(spark, data_dir, "country"))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per type, sorted by descending count; a missing type stays null."""
    type_counts_df = report.type_counts(
        _count_by_dimension(spark, data_dir, "type")
    ).orderBy(desc("n"), "first_seen")
    return type_counts_df.select(
        col("label").alias("type"), col("n").alias("title_count")
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by title count, breaking ties by first appearance in the export."""
    top_countries_df = report.top_country_counts(
        _count_by_dimension(spark, data_dir, "country")
    )
    return top_countries_df.select(
        "place", col("label").alias("country"), col("n").alias("title_count")
    )


def titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per non-null release year, sorted by ascending year."""
    year_counts_df = report.year_counts(
        _count_by_dimension(spark, data_dir, "release_year")
    )
    release_year = col("label").cast("bigint").alias("release_year")
    return year_counts_df.select(release_year, col("n").alias("title_count")).orderBy(
        "release_year"
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure type, country and year drift between the stored titles and the cleaned export to detect a bad export."""
    stored_counts_df = report.tally(
        read_dataset(spark, data_dir, "stored_titles"), order="row_id"
    )
    return report.compute_drift(
        materialize(stored_counts_df, "tally"),
        materialize(report.tally(_read_cleaned_export(spark, data_dir)), "tally"),
    )
