"""Queries that run the streaming jobs over a dataset replayed in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.sources.scratch import scratch_path
from titlemill.streaming.catalogue import (
    CleanedTitles,
    CountryMart,
    CurrentShows,
    LiveReport,
)
from titlemill.streaming.deliveries import FileIngest
from titlemill.streaming.events import DailyCounts, GradeCounts, ValidationLog
from titlemill.streaming.inputs import replay_dataset, estimate_replay_partitions
from titlemill.streaming.job import StreamJob


def _run_stream_to_completion(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    stream = replay_dataset(spark, data_dir, job_cls.dataset)
    return job_cls(spark, scratch_path(spark, "stream")).catch_up(
        stream, estimate_replay_partitions(spark, data_dir, job_cls.dataset)
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each delivered file on arrival and return the load log."""
    return _run_stream_to_completion(FileIngest, spark, data_dir).select(
        "file_id", "status", "stored_rows"
    )


def stream_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the feed, keeping the first record per title and date across all batches."""
    return _run_stream_to_completion(CleanedTitles, spark, data_dir)


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed records and return the latest record for each show."""
    return _run_stream_to_completion(CurrentShows, spark, data_dir)


def stream_mart_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the country mart as shows are added or change country, type or year."""
    return _run_stream_to_completion(CountryMart, spark, data_dir)


def stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the JSON report of the cleaned feed after every batch."""
    return _run_stream_to_completion(LiveReport, spark, data_dir)


def stream_validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate feed records on arrival and return the log of failed checks."""
    return _run_stream_to_completion(ValidationLog, spark, data_dir)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records per day, attributing late arrivals to the day they were exported."""
    return _run_stream_to_completion(DailyCounts, spark, data_dir)


def stream_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manually entered scores by day and grade."""
    return _run_stream_to_completion(GradeCounts, spark, data_dir)
