"""End-to-end job runs that use ``titles_raw``, written to CSV, as the input export."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from titlemill.jobs.batch import run_batch
from titlemill.jobs.daily import DailyRun
from titlemill.jobs.deliveries import inspect_deliveries, load_deliveries
from titlemill.jobs.models import Models
from titlemill.operators import audits, report
from titlemill.plans.workspace import (
    prepare_job_settings,
    create_scratch_table,
    read_stored_catalogue,
)
from titlemill.session import run_concurrently
from titlemill.sources.datasets import read_dataset
from titlemill.sources.reports import read_report
from titlemill.sources.scratch import scratch_path


def batch_job_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job in replace mode and return the overwritten table."""
    settings = prepare_job_settings(
        spark, data_dir, "replace", read_stored_catalogue(spark, data_dir)
    )
    return run_batch(spark, settings).table.read()


def batch_job_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job in append mode and return the top 10 countries by scope: 'batch' (report), 'store' (table)."""
    settings = prepare_job_settings(
        spark, data_dir, "append", read_stored_catalogue(spark, data_dir)
    )
    store_top_df = run_batch(spark, settings).top_countries
    batch_top_df = read_report(spark, settings.report).filter(
        col("section") == report.TOP_COUNTRIES
    )
    return batch_top_df.select(
        lit("batch").alias("scope"),
        "place",
        col("label").alias("country"),
        col("n").alias("title_count"),
    ).unionByName(store_top_df.withColumn("scope", lit("store")))


def batch_job_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return the counts from its four sample queries."""
    return run_batch(
        spark, prepare_job_settings(spark, data_dir, "replace"), show_examples=True
    ).sample_counts


def daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-step daily job and return its summary with the table's row count and the report's title count."""
    run = DailyRun(
        spark, prepare_job_settings(spark, data_dir, "replace"), run_id="daily"
    )
    summary = run.run(retry_delay=0)
    title_count_df = read_report(spark, summary["report"]).filter(
        col("section") == report.TITLES
    )
    return title_count_df.select(
        *[
            lit(summary[name]).cast("bigint").alias(name)
            for name in ("raw_rows", "cleaned_rows", "dropped_rows")
        ],
        run.table.read().agg(count("*")).scalar().alias("stored_rows"),
        col("n").alias("reported_titles"),
    )


class _SimulatedCrash(BaseException):
    """Simulates a killed process by aborting a run without triggering retries or cleanup."""


def _simulate_crash(_written: DataFrame) -> None:
    raise _SimulatedCrash


def daily_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: abort an append run during its write, restart it and return the stored table.

    The crash is injected at the worst-case point, after all of the run's rows are written but before they are published.
    """
    settings = prepare_job_settings(
        spark, data_dir, "append", read_stored_catalogue(spark, data_dir)
    )
    with suppress(_SimulatedCrash):
        DailyRun(spark, settings, run_id="drill", audit=_simulate_crash).run(
            retry_delay=0
        )

    resumed_run = DailyRun(spark, settings, run_id="drill")
    resumed_run.run(retry_delay=0)
    return resumed_run.table.read()


def model_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (batch job, seed file, seed table, staging, mart and tests) and return the country mart."""
    models = Models(spark, scratch_path(spark, "models"))
    return models.build_from_export(
        prepare_job_settings(spark, data_dir, "replace")
    ).mart


def model_reopen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the export, load ``title_handover`` as the seed and measure mart lag from a new session."""
    models_dir = scratch_path(spark, "models")
    models = Models(spark, models_dir)
    models.build_from_export(prepare_job_settings(spark, data_dir, "replace"))
    models.load_seed(read_dataset(spark, data_dir, "title_handover"))
    return create_scratch_table(
        spark, "mart-lag", Models(spark.newSession(), models_dir).mart_lag()
    ).read()


def validation_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job, load ``export_files`` and return the validation failure table that both write to."""
    failures_table = create_scratch_table(spark, "failures")
    run_batch(
        spark,
        replace(
            prepare_job_settings(spark, data_dir, "replace"),
            failures=str(failures_table.location),
        ),
    )
    inspected_files = inspect_deliveries(read_dataset(spark, data_dir, "export_files"))
    titles_table = create_scratch_table(spark, "titles")
    load_log = create_scratch_table(spark, "load-log")
    load_deliveries(
        inspected_files, titles_table, load_log, failures=str(failures_table.location)
    )
    return failures_table.read().drop("run_id")


def date_loss_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job, which warns about unparseable dates, and count the lost dates and rows per date format."""
    date_losses_df, _ = run_concurrently(
        spark,
        lambda: audits.summarize_date_losses(
            read_dataset(spark, data_dir, "titles_raw")
        ),
        lambda: run_batch(spark, prepare_job_settings(spark, data_dir, "replace")),
    )
    return date_losses_df
