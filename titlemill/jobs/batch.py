"""Main batch job: clean the CSV export and write the cleaned CSV, the table and the reports."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from titlemill.errors import TableExistsError
from titlemill.jobs import statements
from titlemill.jobs.failures import FailureLog
from titlemill.jobs.settings import Settings
from titlemill.operators import breakdowns, cleaning, report
from titlemill.session import run_concurrently
from titlemill.sources.csv_files import write_csv
from titlemill.sources.exports import SEQ, open_export
from titlemill.sources.reports import write_reports_from_counts
from titlemill.sources.scratch import materialize
from titlemill.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchResult:
    """Batch job output: the export's columns, the table, its top 10 countries and optional sample query counts."""

    columns: list[str]
    table: Table
    top_countries: DataFrame
    sample_counts: DataFrame | None


def run_batch(
    spark: SparkSession, settings: Settings, show_examples: bool = False
) -> BatchResult:
    """Clean and validate the export, write it to CSV and to the table, and generate the reports.

    The reports cover only this run's rows, while the top 10 covers the whole table, including earlier appends.
    Rows that fail validation are kept, and recorded in the :class:`FailureLog` under their load id.

    The export is cleaned once, directly into a staged load, and every other output is derived from those
    Parquet files. The load is published last, so a failed run is safe to retry.
    """
    table = Table(spark, settings.table)
    run_id = uuid.uuid4().hex[:12]
    if settings.if_exists == "fail" and table.exists():
        raise TableExistsError(f"The table at {settings.table} already exists")

    log.info(
        "Cleaning %s into %s (%s)", settings.input, settings.table, settings.if_exists
    )
    with open_export(spark, settings.input) as export_df:
        columns = export_df.drop(SEQ).columns
        date_metrics = Observation()
        cleaned_df = cleaning.clean(
            export_df, date_forms=settings.date_forms, dates=date_metrics
        )
        with table.staging(
            cleaned_df, settings.if_exists, load_id=run_id, notes=[SEQ]
        ) as staged_df:
            counts_df, *_ = run_concurrently(
                spark,
                lambda: materialize(report.tally(staged_df), "tally"),
                lambda: write_csv(
                    staged_df.sortWithinPartitions(SEQ),
                    settings.cleaned_output,
                    columns,
                ),
                lambda: FailureLog(table, settings.failures).record(
                    staged_df, "main", run_id, record_no=SEQ
                ),
                lambda: cleaning.warn_of_lost_dates(date_metrics, staged_df),
            )
            write_reports_from_counts(counts_df, settings.report)

    stored_df = table.read()
    top_countries = _materialize(breakdowns.top_countries(stored_df))
    sample_counts = (
        _materialize(statements.sample_counts(stored_df)) if show_examples else None
    )
    log.info(
        "Wrote %s, %s and %s", settings.cleaned_output, settings.table, settings.report
    )
    return BatchResult(columns, table, top_countries, sample_counts)


def _materialize(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a small result (at most ten rows) to avoid recomputing it when it is displayed."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
