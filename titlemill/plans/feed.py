"""Plans for the daily exports in ``title_feed``: loading, backfills, monitoring and version history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from titlemill.jobs import backfill
from titlemill.operators import feed, history, trends
from titlemill.plans.workspace import create_scratch_table, read_stored_catalogue
from titlemill.schemas import CORE_COLUMNS
from titlemill.sources.datasets import read_dataset
from titlemill.sources.scratch import scratch_path

BACKFILL_FIRST_DAY = date(2025, 1, 13)
BACKFILL_LAST_DAY = date(2025, 2, 2)
AS_OF_TIMESTAMP = datetime(2025, 2, 1)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "title_feed")


def daily_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table after appending each daily export, cleaned independently; missing columns are null."""
    table = create_scratch_table(
        spark, "catalogue", read_stored_catalogue(spark, data_dir)
    )
    table.write(
        feed.clean_by_day(_read_feed(spark, data_dir)).select(*CORE_COLUMNS), "append"
    )
    return table.read()


def daily_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = BACKFILL_FIRST_DAY,
    last_day: date = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Load on-time records into a table partitioned by export day, backfill a date range and return the table."""
    feed_df = _read_feed(spark, data_dir)
    path = scratch_path(spark, "days")
    backfill.overwrite_day_partitions(feed_df.filter(feed.arrived_on_time()), path)
    backfill.backfill(feed_df, path, first_day, last_day)
    return backfill.read_day_partitions(spark, path)


def backfill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that late-arriving records would add or replace per export day, to choose days to backfill."""
    return feed.compute_backfill_impact(_read_feed(spark, data_dir))


def daily_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw, dropped, cleaned and invalid row counts and the missing date rate for each daily export."""
    return feed.summarize_runs(
        feed.with_export_day(_read_feed(spark, data_dir)), runs=[feed.EXPORT_DAY]
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day, flagging missing exports and volumes far above or below the trailing 7-day average."""
    return trends.volume_alerts(_read_feed(spark, data_dir))


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of each show's versions and their validity periods."""
    return create_scratch_table(
        spark,
        "history",
        history.build_version_history(feed.show_records(_read_feed(spark, data_dir))),
    ).read()


def catalog_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of the catalogue as known at ``as_of``, to reproduce a past report."""
    return feed.snapshot_as_of(_read_feed(spark, data_dir), as_of)
