"""Streaming jobs that upsert feed records to maintain tables, the country mart and the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from titlemill.operators import feed, marts, report
from titlemill.schemas import DUPLICATE_KEY
from titlemill.sources.reports import read_report, write_reports_from_counts
from titlemill.streaming.job import StreamJob
from titlemill.streaming.keyed import KeyedTable


class CleanedTitles(StreamJob):
    """Cleans the feed and deduplicates it by title and date, keeping the earliest exported record."""

    def __init__(self, spark: SparkSession, folder: object):
        super().__init__(spark, folder)
        self.titles = KeyedTable(
            self._table("titles"), DUPLICATE_KEY, latest_wins=False
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feed.typed_records(stream_df)

    def take(self, batch_df: DataFrame, load_id: str) -> None:
        self.titles.upsert(batch_df, load_id)

    def result(self) -> DataFrame:
        return self.titles.read()


class CurrentShows(StreamJob):
    """Maintains the latest exported record for each show."""

    def __init__(self, spark: SparkSession, folder: object):
        super().__init__(spark, folder)
        self.shows = KeyedTable(self._table("shows"), ["show_id"], latest_wins=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feed.show_records(stream_df)

    def take(self, batch_df: DataFrame, load_id: str) -> None:
        self.shows.upsert(batch_df, load_id)

    def result(self) -> DataFrame:
        return self.shows.read()


class CountryMart(CurrentShows):
    """Incrementally maintains the country mart of current shows from each batch's changes.

    A minimum does not support retractions, so the mart is derived from show counts per country, type and year.
    """

    _CELL = ("country", "type", "release_year")

    def __init__(self, spark: SparkSession, folder: object):
        super().__init__(spark, folder)
        self.cells = self._table("cells")
        self.mart = self._table("mart_by_country")

    def take(self, batch_df: DataFrame, load_id: str) -> None:
        with self.shows.upserting(batch_df, load_id, self._CELL) as changes_df:
            deltas_df = changes_df.select(*self._CELL, col("sign").alias("shows"))
            if self.cells.exists():
                deltas_df = deltas_df.unionByName(self.cells.read())
            counts_df = (
                deltas_df.groupBy(*self._CELL)
                .agg(F.sum("shows").alias("shows"))
                .filter(col("shows") > 0)
            )
            stored_counts_df = self.cells.write(counts_df, load_id=load_id)
        self.mart.write(marts.build_country_mart(stored_counts_df, weight=col("shows")))
        self.cells.discard_own_expired()
        self.mart.discard_own_expired()

    def result(self) -> DataFrame:
        return self.mart.read()


class LiveReport(CleanedTitles):
    """Rewrites the cleaned feed's JSON report after every batch, using incrementally updated counts."""

    def __init__(self, spark: SparkSession, folder: object):
        super().__init__(spark, folder)
        self.tally = self._table("tally")
        self.report_path = str(self.folder / "report.json")

    def take(self, batch_df: DataFrame, load_id: str) -> None:
        with self.titles.upserting(
            batch_df, load_id, report.COUNTED_COLUMNS
        ) as changes_df:
            previous_counts_df = self.tally.read() if self.tally.exists() else None
            counts_df = self.tally.write(
                report.apply_count_deltas(previous_counts_df, changes_df),
                load_id=load_id,
            )
        while ties := report.find_unresolved_ties(counts_df):
            counts_df = self.tally.write(
                report.recount_labels(
                    counts_df, ties, self.titles.read_where(report.has_label(ties))
                )
            )
        write_reports_from_counts(counts_df, self.report_path, page=False)
        self.tally.discard_own_expired()

    def result(self) -> DataFrame:
        return read_report(self.spark, self.report_path)
