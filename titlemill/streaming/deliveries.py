"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.jobs.deliveries import inspect_deliveries, load_deliveries
from titlemill.streaming.job import StreamJob


class FileIngest(StreamJob):
    """Cleans and loads, or rejects, each delivered file exactly once. The result is the load log."""

    dataset = "export_files"

    def __init__(self, spark: SparkSession, folder: object):
        super().__init__(spark, folder)
        self.store = self._table("titles")
        self.load_log = self._table("load_log")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return inspect_deliveries(stream_df)

    def take(self, batch_df: DataFrame, load_id: str) -> None:
        load_deliveries(batch_df, self.store, self.load_log, load_id)

    def result(self) -> DataFrame:
        return self.load_log.read()
