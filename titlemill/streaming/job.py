"""Base class for streaming jobs: an output directory, a checkpoint, and per-batch load IDs for idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from titlemill.sources.files import Location
from titlemill.sources.table import Table

# Defaults that the session can override: keep state on disk rather than on the heap, and upload only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory and resumes from it on restart."""

    # The dataset that defines the input schema.
    dataset = "title_feed"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.folder = Location(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def take(self, batch_df: DataFrame, load_id: str) -> None:
        """Write one micro-batch. Must be idempotent: an interrupted batch is retried with the same ``load_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last processed batch."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        :param trigger_interval: the processing-time interval, such as '1 minute'. If omitted, the query
            processes all available input and stops.
        :param partitions: overrides the session's shuffle partitions. A stateful query keeps the partition
            count it was first started with, and each partition adds overhead to every batch.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(
                lambda batch_df, batch_id: self.take(
                    batch_df, _load_id(batch_df, batch_id)
                )
            )
        )
        settings = {
            key: value
            for key, value in _STATE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _temporary_spark_conf(self.spark, settings):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df, partitions=partitions).awaitTermination()
        return self.result()

    def _table(self, name: str) -> Table:
        return Table(self.spark, self.folder / name)


def is_first_batch(load_id: str) -> bool:
    """Return whether this is the first batch of its checkpoint, and therefore has no prior state."""
    return load_id.endswith("-0")


def _load_id(batch_df: DataFrame, batch_id: int) -> str:
    # Batch IDs reset with a new checkpoint. The query ID is unique per checkpoint and stable across restarts.
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them at startup, so they can then be restored."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
