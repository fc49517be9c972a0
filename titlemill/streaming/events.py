"""Streaming jobs that process each event exactly once, despite duplicate or late delivery.

Seen events are tracked in Spark's state store. There is no watermark, because it would drop late data; the
state is a few narrow columns per event, stored on disk.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from titlemill.functions.grades import grade
from titlemill.functions.text import null_if_missing_marker
from titlemill.operators import feed, validation
from titlemill.streaming.job import StreamJob, is_first_batch


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives. Requires output mode 'update'.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation combines them map-side.
    In a stream the current timestamp identifies the micro-batch, and is unchanged when the batch is retried.
    """
    return (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class _EventJob(StreamJob):
    """Updates a table with each batch's new events. A new checkpoint resets both the state and the table."""

    output_mode = "update"
    table_name = "totals"

    def __init__(self, spark: SparkSession, folder: object):
        super().__init__(spark, folder)
        self.table = self._table(self.table_name)

    @abstractmethod
    def events(self, stream_df: DataFrame) -> DataFrame:
        """Select the event ID and any other columns the table needs."""

    @abstractmethod
    def store(self, events_df: DataFrame, load_id: str) -> None:
        """Write new, deduplicated events to the table."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(self.events(stream_df))

    def take(self, batch_df: DataFrame, load_id: str) -> None:
        if self.table.holds(load_id):
            # The state store is only updated if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, load_id)
            self.table.discard_own_expired()

    def result(self) -> DataFrame:
        return self.table.read()

    def _with_stored(self, df: DataFrame, load_id: str) -> DataFrame:
        return df if is_first_batch(load_id) else df.unionByName(self.table.read())


class DailyCounts(_EventJob):
    """Tracks total, untitled and late (over 24 hours) record counts and the latest arrival time per export day."""

    def events(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "seq",
            "exported_at",
            "received_at",
            null_if_missing_marker("title").isNull().alias("untitled"),
        )

    def store(self, events_df: DataFrame, load_id: str) -> None:
        counts_df = feed.with_export_day(events_df).selectExpr(
            feed.EXPORT_DAY,
            "1 AS records",
            "int(untitled) AS no_title_records",
            "int(received_at > exported_at + INTERVAL 24 HOURS) AS late_records",
            "received_at AS last_received_at",
        )
        totals_df = (
            self._with_stored(counts_df, load_id)
            .groupBy(feed.EXPORT_DAY)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("records", "no_title_records", "late_records")
                ],
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        self.table.write(totals_df, load_id=load_id)


class GradeCounts(_EventJob):
    """Counts score entries by entry day and grade."""

    dataset = "score_entries"

    def events(self, stream_df: DataFrame) -> DataFrame:
        entry_day = col("entered_at").cast("date")
        return stream_df.select(
            "entry_id", entry_day.alias("entry_day"), grade(col("score")).alias("grade")
        )

    def store(self, events_df: DataFrame, load_id: str) -> None:
        counts_df = self._with_stored(
            events_df.selectExpr("entry_day", "grade", "1 AS entries"), load_id
        )
        self.table.write(
            counts_df.groupBy("entry_day", "grade").agg(
                F.sum("entries").alias("entries")
            ),
            load_id=load_id,
        )


class ValidationLog(_EventJob):
    """Logs each feed validation failure once. Only failures are kept in state, and they never stop the stream."""

    table_name = "failures"

    def events(self, stream_df: DataFrame) -> DataFrame:
        return validation.failure_cases(
            feed.typed_records(stream_df), keep=["seq", "exported_at"]
        )

    def store(self, events_df: DataFrame, load_id: str) -> None:
        self.table.write(
            events_df,
            "replace" if is_first_batch(load_id) else "append",
            load_id=load_id,
        )
