"""Write cleaned feed rows to a Parquet table partitioned by export day, so individual days can be backfilled."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import DateType, LongType, StructField, StructType

from titlemill.errors import SettingsError
from titlemill.operators.feed import EXPORT_DAY, clean_by_day, timestamp_ntz_literal
from titlemill.schemas import CORE_COLUMNS, cleaned_schema
from titlemill.sources.files import Location

_SCHEMA = StructType(
    [
        StructField(EXPORT_DAY, DateType()),
        StructField("seq", LongType()),
        *cleaned_schema(CORE_COLUMNS),
    ]
)


def overwrite_day_partitions(feed_df: DataFrame, path: str) -> set[date]:
    """Clean the feed by day, overwrite only the partitions that receive rows, and return their dates."""
    observation = Observation()
    (
        clean_by_day(feed_df)
        # Rebalance to coalesce a small partition into one file and split a large one across tasks.
        .hint("rebalance", EXPORT_DAY)
        .observe(observation, collect_set(EXPORT_DAY).alias("days"))
        .write.partitionBy(EXPORT_DAY)
        .option("partitionOverwriteMode", "dynamic")
        .parquet(str(path), mode="overwrite")
    )
    return set(observation.get["days"])


def backfill(feed_df: DataFrame, path: str, start_date: date, end_date: date) -> None:
    """Rebuild the partitions from ``start_date`` through ``end_date``, including late-arriving records."""
    if end_date < start_date:
        raise SettingsError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    start, end = (
        timestamp_ntz_literal(datetime.combine(day, time()))
        for day in (start_date, end_date + timedelta(days=1))
    )
    written_days = overwrite_day_partitions(
        feed_df.filter((col("exported_at") >= start) & (col("exported_at") < end)), path
    )

    # Dynamic partition overwrite skips days that no longer have any rows, so clear those explicitly.
    spark = feed_df.sparkSession
    for day in {
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    } - written_days:
        if (partition_dir := Location(spark, f"{path}/{EXPORT_DAY}={day}")).exists():
            spark.createDataFrame([], _SCHEMA).drop(EXPORT_DAY).write.parquet(
                str(partition_dir), mode="overwrite"
            )


def read_day_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned table. Filtering on ``export_day`` enables partition pruning."""
    return spark.read.schema(_SCHEMA).parquet(str(path)).select(*_SCHEMA.names)
