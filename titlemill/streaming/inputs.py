"""Parquet streaming sources: a directory watched for new files, or a replay of a static dataset."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from titlemill.sources.datasets import SCHEMAS, dataset_path, read_dataset
from titlemill.sources.files import Location
from titlemill.sources.scratch import scratch_path

# Sort columns that define each dataset's arrival order.
_ARRIVAL_ORDER_COLUMNS = {
    "title_feed": ("received_at", "seq"),
    "export_files": ("received_at", "file_id"),
    "score_entries": ("entry_id",),
}

# Each batch gets one file per core, provided each file is roughly this size or larger.
_MIN_FILE_BYTES = 1024 * 1024

_BYTES_PER_PARTITION = 32 * 1024 * 1024


def read_parquet_stream(
    spark: SparkSession, input_dir: str, dataset: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, using the declared schema of ``dataset``."""
    return (
        spark.readStream.schema(SCHEMAS[dataset])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(input_dir))
    )


def replay_dataset(
    spark: SparkSession, data_dir: str, dataset: str, num_batches: int = 3
) -> DataFrame:
    """Replay a static dataset as a stream of approximately ``num_batches`` micro-batches.

    A batch consists of whole files. A dataset with enough files is streamed in place; otherwise it is
    first range-partitioned by arrival order and written to scratch storage.
    """
    df = read_dataset(spark, data_dir, dataset)
    input_dir = dataset_path(data_dir, dataset)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        max_files_per_batch = 1 + Location(spark, input_dir).size() // (
            num_batches * _MIN_FILE_BYTES
        )
        num_files = num_batches * min(
            max_files_per_batch, spark.sparkContext.defaultParallelism
        )
        input_dir = scratch_path(spark, dataset)
        # Use the row index as a tiebreaker so that duplicates of a record can also be spread across partitions.
        indexed_df = df.withColumn("place", col("_metadata.row_index"))
        indexed_df.repartitionByRange(
            num_files, *_ARRIVAL_ORDER_COLUMNS[dataset], "place"
        ).drop("place").write.parquet(input_dir)
    return read_parquet_stream(
        spark, input_dir, dataset, math.ceil(num_files / num_batches)
    )


def estimate_replay_partitions(spark: SparkSession, data_dir: str, dataset: str) -> int:
    """Estimate shuffle partitions from the dataset size and core count, capped at the session's setting."""
    partitions_for_size = math.ceil(
        Location(spark, dataset_path(data_dir, dataset)).size() / _BYTES_PER_PARTITION
    )
    target_partitions = max(partitions_for_size, spark.sparkContext.defaultParallelism)
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
