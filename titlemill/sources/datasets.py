"""Schemas and reader for the six Parquet datasets used by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from titlemill.schemas import (
    CATALOGUE_COLUMNS,
    CORE_COLUMNS,
    cleaned_schema,
    seed_schema,
    text_schema,
)


def _long_fields(*names: str) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


def _timestamp_fields(*names: str) -> list[StructField]:
    return [StructField(name, TimestampNTZType()) for name in names]


SCHEMAS = {
    # The full export as raw strings; seq is the record's position in the export.
    "titles_raw": StructType([*_long_fields("seq"), *text_schema(CATALOGUE_COLUMNS)]),
    # Daily export records as received; rows with the same seq are duplicates.
    "title_feed": StructType(
        [
            *_long_fields("seq"),
            *_timestamp_fields("exported_at", "received_at"),
            *text_schema(CORE_COLUMNS),
        ]
    ),
    # Rows stored by previous runs; row_id is the insertion order.
    "stored_titles": StructType(
        [*_long_fields("row_id"), *cleaned_schema(CATALOGUE_COLUMNS)]
    ),
    # The cleaned file used to seed the SQL models.
    "title_handover": seed_schema(CORE_COLUMNS),
    # Delivered CSV files; content is null if the file wasn't found.
    "export_files": StructType(
        [
            *_long_fields("file_id"),
            *text_schema(["file_name"]),
            *_timestamp_fields("received_at"),
            StructField("content", BinaryType()),
        ]
    ),
    # Raw, manually entered scores; rows with the same entry_id are duplicates.
    "score_entries": StructType(
        [
            *_long_fields("entry_id"),
            *text_schema(["show_id"]),
            *_timestamp_fields("entered_at"),
            *text_schema(["score"]),
        ]
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) without triggering a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
