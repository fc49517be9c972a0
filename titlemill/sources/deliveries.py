"""Read and parse delivered CSV files stored as binary content, one row per file.

Each file has its own header and must be accepted or rejected independently, which ``spark.read.csv`` can't do.
Files are split into records by the task that reads them, inside the JVM and without a shuffle.
"""

from collections.abc import Sequence
from urllib.parse import unquote as unescape_uri

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    element_at,
    exists,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    substr,
    transform,
    when,
    xxhash64,
)

from titlemill.functions.csv_text import (
    with_pushdown_barrier,
    ends_inside_quotes,
    split_fields,
    split_records,
    unquote,
)
from titlemill.schemas import CATALOGUE_COLUMNS
from titlemill.sources.files import Location

STATUS_OK = "ok"

# A parsed file takes several times its original size in a single task's memory.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_delivery_folder(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Read the files in a directory as deliveries. A file gets a new ``file_id`` each time it is rewritten.

    :param max_bytes: larger files are skipped without being opened; see :func:`list_large_deliveries`.
    """
    files_df = spark.read.format("binaryFile").load(str(path))
    within_limit_df = (
        files_df if max_bytes is None else files_df.filter(col("length") <= max_bytes)
    )
    return _as_deliveries(
        within_limit_df.select("path", "modificationTime", "content").union(
            _list_empty_files(files_df)
        ),
        "content",
    )


def list_large_deliveries(
    spark: SparkSession, path: str, threshold_bytes: int
) -> DataFrame:
    """List deliveries larger than ``threshold_bytes``, without their ``content``."""
    return _as_deliveries(
        spark.read.format("binaryFile")
        .load(str(path))
        .filter(col("length") > threshold_bytes)
    )


def _as_deliveries(files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    return files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").alias("received_at"),
        *passthrough_columns,
    )


def _list_empty_files(files_df: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file, since Spark lists these files but its reader skips them."""
    spark = files_df.sparkSession
    paths = [
        unescape_uri(uri).replace(":///", ":/", 1) for uri in files_df.inputFiles()
    ]
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    empty_files = paths_df.join(files_df, "path", "left_anti").toArrow()
    mtimes_ms = [
        Location(spark, path).modified_ms() for path in empty_files["path"].to_pylist()
    ]
    file_metadata = empty_files.append_column(
        "modificationTime", pa.array(mtimes_ms, pa.timestamp("ms", "UTC"))
    )
    return spark.createDataFrame(file_metadata).withColumn("content", lit(b""))


def parse_deliveries(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into a header and records, and assign a parse status.

    Returns one row per file: ``file_id``, ``file_name``, ``status``, ``header`` (column names) and ``records``
    (arrays of still-quoted fields). The status is the first match among 'missing', 'bad_encoding', 'empty',
    'unclosed_quote', 'too_many_fields' and 'ok'.
    """
    text = col("content").cast("string")
    text_without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    records = when(
        is_valid_utf8(text), transform(split_records(text_without_bom), split_fields)
    )
    is_missing = isnull("content").alias("missing")
    tokenized_df = files_df.select(
        "file_id", "file_name", is_missing, with_pushdown_barrier(records).alias("grid")
    )

    header = get("grid", 0)
    last_field = element_at(element_at("grid", -1), -1)
    status = (
        when(col("missing"), "missing")
        .when(isnull("grid"), "bad_encoding")
        .when(size("grid") == 0, "empty")
        .when(ends_inside_quotes(last_field), "unclosed_quote")
        .when(
            exists("grid", lambda fields: size(fields) > size(header)),
            "too_many_fields",
        )
        .otherwise(STATUS_OK)
    )
    return tokenized_df.select(
        "file_id",
        "file_name",
        status.alias("status"),
        transform(header, unquote).alias("header"),
        F.slice("grid", 2, array_size("grid")).alias("records"),
    )


def filter_readable(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("status") == STATUS_OK)


def extract_catalogue_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record of each readable file: ``file_id``, ``record_no`` and the catalogue columns as strings."""
    return explode_records(
        filter_readable(parsed_df), CATALOGUE_COLUMNS, keep=["file_id"]
    ).filter(isnotnull("record_no"))


def explode_records(
    parsed_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode files into one row per record: the ``keep`` columns, a 1-based ``record_no`` and ``columns`` as strings.

    Columns are matched by exact header name, using the first occurrence. Missing columns and missing trailing
    fields are null. A file with no records produces one row with a null ``record_no``.
    """
    column_indices = array(
        *[array_position("header", name).cast("int") - 1 for name in columns]
    )
    values = transform(
        "records",
        lambda fields: transform("places", lambda index: unquote(get(fields, index))),
    )
    return (
        parsed_df.select(*keep, column_indices.alias("places"), "records")
        .select(*keep, posexplode_outer(values).alias("index", "values"))
        .select(
            *keep,
            (col("index").cast("bigint") + 1).alias("record_no"),
            *[get("values", index).alias(name) for index, name in enumerate(columns)],
        )
    )
