"""Checks and metrics for delivered files parsed by :func:`~titlemill.sources.deliveries.parse_deliveries`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_union,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from titlemill.functions.csv_text import unquote
from titlemill.functions.dates import parse_long_date
from titlemill.functions.numbers import is_integer, is_number
from titlemill.functions.text import null_if_missing_marker
from titlemill.operators.skew import lookup_join
from titlemill.schemas import (
    CATALOGUE_COLUMNS,
    DUPLICATE_KEY,
    MISSING_MARKERS,
    REQUIRED_COLUMNS,
)
from titlemill.sources.deliveries import STATUS_OK, filter_readable
from titlemill.sources.scratch import materialize

LOADED, UNREADABLE = "loaded", "unreadable"


def _missing_columns() -> Column:
    return sort_array(array_except(lit(list(REQUIRED_COLUMNS)), "header"))


def _extra_columns() -> Column:
    return sort_array(array_except("header", lit(list(CATALOGUE_COLUMNS))))


def file_shapes(parsed: DataFrame) -> DataFrame:
    """Return each file's status and, if it is readable, its counts of columns, records and short records."""
    column_count = size("header")
    metrics = {
        "column_count": column_count,
        "record_count": size("records").cast("bigint"),
        "short_records": size(
            F.filter("records", lambda fields: size(fields) < column_count)
        ).cast("bigint"),
    }
    is_readable = col("status") == STATUS_OK
    return parsed.select(
        "file_id",
        "status",
        *[when(is_readable, v).alias(name) for name, v in metrics.items()]
    )


def check_headers(parsed: DataFrame) -> DataFrame:
    """Report the missing required columns and the unexpected columns of each readable file."""
    return filter_readable(parsed).select(
        "file_id",
        array_join(_missing_columns(), ",").alias("missing_columns"),
        array_join(_extra_columns(), ",").alias("extra_columns"),
        (size(_missing_columns()) == 0).alias("passed"),
    )


def with_verdict(parsed: DataFrame) -> DataFrame:
    """Validate each file against the target table's schema, adding a ``verdict`` and, if rejected, a ``reason``.

    Verdicts in order of precedence: 'unreadable', 'missing_columns', 'extra_columns', 'loaded'.
    """
    duplicate_columns = F.filter(
        "header", lambda name, index: array_position("header", name) <= index
    )
    unexpected_columns = array_union(_extra_columns(), duplicate_columns)

    def build_decision(verdict: str, reason: Column) -> Column:
        return struct(lit(verdict).alias("verdict"), reason.alias("reason"))

    decision = (
        when(col("status") != STATUS_OK, build_decision(UNREADABLE, col("status")))
        .when(
            size(_missing_columns()) > 0,
            build_decision("missing_columns", array_join(_missing_columns(), ",")),
        )
        .when(
            size(unexpected_columns) > 0,
            build_decision("extra_columns", array_join(unexpected_columns, ",")),
        )
        .otherwise(build_decision(LOADED, lit(None).cast("string")))
    )
    return parsed.withColumn("decision", decision).select(*parsed.columns, "decision.*")


def infer_column_types(parsed: DataFrame) -> DataFrame:
    """Infer each file's column types as a read without a schema would: 'integer', 'float' or 'text'.

    An integer column can't hold missing values, so a single one widens it to 'float'.
    """
    cells = (
        filter_readable(parsed)
        .select("file_id", "header", explode("records").alias("fields"))
        .select("file_id", "fields", posexplode("header").alias("index", "column_name"))
        .withColumn("text", unquote(get("fields", "index")))
        .withColumn("value", null_if_missing_marker("text"))
    )
    value = col("value")
    is_float = value.isNull() | is_number(value) | value.rlike(r"(?i)\A[+-]?inf\z")
    widest_type_index = F.max(
        when(~is_float, 2).when(is_integer(value), 0).otherwise(1)
    )
    return cells.groupBy(
        "file_id", (col("index") + 1).alias("column_no"), "column_name"
    ).agg(
        get(lit(["integer", "float", "text"]), widest_type_index).alias(
            "inferred_type"
        ),
        count_if(value.isNull()).alias("missing_values"),
    )


def summarize_file_row_counts(parsed: DataFrame) -> DataFrame:
    """Count the raw, cleaned and dropped rows of each file.

    A count is null if its step couldn't run, and is treated as 0 when computing ``dropped_rows``.
    """
    is_readable = col("status") == STATUS_OK
    is_cleanable = is_readable & (size(_missing_columns()) == 0)
    title_idx, date_idx = (
        array_position("header", name).cast("int") - 1 for name in DUPLICATE_KEY
    )

    def extract_key(fields: Column) -> Column:
        return struct(
            unquote(get(fields, title_idx)).alias("title"),
            unquote(get(fields, date_idx)).alias("date"),
        )

    # Each file is a single row, so its distinct keys are counted within that row.
    # Serializing the keys to strings lets Spark deduplicate them by hashing.
    titled_keys = F.filter(
        transform("records", extract_key),
        lambda key: ~key["title"].isin(*MISSING_MARKERS),
    )
    json_keys = transform(
        titled_keys,
        lambda key: to_json(key.withField("date", parse_long_date(key["date"]))),
    )
    return parsed.select(
        "file_id",
        when(is_readable, size("records").cast("bigint")).alias("raw_rows"),
        when(is_cleanable, size(array_distinct(json_keys)).cast("bigint")).alias(
            "cleaned_rows"
        ),
    ).withColumn("dropped_rows", zeroifnull("raw_rows") - zeroifnull("cleaned_rows"))


def resent_files(files: DataFrame) -> DataFrame:
    """Return unparsed deliveries that duplicate an earlier file's content, under any name, with ``first_file_id``."""
    files_with_content = files.filter(isnotnull("content"))
    digests = materialize(
        files_with_content.withColumn("digest", sha2("content", 256)).drop("content"),
        "digests",
    )
    first_file_id = min_by("file_id", struct("received_at", "file_id"))
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(first_file_id.alias("first_file_id"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    return (
        lookup_join(
            digests,
            materialize(duplicate_digests, "repeated-digests"),
            ["digest"],
            spread_by="file_id",
        )
        .filter(col("file_id") != col("first_file_id"))
        .drop("digest")
    )
