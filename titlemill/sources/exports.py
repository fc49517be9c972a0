"""Read the source CSV export: a single file, or a directory of part files with the same header.

Spark's CSV reader silently accepts invalid UTF-8 and unclosed quotes, and reads a multiline file in a single
task. The files are therefore inspected as plain text first. Well-formed files of moderate size then use
Spark's CSV reader; very large or irregular files are parsed by assembling records from their lines.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote as unescape_uri

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bit_xor,
    broadcast,
    col,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    nullif,
    raise_error,
    transform,
    when,
    xxhash64,
)

from titlemill.errors import MissingInputError, UnreadableInputError
from titlemill.functions.csv_text import with_pushdown_barrier, split_fields, unquote
from titlemill.schemas import CATALOGUE_COLUMNS, text_schema
from titlemill.sources.csv_files import CSV_DIALECT, task_row_number
from titlemill.sources.csv_lines import (
    FileTrait,
    count_records,
    inspect_files,
    assemble_records,
    read_lines,
)

SEQ = "seq"

# Splitting a file across tasks is several times more expensive, so only files above this size are split.
SINGLE_TASK_BYTES = 512 * 1024 * 1024

# Maximum number of files for which the per-file record offsets are broadcast.
_BROADCAST_FILES = 200_000

_COMPLAINT = "Can't read the CSV"


class ExportInspection(NamedTuple):
    """An export's ``signature`` and ``header``, and the URI, size, traits and record count of each of its ``files``."""

    signature: str
    header: str
    files: Sequence[tuple[str, int, int, int]]


def inspect_export(
    spark: SparkSession, path: str, known: ExportInspection | None = None
) -> ExportInspection:
    """Inspect the export, reusing the ``known`` inspection if no file was added, removed or modified."""
    lines_df = _read_lines_or_raise(spark, path)
    signature = _compute_signature(spark, path)
    if known and known.signature == signature:
        return known
    return _inspect_lines(lines_df, path, signature)


@contextmanager
def open_export(
    spark: SparkSession,
    path: str,
    single_task_bytes: int = SINGLE_TASK_BYTES,
    known: ExportInspection | None = None,
) -> Iterator[DataFrame]:
    """Yield the export as string columns named by its header, plus ``seq``, the 1-based record number.

    Records end in LF or CRLF. Short records are padded with null, and empty fields are null. Run actions inside
    the ``with`` block: a record with too many fields is only detected when it is read.

    :param known: a previous inspection, which avoids one scan of the files if they are unchanged.
    :raises MissingInputError: if the path does not exist.
    :raises UnreadableInputError: for an empty file, invalid UTF-8, part files with different headers, an
        unclosed quote, or a record with more fields than the header.
    """
    _, header, files = (
        inspect_export(spark, path, known)
        if known
        else _inspect_lines(_read_lines_or_raise(spark, path), path)
    )
    names = _unique_column_names(next(csv.reader([header])))
    paths_by_line_end = defaultdict(list)
    for uri, size, traits, _ in files:
        paths_by_line_end[
            (
                _detect_line_separator(FileTrait(traits))
                if size <= single_task_bytes
                else None
            )
        ].append(_uri_to_escaped_path(uri))
    part_dfs = [
        (
            _read_whole_files(spark, paths, names, line_end)
            if line_end
            else _read_by_lines(spark, paths, names)
        )
        for line_end, paths in paths_by_line_end.items()
    ]
    record_offsets = list(
        accumulate((record_count for *_, record_count in files[:-1]), initial=0)
    )
    offsets_df = spark.createDataFrame(
        pa.table({"file": [uri for uri, *_ in files], "records_before": record_offsets})
    )
    export_df = (
        reduce(DataFrame.unionByName, part_dfs)
        .join(
            broadcast(offsets_df) if len(files) <= _BROADCAST_FILES else offsets_df,
            "file",
            "left",
        )
        .select(col("records_before") + col("record_no"), *_field_names(len(names)))
        .toDF(SEQ, *names)
    )
    try:
        yield export_df
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(
            rf"{_COMPLAINT}.*?(?= SQLSTATE|$)", str(error), re.MULTILINE
        ):
            raise UnreadableInputError(error_match[0]) from error
        raise


def _inspect_lines(
    lines_df: DataFrame, path: str, signature: str = ""
) -> ExportInspection:
    header = _read_header_line(lines_df, path)
    return ExportInspection(signature, header, _validate_files(lines_df, header))


def _read_lines_or_raise(spark: SparkSession, path: str) -> DataFrame:
    try:
        return read_lines(spark, [str(path)])
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"There is no CSV at {path}") from None
        raise


def _compute_signature(spark: SparkSession, path: str) -> str:
    """Hash the file paths, sizes and modification times without opening the files."""
    files_df = spark.read.format("binaryFile").load(str(path))
    return files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def _read_header_line(lines_df: DataFrame, path: str) -> str:
    text = make_valid_utf8("line").alias("text")
    first_line = (
        lines_df.filter((col("split") == 0) & ~col("blank"))
        .select(text, "opens")
        .first()
    )
    if first_line is None or first_line.opens or "\r" in first_line.text[:-1]:
        raise UnreadableInputError(f"{_COMPLAINT} {path}: it has no header line")
    return first_line.text.removesuffix("\r")


def _unique_column_names(header: Sequence[str]) -> list[str]:
    """Deduplicate column names with the suffixes '.1', '.2' and so on, ignoring case as Spark does."""
    catalogue_columns_by_index = {
        header.index(name): name for name in CATALOGUE_COLUMNS if name in header
    }
    used_names = {SEQ, *catalogue_columns_by_index.values()}
    names = []
    for index, raw_name in enumerate(header):
        name = base_name = raw_name or f"Unnamed: {index}"
        suffix = 0
        while index not in catalogue_columns_by_index and name.lower() in used_names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _validate_files(
    lines_df: DataFrame, header: str
) -> list[tuple[str, int, int, int]]:
    """Validate encoding and headers, and return one entry per non-blank file, ordered by part number.

    The collected result has no more entries than the file listing Spark has just built.
    """
    files = inspect_files(lines_df, header).collect()
    files.sort(
        key=lambda file: re.sub(
            r"\d+", lambda match: match[0].zfill(20), unescape_uri(file.file)
        )
    )
    for file in files:
        if file.traits & FileTrait.INVALID_UTF8:
            raise UnreadableInputError(
                f"{_COMPLAINT} {file.file}: it isn't valid UTF-8"
            )
        if not file.has_header:
            raise UnreadableInputError(
                f"{_COMPLAINT} {file.file}: its header differs from another part's, {header}"
            )
    irregular_paths = [
        _uri_to_escaped_path(file.file)
        for file in files
        if file.traits & FileTrait.IRREGULAR
    ]
    corrected_counts = (
        dict(
            count_records(read_lines(lines_df.sparkSession, irregular_paths)).collect()
        )
        if irregular_paths
        else {}
    )
    return [
        (
            file.file,
            file.file_size,
            file.traits,
            corrected_counts.get(file.file, file.records) - 1,
        )
        for file in files
    ]


def _detect_line_separator(traits: FileTrait) -> str | None:
    """Return the line separator with which Spark's CSV reader parses the file correctly, or None if there is none."""
    if not traits & (FileTrait.IRREGULAR | FileTrait.CRLF_AFTER_RECORD):
        return "\n"
    return "\r\n" if traits == FileTrait.CRLF_AFTER_RECORD else None


def escape_wildcards(path: str) -> str:
    """Escape the characters in a path that Spark would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _uri_to_escaped_path(uri: str) -> str:
    return escape_wildcards(unescape_uri(uri))


def _field_names(width: int) -> list[str]:
    return [f"field_{index}" for index in range(width)]


def _raise_file_error(reason: str, detail: Column | None = None) -> Column:
    return raise_error(
        concat_ws("", lit(f"{_COMPLAINT} "), "file", lit(f": {reason}"), lit(detail))
    )


def _check_field_count(fields: Column, width: int, first_field: Column) -> Column:
    error_expr = _raise_file_error(
        "more fields than the header in the record that starts with ", first_field
    )
    # The row number predicate is always true, but it blocks pushdown of later filters, so every record is validated.
    return when(array_size(fields) > width, error_expr).otherwise(
        task_row_number() >= 0
    )


def _read_whole_files(
    spark: SparkSession, paths: list[str], names: list[str], line_end: str
) -> DataFrame:
    # Records with too few or too many fields keep their raw text in the corrupt record column.
    # It is named SEQ, the only name guaranteed not to collide with a header column.
    reader = spark.read.schema(text_schema([*names, SEQ])).option(
        "columnNameOfCorruptRecord", SEQ
    )
    records_df = reader.options(**CSV_DIALECT, multiLine=True, columnPruning=False).csv(
        paths, lineSep=line_end
    )
    fields = _field_names(len(names))
    file = records_df.metadataColumn("_metadata")["file_path"]
    return (
        records_df.select(file, _row_number_in_file(file), "*")
        .toDF("file", "record_no", *fields, "uneven")
        .filter(
            _check_field_count(split_fields(col("uneven")), len(names), col(fields[0]))
        )
        .drop("uneven")
    )


def _row_number_in_file(file: Column) -> Column:
    """Return the 1-based row number within a file read by a single task. Spark's row index is Parquet-only."""

    def assign_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_hash, row_count = None, 0
        for file_hashes in map(np.asarray, batches):
            row_numbers = []
            for run in np.split(file_hashes, np.flatnonzero(np.diff(file_hashes)) + 1):
                current_hash, row_count = run[0], len(run) + (
                    row_count if run[0] == current_hash else 0
                )
                row_numbers.append(np.arange(row_count - len(run), row_count) + 1)
            yield pa.array(np.concatenate(row_numbers))

    return arrow_udf(assign_row_numbers, "long").asNondeterministic()(xxhash64(file))


def _read_by_lines(
    spark: SparkSession, paths: list[str], names: list[str]
) -> DataFrame:
    records_df = assemble_records(
        read_lines(spark, paths), _raise_file_error("a quote is never closed")
    )
    values = transform(split_fields(col("record")), unquote)
    fields = {
        name: nullif(get("values", index), lit(""))
        for index, name in enumerate(_field_names(len(names)))
    }
    return (
        records_df.filter(col("record_no") > 0)
        .select("file", "record_no", with_pushdown_barrier(values).alias("values"))
        .filter(_check_field_count(col("values"), len(names), get("values", 0)))
        .withColumns(fields)
        .drop("values")
    )
