"""Ingest multiple delivered CSV files into a single table."""

import csv
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, zeroifnull

from titlemill.errors import UnreadableInputError
from titlemill.functions.dates import EXPORT_DATE_FORMATS
from titlemill.jobs.failures import FailureLog
from titlemill.operators import cleaning, file_checks
from titlemill.schemas import CATALOGUE_COLUMNS
from titlemill.session import run_concurrently
from titlemill.sources.deliveries import (
    STATUS_OK,
    MAX_WHOLE_FILE_BYTES,
    extract_catalogue_records,
    list_large_deliveries,
    parse_deliveries,
    read_delivery_folder,
)
from titlemill.sources.exports import SEQ, escape_wildcards, inspect_export, open_export
from titlemill.sources.table import Table


def inspect_deliveries(files: DataFrame) -> DataFrame:
    """Parse each file and check whether it can be loaded. Also supports streaming DataFrames."""
    return file_checks.with_verdict(parse_deliveries(files))


def load_deliveries(
    parsed_df: DataFrame,
    target: Table,
    load_log: Table,
    load_id: str | None = None,
    **options,
) -> DataFrame:
    """Clean each inspected file independently and append its rows, with ``file_id`` and ``record_no``, to ``target``.

    An unreadable or invalid file is rejected in full without blocking the others. Writes one row per file to
    the load log (``file_id``, ``file_name``, ``status``, ``reason`` and ``stored_rows``) and returns those
    rows. Writes to each table are idempotent for a given ``load_id``.

    ``options`` accepts ``failures`` and ``date_forms``. Rows that fail validation are kept, and recorded in the
    :class:`FailureLog` at ``failures``. Dates that match none of the ``date_forms`` trigger a warning.
    """
    records_df = extract_catalogue_records(
        parsed_df.filter(col("verdict") == file_checks.LOADED)
    )
    return _load_records(
        records_df,
        parsed_df,
        target,
        load_log,
        load_id or uuid.uuid4().hex[:12],
        **options,
    )


def _load_records(
    records_df: DataFrame,
    parsed_df: DataFrame,
    target: Table,
    load_log: Table,
    load_id: str,
    failures: str | None = None,
    date_forms: Sequence[str] = EXPORT_DATE_FORMATS,
) -> DataFrame:
    # An existing load isn't cleaned again, so its date metrics would never be collected.
    date_metrics = None if target.holds(load_id) else Observation()
    cleaned_df = cleaning.clean(
        records_df,
        order=["record_no"],
        within=["file_id"],
        date_forms=date_forms,
        dates=date_metrics,
    )
    stored_df = target.write(cleaned_df, "append", load_id=load_id)
    # Reparsing the files is cheaper than caching all their records.
    outcomes_df = (
        parsed_df.select(
            "file_id", "file_name", col("verdict").alias("status"), "reason"
        )
        .join(
            stored_df.groupBy("file_id").agg(count("*").alias("stored_rows")),
            "file_id",
            "left",
        )
        .fillna({"stored_rows": 0})
    )
    logged_df, *_ = run_concurrently(
        parsed_df.sparkSession,
        lambda: load_log.write(outcomes_df, "append", load_id=load_id),
        lambda: FailureLog(target, failures).record(
            stored_df, "files", load_id, record_no="record_no", file_id="file_id"
        ),
        lambda: date_metrics and cleaning.warn_of_lost_dates(date_metrics, stored_df),
    )
    return logged_df


def load_new_deliveries(
    files: DataFrame, target: Table, load_log: Table, **options
) -> DataFrame:
    """Incrementally load the files that are not yet in the load log, and return their outcomes.

    A file manifest is written before loading, so an interrupted run resumes with the same files.
    See :func:`load_deliveries` for ``options``.
    """
    manifests = Table(load_log.spark, load_log.location / "_file_lists")
    new_files_df = files.select("file_id", "received_at")
    if load_log.exists():
        new_files_df = new_files_df.join(load_log.read(), "file_id", "left_anti")
    run_id = f"delivery-{len(load_log.folders()) + 1}"
    manifest_df = manifests.write(new_files_df, load_id=run_id)

    recent_df = files.filter(
        col("received_at") >= manifest_df.agg(F.min("received_at")).scalar()
    )
    parsed_df = inspect_deliveries(recent_df.join(manifest_df, "file_id", "left_semi"))
    # Runs with different load logs may share a target table, so the load id includes a fingerprint of the files.
    (fingerprint,) = manifest_df.agg(F.hex(zeroifnull(bit_xor("file_id")))).first()
    return load_deliveries(
        parsed_df, target, load_log, f"{run_id}-{fingerprint}", **options
    )


def load_folder(
    path: str,
    target: Table,
    load_log: Table,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    **options,
) -> DataFrame:
    """Load all new files in a folder, regardless of size, and return their outcomes.

    Files up to ``whole_file_bytes`` load in one batch, each read as a single value. Larger files are then read record
    by record, like an export. The same validation applies, but if one is unreadable, ``reason`` is the error message.
    """
    small_files_df = read_delivery_folder(target.spark, path, whole_file_bytes)
    outcomes_df = load_new_deliveries(small_files_df, target, load_log, **options)
    large_files_df = list_large_deliveries(target.spark, path, whole_file_bytes)
    new_files = (
        large_files_df.join(load_log.read(), "file_id", "left_anti")
        .orderBy("received_at", "file_name")
        .collect()
    )
    for file in new_files:
        _load_large_file(file, target, load_log, **options)
    return outcomes_df.unionByName(
        load_log.read().filter(
            col("file_id").isin([file.file_id for file in new_files])
        )
    )


def _load_large_file(file: Row, target: Table, load_log: Table, **options) -> None:
    spark = target.spark
    path = escape_wildcards(file.file_name)
    load_id = f"file-{file.file_id % 2**64:x}"
    file_df = (
        spark.range(1)
        .select(lit(file.file_id).cast("long"), lit(file.file_name))
        .toDF("file_id", "file_name")
    )
    try:
        inspection = inspect_export(spark, path)
        header = next(csv.reader([inspection.header]))
        checked_df = file_checks.with_verdict(
            file_df.withColumns({"status": lit(STATUS_OK), "header": lit(header)})
        )
        status, reason = checked_df.select("verdict", "reason").first()
        if status == file_checks.LOADED:
            data_cols = [
                (col(name) if name in header else lit("")).alias(name)
                for name in CATALOGUE_COLUMNS
            ]
            lineage_cols = lit(file.file_id).cast("long").alias("file_id"), col(
                SEQ
            ).alias("record_no")
            with open_export(spark, path, known=inspection) as export_df:
                _load_records(
                    export_df.select(*lineage_cols, *data_cols),
                    checked_df,
                    target,
                    load_log,
                    load_id,
                    **options,
                )
            return
    except UnreadableInputError as error:
        status, reason = file_checks.UNREADABLE, str(error)
    rejection_cols = {
        "status": lit(status),
        "reason": lit(reason),
        "stored_rows": lit(0).cast("long"),
    }
    load_log.write(file_df.withColumns(rejection_cols), "append", load_id=load_id)
