"""Persistent log of validation failures from the ingestion jobs."""

from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from titlemill.operators import validation
from titlemill.schemas import REQUIRED_COLUMNS
from titlemill.sources.table import Table


class FailureLog:
    """A table with one row per stored row and failed check, across all runs. Runs never modify each other's rows.

    The columns are ``job``, ``run_id``, ``file_id`` (for delivered files), ``record_no`` (the 1-based data record
    number in the export or file), ``show_id``, ``title``, ``column_name``, ``check_name`` and ``failure_case`` (the
    failing value).

    :param path: location of the log, by default ``_failures`` under the target table. Multiple targets may share a
        log as long as their jobs don't run concurrently.
    """

    def __init__(self, target: Table, path: str | None = None):
        self.table = Table(target.spark, path or target.location / "_failures")
        self._store_id = f"{crc32(str(target.location).encode()):08x}"

    def record(
        self,
        df: DataFrame,
        job_name: str,
        run_id: str,
        record_no: str,
        file_id: str | None = None,
    ) -> int:
        """Validate a run's rows, log a warning for each failed check, and return the failure count.

        ``record_no`` and ``file_id`` are column names in ``df``. Recording the same run again adds no duplicates.
        """
        lineage_cols = {
            "job": lit(job_name),
            "run_id": lit(run_id),
            "file_id": col(file_id) if file_id else lit(None).cast("long"),
            "record_no": col(record_no),
            "show_id": (
                col("show_id") if "show_id" in df.columns else lit(None).cast("string")
            ),
        }
        records_df = df.select(
            *[column.alias(name) for name, column in lineage_cols.items()],
            *REQUIRED_COLUMNS,
        )
        load_id = f"{job_name}-{run_id}-{self._store_id}"
        return validation.validate(
            records_df, [*lineage_cols, "title"], self.table, load_id
        ).total
