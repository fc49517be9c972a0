"""Write the intermediate CSV files passed between jobs and read them with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, regexp_extract, shiftleft
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from titlemill.errors import MissingInputError, SettingsError
from titlemill.functions.dates import format_iso_timestamp
from titlemill.functions.text import named, null_if_missing_marker
from titlemill.sources.files import Location

# UTF-8 with a header; quotes are escaped by doubling, and whitespace and backslashes are preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable across tasks, so cap the size of each part file.
_RECORDS_PER_FILE = 500_000

# Captures the writing task's ID and that task's file index from a part file name.
_PART_NAME = r"^part-(\d+)-.*[.-]c(\d+)\.csv"

# The low bits of monotonically_increasing_id hold the row number within a task.
_ROW_BITS = 33


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write ``columns`` (default: all) to a directory of CSV part files, with ISO dates and nulls as empty fields.

    Previous output is overwritten. A directory containing other files is rejected, as Spark would delete them.
    """
    output_dir = Location(df.sparkSession, path)
    if output_dir.is_folder() and not all(
        name.startswith(("part-", "_", ".part-", "._")) for name in output_dir.names()
    ):
        raise SettingsError(f"{path} holds files that aren't earlier CSV output")
    timestamp_columns = {
        field.name for field in df.schema if field.dataType == TimestampNTZType()
    }
    output_columns = [
        (
            format_iso_timestamp(named(name)).alias(name)
            if name in timestamp_columns
            else named(name)
        )
        for name in columns or df.columns
    ]
    writer = df.select(output_columns).write.options(
        **CSV_DIALECT, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.mode("overwrite").csv(str(path))


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    position_column: str | None = None,
) -> DataFrame:
    """Read the output of :func:`write_csv`, converting missing-value markers to null.

    The schema is explicit, so column types don't depend on the data. A header or value that doesn't match
    the schema fails the job instead of producing nulls.

    :param position_column: name of an optional added column whose values increase in the order rows were written.
    """
    if not Location(spark, path).exists():
        raise MissingInputError(f"There is no CSV at {path}")
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(str(path))
    if position_column:
        task_id, file_index = (
            regexp_extract("_metadata.file_name", _PART_NAME, group).cast("bigint")
            for group in (1, 2)
        )
        df = df.withColumn(
            position_column,
            shiftleft(shiftleft(task_id, 10) + file_index, _ROW_BITS)
            + task_row_number(),
        )
    text_columns = [field.name for field in schema if field.dataType == StringType()]
    return df.withColumns({name: null_if_missing_marker(name) for name in text_columns})


def task_row_number() -> Column:
    """Return the row number within a task. For an unsplit file it follows file order, even across task retries."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
