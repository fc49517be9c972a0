"""Table write and maintenance queries, each run against a scratch copy of ``stored_titles``."""

from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit

from titlemill.errors import TableExistsError, WriteModeError
from titlemill.jobs import maintenance
from titlemill.operators import cleaning, merging
from titlemill.operators.ranking import first_per_key
from titlemill.plans.workspace import create_scratch_table, read_stored_catalogue
from titlemill.schemas import CATALOGUE_COLUMNS
from titlemill.session import run_concurrently
from titlemill.sources.csv_files import read_typed_csv, write_csv
from titlemill.sources.datasets import read_dataset
from titlemill.sources.scratch import materialize, scratch_path
from titlemill.sources.table import WRITE_MODES


def cleaned_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored rows to CSV and read them back with their schema, as downstream job steps do."""
    stored_df = read_dataset(spark, data_dir, "stored_titles")
    path = scratch_path(spark, "cleaned-csv")
    write_csv(stored_df, path)
    return read_typed_csv(spark, path, stored_df.schema)


def table_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of writing the cleaned export in each mode (plus invalid 'merge') to new and existing tables."""
    batch_df = materialize(
        cleaning.clean(read_dataset(spark, data_dir, "titles_raw")).drop("seq"), "batch"
    )
    stored_df = read_stored_catalogue(spark, data_dir)

    def try_write(mode: str, table_exists: bool) -> dict:
        table = create_scratch_table(spark, mode, stored_df if table_exists else None)
        outcome = "written"
        try:
            table.write(batch_df, mode)
        except WriteModeError:
            outcome = "bad_mode"
        except TableExistsError:
            outcome = "table_exists"
        rows_after = table.read().count() if table.exists() else None
        return {
            "write_mode": mode,
            "table_existed": table_exists,
            "outcome": outcome,
            "rows_after": rows_after,
        }

    attempts = [
        partial(try_write, *case)
        for case in product((*WRITE_MODES, "merge"), (True, False))
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(run_concurrently(spark, *attempts))
    )


def append_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned titles that aren't already stored and return the table with each row's origin."""

    def with_origin(df: DataFrame, origin: str, id_column: str) -> DataFrame:
        return df.select(
            lit(origin).alias("origin"),
            col(id_column).alias("source_id"),
            *CATALOGUE_COLUMNS
        )

    stored_df = with_origin(
        read_dataset(spark, data_dir, "stored_titles"), "stored", "row_id"
    )
    batch_df = with_origin(
        cleaning.clean(read_dataset(spark, data_dir, "titles_raw")), "export", "seq"
    )
    table = create_scratch_table(spark, "catalogue", stored_df)
    maintenance.append_new(table, batch_df)
    return table.read()


def upsert_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each show's latest feed record over its latest stored row, labelling rows inserted, updated or kept."""
    stored_df = read_dataset(spark, data_dir, "stored_titles").filter(
        isnotnull("show_id")
    )
    shows_table = create_scratch_table(
        spark,
        "shows",
        first_per_key(stored_df, ["show_id"], [desc("row_id")]).drop("row_id"),
    )
    return maintenance.merge_feed(
        shows_table, read_dataset(spark, data_dir, "title_feed")
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by append runs and return the rewritten table with each row's original copy count."""
    table = create_scratch_table(
        spark, "catalogue", read_dataset(spark, data_dir, "stored_titles")
    )
    return maintenance.compact(table, order="row_id")


def export_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would be added, removed or changed if the export replaced the stored table."""
    export_df = cleaning.apply_row_rules(read_dataset(spark, data_dir, "titles_raw"))
    return merging.diff_against_stored(
        export_df, read_dataset(spark, data_dir, "stored_titles")
    )
