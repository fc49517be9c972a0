"""Table maintenance operations. Each is atomic and idempotent."""

from pyspark.sql import DataFrame

from titlemill.operators import feed, merging
from titlemill.schemas import CORE_COLUMNS
from titlemill.sources.table import Table


def append_new(table: Table, batch_df: DataFrame) -> DataFrame:
    """Append and return the cleaned rows whose (title, date) key is not yet in the table."""
    return table.write(
        merging.find_new_rows(batch_df, table.read()) if table.exists() else batch_df,
        "append",
    )


def compact(table: Table, order: str | None = None) -> DataFrame:
    """Deduplicate the table by title and date, and return the result with each key's original count as ``copies``.

    Keeps the row with the lowest value in the ``order`` column, or a row from the earliest load if none is given.
    """
    if order:
        return table.write(
            merging.deduplicate_with_counts(table.read(), [order]), notes=["copies"]
        )
    df = table.read().selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    return table.write(
        merging.deduplicate_with_counts(df, ["_file", "_row"]).drop("_file", "_row"),
        notes=["copies"],
    )


def merge_feed(table: Table, feed_df: DataFrame) -> DataFrame:
    """Upsert the latest feed record for each show, and return the merged table with each row's ``outcome``."""
    updates_df = feed.latest_per_show(feed_df).select(*CORE_COLUMNS)
    target_df = table.read() if table.exists() else updates_df.filter("false")
    return table.write(
        merging.upsert(target_df, updates_df, "show_id"), notes=["outcome"]
    )
