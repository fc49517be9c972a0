"""Deduplicate, diff and upsert a batch against stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, min_by, struct, when

from titlemill.operators.skew import null_safe_join
from titlemill.schemas import CATALOGUE_COLUMNS, DUPLICATE_KEY


def find_new_rows(
    batch: DataFrame, stored: DataFrame, key: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Return batch rows with a new key, using a null-safe anti join. The stored side shuffles only distinct keys."""
    return null_safe_join(batch, stored.select(*key).distinct(), key, "left_anti")


def deduplicate_with_counts(
    df: DataFrame, order: Sequence[str], key: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Keep the first row per key in the given order and add ``copies``, the key's row count before deduplication."""
    first_row = min_by(struct(*df.drop(*key).columns), struct(*order))
    groups = df.groupBy(*key).agg(first_row.alias("first"), count("*").alias("copies"))
    return groups.select(*key, "first.*", "copies").select(*df.columns, "copies")


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target`` and add each row's ``outcome``: 'inserted', 'updated' or 'kept'.

    Both sides must have one row per non-null key. Every column in ``updates`` overwrites the target value,
    even with null. The target's other columns are unchanged.
    """
    update_columns = updates.drop(key).columns
    update = col("_update")
    stored = col("_stored")
    joined = target.withColumn("_stored", struct(*update_columns)).join(
        updates.select(key, struct(*update_columns).alias("_update")), key, "full"
    )
    outcome = (
        when(stored.isNull(), "inserted")
        .when(update != stored, "updated")
        .otherwise("kept")
    )
    merged_columns = {name: coalesce(update, stored)[name] for name in update_columns}
    return joined.withColumns(merged_columns).select(
        *target.columns, outcome.alias("outcome")
    )


def diff_against_stored(export: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed in a typed export relative to the stored data, by title and date.

    For each key, the export row with the lowest ``seq`` is compared with the stored row with the lowest
    ``row_id``. A single aggregation deduplicates and pairs both sides, so ``export`` only needs row-level cleaning.
    """
    value_columns = sorted(set(CATALOGUE_COLUMNS) - set(DUPLICATE_KEY))
    values = struct(*value_columns)
    pairs = (
        export.select("seq", *CATALOGUE_COLUMNS)
        .unionByName(
            stored.select("row_id", *CATALOGUE_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*DUPLICATE_KEY)
        .agg(
            F.min("seq").alias("seq"),
            F.min("row_id").alias("row_id"),
            min_by(values, "seq").alias("new"),
            min_by(values, "row_id").alias("old"),
        )
    )
    new, old = col("new"), col("old")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = concat_ws(
        ",", *[when(~new[name].eqNullSafe(old[name]), name) for name in value_columns]
    )
    return pairs.filter(~new.eqNullSafe(old)).select(
        *DUPLICATE_KEY,
        change_type.alias("change"),
        "seq",
        "row_id",
        when(change_type == "changed", changed_columns).alias("changed_columns"),
    )
