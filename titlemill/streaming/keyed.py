"""A table that deduplicates feed records by key, used as a streaming upsert target."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, StructField

from titlemill.operators.feed import EXPORT_ORDER
from titlemill.operators.skew import null_safe_join
from titlemill.sources.files import Location
from titlemill.sources.table import DeduplicationKey, Table

# Compact the table every N loads, provided the ratio of appended size to base size has reached the threshold.
COMPACT_AFTER_LOADS = 32
_COMPACTION_RATIO_THRESHOLD = 0.1

_BUCKET_FIELD = StructField("key_bucket", IntegerType())
# Skip the bucket filter above this limit, since the batch would read most Parquet pages anyway.
_MAX_LISTED_BUCKETS = 5000


class KeyedTable:
    """Keeps the earliest or latest record per key by export order, regardless of arrival order.

    An upsert appends the deduplicated batch, so its cost scales with the batch size rather than the table size. The
    deduplication key is stored with the table, so every reader sees one record per key. Appends are compacted once
    they are large enough to justify a rewrite.

    Files are sorted by bucket, a hash of the key. To find the records that a batch supersedes, a filter on its buckets
    is pushed down to Parquet, which skips row groups and pages with no matching bucket.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        latest_wins: bool,
        compact_after: int = COMPACT_AFTER_LOADS,
    ):
        self._key = DeduplicationKey(list(key), EXPORT_ORDER, latest_wins)
        self.table = Table(table.spark, table.location, self._key)
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        return self.table.read()

    def read_where(self, condition: Column) -> DataFrame:
        """Return the deduplicated records matching ``condition``. Only keys with a matching version are deduplicated."""
        candidates_df = self.table.read_versions(_BUCKET_FIELD).filter(condition)
        return self._key.winners(self._rivals(candidates_df)).filter(condition)

    def upsert(self, batch_df: DataFrame, load_id: str) -> None:
        self.table.write(
            self._bucketed(self._key.winners(batch_df)),
            "append",
            load_id=load_id,
            notes=[_BUCKET_FIELD.name],
        )
        self._compact_if_due()

    @contextmanager
    def upserting(
        self, batch_df: DataFrame, load_id: str, columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the batch's changelog, then commit the upsert once the ``with`` block completes.

        The changelog contains ``seq``, the given ``columns``, and a ``sign``: 1 for a key's new current record and -1
        for the record it supersedes. It is empty if the batch is already in the table.
        """
        deduplicated_df = self._bucketed(self._key.winners(batch_df))
        with self.table.staging(
            deduplicated_df, "append", load_id=load_id, notes=[_BUCKET_FIELD.name]
        ) as incoming_df:
            yield self._changes(incoming_df, columns)
        self._compact_if_due()

    def _changes(self, incoming_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        existing_df = (
            self._rivals(incoming_df) if self.table.exists() else incoming_df.limit(0)
        )
        record = struct(*EXPORT_ORDER, *columns)
        agg_func = F.max if self._key.latest_wins else F.min
        signed_records = [
            col(name).withField("sign", lit(sign))
            for name, sign in (("before", -1), ("after", 1))
        ]
        return (
            existing_df.withColumn("stored", lit(True))
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*self._key.columns)
            .agg(
                agg_func(when(col("stored"), record)).alias("before"),
                agg_func(record).alias("after"),
            )
            .filter(~equal_null("before", "after"))
            .select(inline(array(*signed_records)))
            .filter(isnotnull("sign"))
        )

    def _rivals(self, bucketed_df: DataFrame) -> DataFrame:
        """Return all stored record versions whose key appears in ``bucketed_df``."""
        stored_df = self.table.read_versions(_BUCKET_FIELD)
        bucket_ids = [
            str(bucket)
            for (bucket,) in bucketed_df.select(_BUCKET_FIELD.name).take(
                _MAX_LISTED_BUCKETS + 1
            )
        ]
        if len(bucket_ids) <= _MAX_LISTED_BUCKETS:
            # Rows added by other writers have a null bucket.
            stored_df = stored_df.filter(
                f"{_BUCKET_FIELD.name} IS NULL OR {_BUCKET_FIELD.name} IN ({', '.join(bucket_ids) or 'NULL'})"
            )
        return null_safe_join(
            stored_df,
            bucketed_df.select(*self._key.columns),
            self._key.columns,
            "left_semi",
        )

    def _bucketed(self, df: DataFrame, across_files: bool = False) -> DataFrame:
        bucketed_df = df.withColumn(_BUCKET_FIELD.name, F.hash(*self._key.columns))
        partitioned_df = (
            bucketed_df.repartitionByRange(_BUCKET_FIELD.name)
            if across_files
            else bucketed_df
        )
        return partitioned_df.sortWithinPartitions(_BUCKET_FIELD.name)

    def _compact_if_due(self) -> None:
        folders = self.table.folders()
        if len(folders) % self._compact_after:
            return
        base_size, *append_sizes = (
            Location(self.table.spark, folder).size() for folder in folders
        )
        if sum(append_sizes) >= base_size * _COMPACTION_RATIO_THRESHOLD:
            self.table.write(
                self._bucketed(self.read(), across_files=True),
                notes=[_BUCKET_FIELD.name],
            )
            self.table.discard_own_expired()
