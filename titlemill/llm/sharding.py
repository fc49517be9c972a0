"""Partition rows into shards, minimising the largest shard without splitting any group.

Groups are ordered by key hash, which also randomises the corpus order, and each shard is a contiguous hash range.
The minimum feasible shard capacity is found by binary search, checking each candidate by filling shards greedily.

The search runs on a histogram rather than on individual groups. Spark aggregates sizes per hash range, and the search
assumes that a multi-group range can be split anywhere, which can only underestimate the capacity. Ranges containing a
split point are re-aggregated at a finer granularity until every split point lies between two groups. The capacity is
then both feasible and a lower bound, so it is optimal.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from titlemill.errors import SettingsError
from titlemill.llm.columns import unwrap_row
from titlemill.operators.skew import Slicing, count_at_most
from titlemill.sources.scratch import materialize

# Each pass collects at most about this many sums, and splits a range into at most 2 ** _MOST_BITS subranges.
_SUMS_PER_PASS = 1 << 17
_MOST_BITS = 12
_HASH_BITS = 63


class _HashRange(NamedTuple):
    """A bucket of groups whose hashes differ only in the lowest ``free_bits`` bits."""

    first_hash: int
    last_hash: int
    size: int
    free_bits: int


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    group: Column | str,
    size: Column | str,
    order_by: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based index in its shard. Rows with the same ``group`` share a shard.

    The largest shard is minimal over all contiguous partitions of the group order, and ties favour balanced shards.
    A group larger than the average shard makes the other shards smaller, and some shards are empty if there are fewer
    groups than shards. Null is treated as a regular group, and a ``size`` that is null or below 1 counts as 1.
    Duplicate rows get distinct slots, and slots within a group follow ``order_by``. Empty input gives empty output.
    """
    if n_shards < 1:
        raise SettingsError("There must be at least one shard")
    keyed_df = rows.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(group), 64 - _HASH_BITS).alias("hash"),
        col(order_by).alias("rank"),
        monotonically_increasing_id().alias("tie"),
        greatest(size, lit(1)).cast("long").alias("size"),
    )
    keyed_df = materialize(keyed_df, "shard-rows")
    boundaries = _find_shard_boundaries(keyed_df, n_shards)
    shard_id = count_at_most(
        from_json(lit(str(boundaries)), "array<long>"), len(boundaries), col("hash")
    )
    return unwrap_row(
        _with_slots(keyed_df.withColumn("shard", shard_id)), ["shard", "slot"]
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write Parquet to a new directory, partitioned by shard. Each file holds consecutive slots in order."""
    chunked_df = sharded_df.withColumn("stretch", floor(col("slot") / rows_per_file))
    sorted_df = chunked_df.repartition("shard", "stretch").sortWithinPartitions(
        "shard", "stretch", "slot"
    )
    sorted_df.write.partitionBy("shard", "stretch").parquet(path)


class _RangeSequence:
    """Sorted hash ranges with cumulative sizes. Split points may lie between ranges or inside a multi-group range."""

    def __init__(self, ranges: Sequence[_HashRange]):
        self.ranges = sorted(ranges)
        self._borders = list(
            accumulate((bucket.size for bucket in self.ranges), initial=0)
        )
        self._total = self._borders[-1]

    def index_at(self, position: int) -> int:
        return bisect_right(self._borders, position) - 1

    def is_border(self, position: int) -> bool:
        return self._borders[self.index_at(position)] == position

    def cuts(self, n_shards: int) -> list[int]:
        """Return the start position of every shard after the first."""
        capacity = self._smallest_capacity(n_shards)
        # Fill shards backwards to find the earliest feasible split point for each number of remaining shards.
        earliest_splits = [self._total]
        while len(earliest_splits) < n_shards:
            earliest_splits.append(self._around(earliest_splits[-1] - capacity)[1])
        splits, start = [], 0
        for n_remaining in range(n_shards - 1, 0, -1):
            even_split = start + -(-(self._total - start) // (n_remaining + 1))
            target = min(
                max(even_split, earliest_splits[n_remaining]),
                self._around(start + capacity)[0],
            )
            before, after = self._around(target)
            start = (
                before
                if start < before and target - before <= after - target
                else after
            )
            splits.append(start)
        return splits

    def _smallest_capacity(self, n_shards: int) -> int:
        low, high = 0, self._total
        while high - low > 1:
            capacity, position = (low + high) // 2, 0
            for _ in range(n_shards):
                position = self._around(position + capacity)[0]
            low, high = (low, capacity) if position == self._total else (capacity, high)
        return high

    def _around(self, position: int) -> tuple[int, int]:
        """Return ``position`` rounded down and up to the nearest valid split points."""
        position = min(max(position, 0), self._total)
        index = self.index_at(position)
        if (
            self.is_border(position)
            or self.ranges[index].first_hash != self.ranges[index].last_hash
        ):
            return position, position
        return self._borders[index], self._borders[index + 1]


def _find_shard_boundaries(keyed_df: DataFrame, n_shards: int) -> list[int]:
    """Return the starting hash of every shard after the first, omitting trailing empty shards."""
    histogram = _RangeSequence(
        _split_ranges(keyed_df, [_HashRange(0, 0, 0, _HASH_BITS)])
    )
    while True:
        splits = histogram.cuts(n_shards)
        indices_to_refine = {
            histogram.index_at(split)
            for split in splits
            if not histogram.is_border(split)
        }
        if not indices_to_refine:
            return [
                histogram.ranges[index].first_hash
                for index in map(histogram.index_at, splits)
                if index < len(histogram.ranges)
            ]
        # Split points shift slightly as the capacity is corrected, so refine the adjacent ranges too.
        candidates = {
            bucket
            for index in indices_to_refine
            for bucket in histogram.ranges[max(index - 1, 0) : index + 2]
        }
        to_refine = {
            bucket for bucket in candidates if bucket.first_hash != bucket.last_hash
        }
        histogram = _RangeSequence(
            [bucket for bucket in histogram.ranges if bucket not in to_refine]
            + _split_ranges(keyed_df, list(to_refine))
        )


def _split_ranges(
    keyed_df: DataFrame, ranges: Sequence[_HashRange]
) -> list[_HashRange]:
    split_bits = min(
        max((_SUMS_PER_PASS // len(ranges)).bit_length() - 1, 2), _MOST_BITS
    )
    prefixes_by_shift = defaultdict(list)
    for bucket in ranges:
        prefixes_by_shift[bucket.free_bits].append(
            bucket.first_hash >> bucket.free_bits
        )
    free_bits_cases = [
        when(shiftright("hash", shift).isin(prefixes), max(shift - split_bits, 0))
        for shift, prefixes in prefixes_by_shift.items()
    ]
    subranges_df = (
        keyed_df.withColumn("free_bits", coalesce(*free_bits_cases))
        .filter(isnotnull("free_bits"))
        .groupBy("free_bits", expr("shiftright(hash, free_bits)"))
        .agg(
            F.min("hash").alias("first_hash"),
            F.max("hash").alias("last_hash"),
            F.sum("size").alias("size"),
        )
    )
    return [
        _HashRange(*row) for row in subranges_df.select(*_HashRange._fields).collect()
    ]


def _with_slots(sharded_df: DataFrame) -> DataFrame:
    """Number each shard's rows per slice, so that no single task has to process a whole shard or group."""
    sort_cols = ["hash", "rank", "tie"]
    sliced_df = sharded_df.withColumn(
        "slice", Slicing.for_cluster(sharded_df, sort_cols).slice_number()
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - col("count")
    # Small enough to broadcast: the row count is at most the number of slices plus the number of shards.
    offsets_df = (
        sliced_df.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", slice_offset.alias("first_slot"))
    )
    numbered_df = sliced_df.withColumn(
        "slot",
        row_number().over(Window.partitionBy("shard", "slice").orderBy(sort_cols)) - 1,
    )
    return numbered_df.join(broadcast(offsets_df), ["shard", "slice"]).withColumn(
        "slot", expr("first_slot + slot")
    )
