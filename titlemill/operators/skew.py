"""Skew handling for joins and ordered windows.

Aggregations don't need this, as Spark partially aggregates before the shuffle. Joins and windows do: a window
sends all rows of a key to one task, and adaptive execution doesn't split a join whose other side is an aggregate.
These helpers plan from a bounded sample, which only determines partitioning and never causes rows to be dropped.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    equal_null,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from titlemill.sources.scratch import is_within_size_limit, materialize

# A lookup table is broadcast if both its Parquet file size and its decoded size are within these limits.
BROADCAST_BYTES = 8 * 1024 * 1024
BROADCAST_DECODED_BYTES = 64 * 1024 * 1024

_PIECES_PER_PARTITION = 4
_SAMPLES_PER_PIECE = 20
_MOST_PIECES = 50_000
_SAMPLE_SEED = 17


def _sample_rows(rows: DataFrame) -> DataFrame:
    """Sample enough rows to define several buckets per shuffle partition, so that hash partitioning is balanced."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * _PIECES_PER_PARTITION, _MOST_PIECES) * _SAMPLES_PER_PIECE
    )
    return rows.sample(
        fraction=sample_size / max(rows.count(), sample_size), seed=_SAMPLE_SEED
    )


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, dropping the key columns of ``lookup`` from the result."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with few rows per key, salting hot keys. Null keys match.

    Each hot key gets a number of salts proportional to its frequency, and only the lookup rows for hot keys
    are replicated. The hot key list is smaller than the sample, so it is broadcast.

    :param spread_by: a column of ``rows`` that varies within a key. It is hashed to produce a salt that is
        deterministic across task retries.
    :param how: ``inner`` or ``left``.
    """
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys.isEmpty():
        return null_safe_join(rows, lookup, keys, how)
    salted = _with_salt(
        rows, keys, hot_keys, lambda num_salts: pmod(xxhash64(spread_by), num_salts)
    )
    replicated = _with_salt(
        lookup,
        keys,
        hot_keys,
        lambda num_salts: explode(sequence(lit(0), num_salts - 1)),
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def rows_with_shared_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: str, among: DataFrame | None = None
) -> DataFrame:
    """Find rows with duplicate keys in one shuffle, adding each key's minimum ``spread_by`` as ``lowest``.

    Hot keys are known to have duplicates, so their rows stay distributed across tasks and get a null ``lowest``.

    :param among: a superset of ``rows`` that is cheaper to read. If given, hot keys are detected from it, so
        ``rows`` is evaluated only once.
    """
    hot_keys = _find_hot_keys(rows if among is None else among, keys)
    salted = _with_salt(
        rows, keys, hot_keys, lambda n: when(n > 1, pmod(xxhash64(spread_by), n))
    )
    window = Window.partitionBy(*keys, "_salt")
    is_hot = isnotnull("_salt")
    key_stats = {
        "_rows": F.count("*").over(window),
        "lowest": when(~is_hot, F.min(spread_by).over(window)),
    }
    return (
        salted.withColumns(key_stats)
        .filter((col("_rows") > 1) | is_hot)
        .drop("_rows", "_salt")
    )


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those whose key fits in a single task and those with a hot key."""
    flagged = _with_salt(
        rows, keys, _find_hot_keys(rows, keys), lambda num_salts: num_salts > 1
    )
    return flagged.filter("NOT _salt").drop("_salt"), flagged.filter("_salt").drop(
        "_salt"
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``_key_hash`` and required salt count ``_salts`` of each key that is too large for one bucket."""
    sampled = _sample_rows(rows.select(xxhash64(*keys).alias("_key_hash"))).groupBy(
        "_key_hash"
    )
    salt_counts = sampled.agg(ceil(F.count("*") / _SAMPLES_PER_PIECE).alias("_salts"))
    return materialize(salt_counts.filter("_salts > 1"), "hot-keys")


def _with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add a ``_salt`` column by applying ``salt_fn`` to each key's salt count, which is 1 unless the key is hot."""
    joined = rows.withColumn("_key_hash", xxhash64(*keys)).join(
        broadcast(hot_keys), "_key_hash", "left"
    )
    return joined.withColumn("_salt", salt_fn(coalesce("_salts", lit(1)))).drop(
        "_key_hash", "_salts"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join to a file-backed ``lookup`` if it is small enough, otherwise fall back to :func:`salted_join`."""
    if can_broadcast(lookup):
        return null_safe_join(rows, broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, spread_by, how)


def can_broadcast(lookup: DataFrame) -> bool:
    """Check whether the lookup is file-backed and within the broadcast limits, both on disk and in memory.

    Repeated values compress very well, so the decoded size is estimated even when the files are small.
    """
    if not is_within_size_limit(lookup, BROADCAST_BYTES):
        return False
    rows = lookup.select(struct("*").alias("row"))
    (decoded_bytes,) = rows.agg(
        F.sum(lit(_estimate_memory_bytes(col("row"), lookup.schema)))
    ).first()
    return (decoded_bytes or 0) <= BROADCAST_DECODED_BYTES


def _estimate_memory_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's in-memory size: an 8-byte slot plus any variable-length data and its header or padding."""
    if isinstance(kind, StringType | BinaryType):
        return 16 + zeroifnull(octet_length(value).cast("long"))
    if isinstance(kind, StructType):
        return 16 + sum(
            _estimate_memory_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, MapType):
        arrays = (map_keys(value), kind.keyType), (map_values(value), kind.valueType)
        return sum(
            _estimate_memory_bytes(array, ArrayType(element_type))
            for array, element_type in arrays
        )
    if isinstance(kind, ArrayType):
        sizes = transform(
            value,
            lambda element: lit(_estimate_memory_bytes(element, kind.elementType)),
        )
        return 24 + zeroifnull(
            aggregate(sizes, lit(0).cast("long"), lambda total, size: total + size)
        )
    return 8


class Slicing:
    """Range boundaries that split ordered data into slices of roughly equal size, regardless of value distribution."""

    def __init__(self, sample: DataFrame):
        self._order = sample.columns
        self._schema = ArrayType(
            StructType(
                [StructField(field.name, field.dataType) for field in sample.schema]
            )
        )
        sorted_sample = sort_array(collect_list(struct(*self._order)))
        boundaries = F.filter(
            sorted_sample, lambda _, index: (index + 1) % _SAMPLES_PER_PIECE == 0
        )
        (self._cuts_json,) = sample.agg(to_json(boundaries)).first()
        self._cuts = json.loads(self._cuts_json)

    @classmethod
    def for_cluster(cls, rows: DataFrame, order: Sequence[str]) -> "Slicing":
        """Compute boundaries for a few slices per shuffle partition."""
        return cls(_sample_rows(rows.select(*order)))

    @classmethod
    def of_size(
        cls, rows: DataFrame, order: Sequence[str], slice_size: float
    ) -> "Slicing":
        """Compute boundaries for slices of about ``slice_size`` rows."""
        return cls(
            rows.select(*order).sample(
                fraction=min(_SAMPLES_PER_PIECE / slice_size, 1.0), seed=_SAMPLE_SEED
            )
        )

    def hot_values(self) -> list:
        """Return the values of the first sort column that span at least one full slice."""
        boundary_counts = Counter(
            boundary.get(self._order[0]) for boundary in self._cuts
        )
        return [value for value, count in boundary_counts.items() if count > 1]

    def slice_number(self) -> Column:
        """Count the boundaries at or before a row by binary search. The result is non-decreasing in sort order."""
        # A single literal keeps the boundaries identical across tasks and avoids copying them into every row.
        boundaries = sort_array(from_json(lit(self._cuts_json), self._schema))
        return count_at_most(boundaries, len(self._cuts), struct(*self._order))


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in a sorted array of size ``length``, by binary search."""
    steps = lit([1 << bit for bit in reversed(range(length.bit_length() or 1))])

    def advance(offset: Column, step: Column) -> Column:
        return when(
            get(sorted_array, offset + step - 1) <= value, offset + step
        ).otherwise(offset)

    return aggregate(steps, lit(0), advance)
