"""Helpers for processing Arrow batches in size-limited slices that keep worker memory bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

SLICE_SIZE = 3 << 20

# Spark closes a batch after the row that exceeds this limit, so most batches fit in one slice.
_BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of at most ``slice_size`` string bytes or list elements. An oversized value gets its own slice."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_size, "right")) - 1,
        )
        yield values[start:end]
        start = end


def make_batch_udf(
    spark: SparkSession,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: DataType | str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``make_transform`` once per task and applies the result to each column slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for values in batches:
            transform = transform or make_transform()
            yield from map(transform, iter_slices(values, slice_size))

    _limit_arrow_batch_size(spark)
    # Spark inlines a deterministic UDF into every filter on its result, which would evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` over small batches."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    row_bytes: Callable[[tuple], int] = lambda _: 256,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` yields tuples. ``row_bytes`` estimates the size of each."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(func(batches), SLICE_SIZE, row_bytes):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return map_batches(df, process_partition, spark_schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured. Batches use off-heap memory in both the JVM and Python."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_numpy(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each numeric list to a NumPy view. Null lists become empty arrays."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    ).tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, with list columns as NumPy views."""
    for batch in batches:
        yield from zip(
            *(
                lists_to_numpy(c) if pa.types.is_list(c.type) else c.to_pylist()
                for c in batch.columns
            )
        )


def batch_by_weight(
    items: Iterable, max_weight: int, weight_func: Callable[..., int] = lambda _: 1
) -> Iterator[list]:
    """Group consecutive items into batches totalling at most ``max_weight``. An oversized item gets its own batch."""
    batch, batch_weight = [], 0
    for item in items:
        item_weight = weight_func(item)
        if batch and batch_weight + item_weight > max_weight:
            yield batch
            batch, batch_weight = [], 0
        batch.append(item)
        batch_weight += item_weight
    if batch:
        yield batch
