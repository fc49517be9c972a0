"""Self-join of vectors on shared filters, using a single shuffle of 14 bytes per filter that a vector passes.

Each posting holds the filter hash, the vector's node id and one 64-bit word of its sign sketch. Filters are
hash-partitioned into stripes of bounded size. Each task packs a stripe's postings into one row, storing their shared
bits only once. After the shuffle, sketch comparisons prune vectors that share a filter only by chance.

A filter that is already hot within one task's postings skips pruning. One posting goes to the filter's stripe to flag
it as hot, and the others are salted, which spreads the filter across all tasks to avoid skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from titlemill.llm.batches import map_batches, lengths_to_offsets, batch_by_weight

# Filters with more postings than this skip sketch-based pruning.
HOT_FILTER_ROWS = 32

# Decodes record batches into matrices with one column per posting and three rows: filter hash, node and sketch.
Decoder = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]

_POSTINGS_PER_BATCH = 1 << 20
_HOT_FILTER_ROWS_PER_BATCH = 4
_STRIPES_PER_PARTITION = 4
# A posting stores the low bits of its filter and node; the high bits are stored per row as stripe and page.
_FILTER_BITS, _NODE_BITS = 32, 16
_POSTING = np.dtype([("filter", "<u4"), ("node", "<u2"), ("sketch", "<u8")])
_PACKED_SCHEMA = (
    "destination long, stripe long, page long, crowded boolean, postings binary"
)


def find_close_postings(
    df: DataFrame, decode: Decoder, n_postings: int, max_distance: int
) -> DataFrame:
    """Return the ``filter`` and ``node`` of postings whose sketch is close to another with the same filter.

    All postings of a hot filter are returned. Occasional hash collisions between filters only add candidates.

    :param n_postings: estimated number of postings. Determines the number of stripes, and thus memory use per task.
    :param max_distance: maximum Hamming distance at which two sketches count as close.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_stripes = max(
        math.ceil(n_postings / _POSTINGS_PER_BATCH),
        n_partitions * _STRIPES_PER_PARTITION,
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrices in batch_by_weight(
            decode(batches), _POSTINGS_PER_BATCH, lambda postings: postings.shape[1]
        ):
            yield _pack_postings(*np.concatenate(matrices, axis=1), n_stripes)

    grouped = map_batches(df, pack_batches, _PACKED_SCHEMA).groupBy("destination")
    return grouped.applyInArrow(
        lambda packed: _filter_by_sketch_distance(packed, max_distance),
        "filter long, node long",
    )


def _pack_postings(
    hashes: np.ndarray, nodes: np.ndarray, sketches: np.ndarray, n_stripes: int
) -> pa.RecordBatch:
    filters = hashes % (n_stripes << _FILTER_BITS)
    order = np.argsort(filters)
    filter_starts, sizes = _find_runs(filters[order])
    is_hot = np.repeat(sizes > _HOT_FILTER_ROWS_PER_BATCH, sizes)
    is_salted = is_hot.copy()
    is_salted[filter_starts] = False

    # A stable sort keeps each stripe contiguous among postings with the same group key.
    group_keys = (nodes[order] >> _NODE_BITS) * 3 + is_hot + is_salted
    group_order = np.argsort(group_keys, kind="stable")
    order = order[group_order]
    row_starts, sizes = _find_runs(
        group_keys[group_order], filters[order] >> _FILTER_BITS
    )
    postings = np.rec.fromarrays(
        [filters[order], nodes[order], sketches[order]], _POSTING
    )
    offsets = lengths_to_offsets(sizes * _POSTING.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(postings.tobytes())]
    stripe = filters[order[row_starts]] >> _FILTER_BITS
    return pa.record_batch(
        {
            "destination": (
                stripe + is_salted[group_order[row_starts]] * crc32(nodes[0].tobytes())
            )
            % n_stripes,
            "stripe": stripe,
            "page": nodes[order[row_starts]] >> _NODE_BITS,
            "crowded": is_hot[group_order[row_starts]],
            "postings": pa.Array.from_buffers(pa.binary(), len(row_starts), buffers),
        }
    )


def _unpack_postings(packed: pa.Table) -> list[np.ndarray]:
    """Unpack postings into filter, node, sketch and hot-flag arrays, sorted by filter."""
    postings = np.frombuffer(b"".join(packed["postings"].to_pylist()), _POSTING)
    sizes = pc.binary_length(packed["postings"]).to_numpy() // _POSTING.itemsize
    stripes, pages, is_hot = (
        np.repeat(packed[name].to_numpy(), sizes)
        for name in ("stripe", "page", "crowded")
    )
    filters = stripes << _FILTER_BITS | postings["filter"]
    nodes = pages << _NODE_BITS | postings["node"]
    order = np.argsort(filters)
    return [column[order] for column in (filters, nodes, postings["sketch"], is_hot)]


def _filter_by_sketch_distance(packed: pa.Table, max_distance: int) -> pa.Table:
    filters, nodes, sketches, is_hot = _unpack_postings(packed)
    starts, sizes = _find_runs(filters)
    keep_mask = np.repeat(
        (sizes > HOT_FILTER_ROWS) | np.logical_or.reduceat(is_hot, starts), sizes
    )
    candidates = np.flatnonzero(~keep_mask)
    ends = np.repeat(starts + sizes, sizes)
    for offset in range(1, HOT_FILTER_ROWS):
        candidates = candidates[candidates + offset < ends[candidates]]
        matches = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[candidates + offset])
            <= max_distance
        ]
        keep_mask[matches] = keep_mask[matches + offset] = True
    return pa.table({"filter": filters[keep_mask], "node": nodes[keep_mask]})


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    starts = np.flatnonzero(np.concatenate(([True], changes)))
    return starts, np.diff(starts, append=len(columns[0]))
