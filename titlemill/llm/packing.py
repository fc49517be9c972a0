"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Each full window of a document becomes its own sequence, and the remainder is added to a pool. Every other sequence
starts with the longest pooled remainder and is filled with the best-fitting multiset of lengths from a subset-sum
search. Another remainder is split only if too much padding is still left, e.g. when many have the same length.

A pool of a few thousand remainders is enough to fill nearly every sequence exactly. Each task therefore packs its own
documents using a bounded pool, and no tokens are shuffled.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
)

from titlemill.errors import SettingsError
from titlemill.llm.batches import lists_to_numpy, map_to_rows, iter_slices
from titlemill.llm.byte_bpe import make_byte_bpe_encoder, load_byte_bpe
from titlemill.llm.chunks import broadcast_vocabulary

_TOKEN = np.dtype("<u4")
_SEQUENCE_BITS = 33
# Approximate memory overhead of a pooled remainder beyond its ids, measured in tokens.
_PIECE_WEIGHT = 64
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: Path | str,
    end_id: int,
    window: int = 2048,
    max_padding: int = 16,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` to each document, and pack all tokens into sequences of size ``window``.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` in its document, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), the ``offset`` in that sequence, and ``token_ids`` as little-endian
    32-bit integers.

    A null or empty text produces only the end token. All rows are packed, including duplicates and rows with a null
    id. Pieces of equal length are taken in ``doc_id`` order. Empty input gives empty output. Other columns are ignored.

    :param max_padding: maximum padding per sequence, except for each task's last one. If it is at least ``window``,
        remainders are never split.
    :param pool_tokens: approximate number of tokens each task buffers as packing candidates.
    """
    if window < 1:
        raise SettingsError("A sequence must hold at least one token")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        encode, end_token = None, np.array([end_id], _TOKEN)
        for batch in batches:
            encode = encode or make_byte_bpe_encoder(load_byte_bpe(vocabulary.value))
            encoded = (
                ids
                for texts in iter_slices(batch["text"])
                for ids in lists_to_numpy(encode(texts))
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield doc_id, np.concatenate(
                    (ids, end_token), dtype=_TOKEN, casting="unsafe"
                )

    def pack_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for first_id, partition in groupby(
            batches, lambda batch: batch["partition"][0].as_py() << _SEQUENCE_BITS
        ):
            yield from _iter_piece_rows(
                _pack_sequences(tokenize(partition), window, max_padding, pool_tokens),
                first_id,
            )

    # Sort so that a retried task produces the same sequences.
    sorted_df = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    tagged_df = sorted_df.withColumn("partition", spark_partition_id())
    return map_to_rows(
        tagged_df,
        pack_partitions,
        _PIECE_SCHEMA,
        row_bytes=lambda row: 256 + len(row[-1]),
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence: ``token_ids`` padded to ``window``, and its pieces' ``doc_ids`` and ``lengths``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated, window * _TOKEN.itemsize, lit(np.array(pad_id, _TOKEN).tobytes())
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", padded, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "token_ids", "doc_ids", "lengths")
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Return how many of each ``(length, count)`` item to take to maximize the total without exceeding ``capacity``.

    Bit ``n`` of ``reachable`` is set if a sum of ``n`` is possible. Binary splitting divides each count into groups of
    1, 2, 4 and so on, which can form any smaller count. The search stops at the first exact fit, so it prefers
    earlier items.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


class _RemainderPool:
    """Buffer of document remainders that have not been packed yet, indexed by length."""

    def __init__(self):
        self._by_length: dict[int, deque[_Piece]] = {}
        self._lengths: list[int] = []
        self.weight = 0

    def add(self, piece: _Piece) -> None:
        if len(piece.ids) not in self._by_length:
            insort(self._lengths, len(piece.ids))
        self._by_length.setdefault(len(piece.ids), deque()).append(piece)
        self.weight += len(piece.ids) + _PIECE_WEIGHT

    def next_sequence(self, window: int, max_padding: int) -> list[_Piece]:
        pieces = [self._take(self._lengths[-1])]
        capacity = window - len(pieces[0].ids)
        candidates = reversed(self._lengths[: bisect_right(self._lengths, capacity)])
        lengths = sorted(
            solve_subset_sum(
                ((n, len(self._by_length[n])) for n in candidates), capacity
            ).elements(),
            reverse=True,
        )
        pieces += map(self._take, lengths)
        slack = capacity - sum(lengths)
        if slack > max_padding and self._lengths:
            # Every remainder is longer than the slack; otherwise the search would have selected it.
            to_split = self._take(self._lengths[-1])
            pieces.append(to_split._replace(ids=to_split.ids[:slack]))
            self.add(
                to_split._replace(
                    start=to_split.start + slack, ids=to_split.ids[slack:]
                )
            )
        return pieces

    def _take(self, length: int) -> _Piece:
        piece = self._by_length[length].popleft()
        if not self._by_length[length]:
            del (
                self._by_length[length],
                self._lengths[bisect_left(self._lengths, length)],
            )
        self.weight -= length + _PIECE_WEIGHT
        return piece


def _pack_sequences(
    documents: Iterable[tuple], window: int, max_padding: int, pool_tokens: int
) -> Iterator[list[_Piece]]:
    pool = _RemainderPool()
    for doc_id, ids in documents:
        for start in range(0, len(ids), window):
            piece = _Piece(doc_id, start, len(ids), ids[start : start + window].copy())
            if len(piece.ids) == window:
                yield [piece]
            else:
                pool.add(piece)
        while pool.weight > pool_tokens:
            yield pool.next_sequence(window, max_padding)
    while pool.weight:
        yield pool.next_sequence(window, max_padding)


def _iter_piece_rows(
    sequences: Iterable[list[_Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
