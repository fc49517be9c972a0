"""Build word shingle sets as sorted 64-bit hashes and estimate each shingle's document frequency."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from titlemill.llm.batches import (
    map_to_rows,
    lengths_to_offsets,
    iter_rows,
    iter_slices,
)

# Multiplicative hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NUM_STRIPES = 256
_STRIPE_SCHEMA = "stripe long, counts binary"


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes, after ASCII lowercasing and ASCII whitespace splitting.

    A text with fewer than ``width`` words gives a single shingle. A null text or one without words gives none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ].tolist()
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]

    shingles, sets = _hash_windows(hashes, width), []
    for start, end in zip(offsets, offsets[1:]):
        if end - start < width:
            sets.append(_hash_windows(hashes[start:end], max(end - start, 1)))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(
                sorted_shingles[
                    np.concatenate(
                        ([True], sorted_shingles[1:] != sorted_shingles[:-1])
                    )
                ]
            )
    return sets


def count_shingles(docs: DataFrame, width: int, bits: int = 21) -> np.ndarray:
    """Build a sketch of ``2 ** bits`` counters, each summing the document frequencies of the shingles hashed to it.

    Each task emits its partial sketch in stripes, which are then summed in parallel.
    """

    def build_partial_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        sketch = np.zeros(1 << bits, np.float32)
        for texts in (
            texts for batch in batches for texts in iter_slices(batch["text"])
        ):
            np.add.at(
                sketch,
                _counter_indices(np.concatenate(shingle_sets(texts, width)), sketch),
                np.float32(1),
            )
        return (
            (stripe, counts.tobytes())
            for stripe, counts in enumerate(np.split(sketch, _NUM_STRIPES))
            if counts.any()
        )

    def merge_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for stripe, rows in groupby(iter_rows(batches), lambda row: row[0]):
            total = sum(
                np.frombuffer(counts, np.float32).astype(np.float64)
                for _, counts in rows
            )
            yield stripe, total.astype(np.float32).tobytes()

    stripes_df = map_to_rows(
        docs.select("text"), build_partial_sketch, _STRIPE_SCHEMA
    ).repartition("stripe")
    sketch = np.zeros((_NUM_STRIPES, (1 << bits) // _NUM_STRIPES), np.float32)
    for stripe, counts in map_to_rows(
        stripes_df.sortWithinPartitions("stripe"), merge_stripes, _STRIPE_SCHEMA
    ).collect():
        sketch[stripe] = np.frombuffer(counts, np.float32)
    return sketch.ravel()


def prefix_filter_keys(
    shingles: np.ndarray, threshold: Fraction, sketch: np.ndarray
) -> np.ndarray:
    """Return blocking keys for a sorted set. Any two sets that meet the similarity threshold share at least one key.

    A key is a pair of rare shingles, which unrelated texts almost never share, regardless of corpus size (Wang et al.,
    "Local similarity search for unstructured text", 2016). Shingles are hashed into buckets and added to the prefix
    rarest first, until the bucket collisions outnumber the shingles that a matching set may lack. Of two matching
    sets, the one whose prefix ends first therefore has a same-bucket pair that is also in the other's prefix. Sets too
    small to reach that cutoff also use their rarest shingles as keys, which covers the case where neither reaches it.
    """

    def required_collisions(size: int) -> int:
        return (
            size
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
            + 1
        )

    def bucket_count(size: int) -> int:
        return 1 << (3 * required_collisions(size) // 2).bit_length() - 1

    # A larger matching set may subdivide these buckets, so the collisions must hold at that granularity too.
    size = len(shingles)
    n_collisions = required_collisions(size)
    max_buckets = bucket_count(size * threshold.denominator // threshold.numerator)
    prefix = shingles[
        np.argsort(sketch[_counter_indices(shingles, sketch)], kind="stable")[
            : n_collisions + max_buckets
        ]
    ]
    is_collision = np.ones(len(prefix), bool)
    is_collision[np.unique(prefix % max_buckets, return_index=True)[1]] = False
    cutoffs = np.flatnonzero(is_collision)[n_collisions - 1 :]
    prefix, keys = (
        (prefix[: cutoffs[0] + 1], [])
        if len(cutoffs)
        else (prefix, [prefix[:n_collisions]])
    )

    prefix = prefix[np.argsort(prefix % bucket_count(size))]
    bucket_ids = prefix % bucket_count(size)
    for offset in range(1, len(prefix)):
        pair_starts = np.flatnonzero(bucket_ids[offset:] == bucket_ids[:-offset])
        if not len(pair_starts):
            break
        keys.append(prefix[pair_starts] + prefix[pair_starts + offset])
    return np.concatenate(keys)


def _counter_indices(shingles: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(65 - len(sketch).bit_length())).view(np.int64)


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes
