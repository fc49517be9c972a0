"""Join large rows, such as full documents, with a lookup table that matches few of them but is too big to broadcast.

A plain join would shuffle every row. Instead, the lookup keys are summarised in a blocked Bloom filter of bounded size
(Putze, Sanders and Singler, 2007), and only the rows that pass the filter are shuffled for the exact join.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from titlemill.operators.skew import can_broadcast, null_safe_join, salted_join
from titlemill.sources.scratch import materialize

# A block is a row of four 64-bit words, and a key sets one bit per word. This caps the filter's bit array at 32 MB.
_WORDS = [f"_word_{index}" for index in range(4)]
_MOST_BLOCKS = 1 << 20
# Target and maximum keys per block, with false positive rates of under 1% and about 17% respectively.
_ROOMY_KEYS, _FULL_KEYS = 16, 64


def sparse_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`salted_join`, optimised for a file-backed ``lookup_df`` that matches few ``rows``.

    A left join reads ``rows`` twice, so it must be deterministic. All rows are shuffled only if the lookup table would
    saturate the Bloom filter, at about 67 million keys.
    """
    if can_broadcast(lookup_df):
        return null_safe_join(rows, broadcast(lookup_df), keys, how)
    n_keys = lookup_df.count()
    if n_keys > _MOST_BLOCKS * _FULL_KEYS:
        return salted_join(rows, lookup_df, keys, spread_by, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        rows,
        lookup_df,
        keys,
        blocks=min(math.ceil(n_keys / _ROOMY_KEYS) or 1, _MOST_BLOCKS),
    )
    joined_df = salted_join(
        materialize(candidates_df, "suspects"), lookup_df, keys, spread_by, how
    )
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose keys may be in ``lookup_df`` and those whose keys definitely are not."""
    block_id = pmod(xxhash64(*keys), lit(blocks)).alias("_block")
    masks = {word: _bit_mask(xxhash64(lit(word), *keys)) for word in _WORDS}
    bloom_df = materialize(
        lookup_df.groupBy(block_id).agg(
            *[bit_or(mask).alias(word) for word, mask in masks.items()]
        ),
        "sieve",
    )
    probed_df = rows.select("*", block_id).join(broadcast(bloom_df), "_block", "left")
    might_match = reduce(
        and_, (zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return probed_df.filter(might_match).drop("_block", *_WORDS), probed_df.filter(
        ~might_match
    ).drop("_block", *_WORDS)


def _bit_mask(hash_col: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
    )
