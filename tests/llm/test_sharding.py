"""Tests for shard assignment, checked against the optimum computed by dynamic programming."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit, octet_length, xxhash64

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, collect_tuples
from titlemill.llm import queries, sharding


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], total - prefix_sums[: n + 1]).min()
                for n, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_optimal(rows: list[tuple], num_shards: int) -> Counter:
    """Assert that (group hash, size, shard, slot) rows are optimally sharded and return each shard's size."""
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for group_hash, size, shard, slot in rows:
        group_sizes[group_hash % 2**64, shard] += size
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    shard_order = [shard for _, shard in sorted(group_sizes)]
    assert len(group_sizes) == len({row[0] for row in rows}), "a group is split"
    assert shard_order == sorted(shard_order) and set(shard_order) <= set(
        range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == min_shard_capacity(
        [size for _, size in sorted(group_sizes.items())], num_shards
    )
    return shard_sizes


@pytest.mark.parametrize(("shards", "hot_rows"), [(1, 0), (7, 0), (16, 700)])
def test_minimizes_largest_shard_size(spark, monkeypatch, shards, hot_rows):
    monkeypatch.setattr(sharding, "_MOST_BITS", 3)
    rng = random.Random(shards)
    rows = [
        (n, rng.randrange(900), int(rng.paretovariate(1.2) * 10)) for n in range(1400)
    ] + [(0, 0, 30)] * hot_rows
    sharded = sharding.assign_shards(
        make_df(spark, "doc_id long, kind long, size long", rows),
        shards,
        "kind",
        "size",
    )
    assert sharded.count() == len(rows)
    assert_optimal(
        collect_tuples(sharded.select(xxhash64("kind"), "size", "shard", "slot")),
        shards,
    )


def test_shards_and_writes_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(
            spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2
        )
    )
    sharded = sharding.assign_shards(docs, 40, "text", octet_length("text"))
    size = greatest(octet_length("text"), lit(1))
    assert_optimal(
        collect_tuples(sharded.select(xxhash64("text"), size, "shard", "slot")), 40
    )
    sharding.write_shards(sharded, str(tmp_path / "shards"), rows_per_file=3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(collect_tuples(written.select("text", "size"))) == Counter(
        (text, "extra") for text in EDGE_CASE_TEXTS * 2
    )
    assert (
        sharding.assign_shards(documents(spark, []), 4, "text", "n_chars").count() == 0
    )


def test_supplied_corpus_shards_are_balanced(spark, supplied_dir):
    docs = queries.read_table(spark, supplied_dir, "documents")
    joined = queries.shard_assignments(spark, supplied_dir).join(docs, "doc_id")
    assert (
        joined.filter(
            "size = octet_length(text) + 1 AND text_crc32 = crc32(text)"
        ).count()
        == docs.count()
    )
    shard_sizes = assert_optimal(
        collect_tuples(
            joined.select(xxhash64(xxhash64("text")), "size", "shard", "slot")
        ),
        16,
    )
    assert len(shard_sizes) == 16 and min(shard_sizes.values()) > 0.75 * max(
        shard_sizes.values()
    )
