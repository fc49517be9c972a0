"""Tests for the packed join on filter hashes, checked against a pairwise comparison of each filter's postings."""

import random
from collections import Counter, defaultdict

import numpy as np

from tests.support import make_df, create_isolated_session, collect_tuples
from titlemill.llm.postings import find_close_postings

POSTINGS_SCHEMA = "hash long, node long, sketch long"


def holders(postings, most_bits: int):
    return find_close_postings(
        postings,
        lambda batches: (np.stack(batch.columns) for batch in batches),
        0,
        most_bits,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_keeps_only_postings_with_similar_sketch_in_same_filter(spark):
    rng = random.Random(0)
    by_filter = defaultdict(dict)
    for i in range(500):
        sketch_by_node = by_filter[rng.getrandbits(64) - 2**63]
        sketch_by_node |= {
            rng.getrandbits(50): rng.getrandbits(7) - 64 for _ in range(1 + i % 4)
        }
    expected = [
        {
            node
            for node, sketch in bucket.items()
            if sum(hamming_distance(sketch, other) <= 2 for other in bucket.values())
            > 1
        }
        for bucket in by_filter.values()
    ]
    rows = [
        (key, *posting)
        for key, bucket in by_filter.items()
        for posting in bucket.items()
    ]
    actual = defaultdict(list)
    for key, node in collect_tuples(
        holders(make_df(spark, POSTINGS_SCHEMA, rows).repartition(5), most_bits=2)
    ):
        actual[key].append(node)
    assert actual and sorted(map(sorted, actual.values())) == sorted(
        map(sorted, filter(None, expected))
    )


def test_hot_key_is_spread_across_partitions_and_keeps_singleton_postings(spark):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    hot_key_df = session.range(40_000, numPartitions=16).selectExpr("7L", "id", "0L")
    singleton_df = session.range(40_000, 40_001, numPartitions=1).selectExpr(
        "7L", "id", "-1L"
    )
    actual = collect_tuples(
        holders(hot_key_df.union(singleton_df), most_bits=0).selectExpr(
            "node", "spark_partition_id()"
        )
    )
    assert sorted(node for node, _ in actual) == list(range(40_001))
    assert (
        max(Counter(partition_id for _, partition_id in actual).values()) < 40_000 / 3
    )
