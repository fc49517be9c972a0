"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import compute_component_ids
from tests.support import assert_same_rows, collect_tuples
from titlemill.llm import jaccard, queries, tree_join
from titlemill.llm.shingles import prefix_filter_keys
from titlemill.llm.signature_tree import (
    Traversal,
    build_bitmap_signature,
    build_tree,
    make_leaf,
    may_reach_threshold,
)
from titlemill.operators import skew

SETS_STRATEGY = st.lists(
    st.frozensets(st.integers(0, 40).map(lambda n: n * 37), min_size=1),
    min_size=1,
    max_size=5,
)


def brute_force_components(
    rows: list[tuple], similarity: jaccard.SimilarityConfig
) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingle_sets = []
    percent = round(100 * similarity.threshold)
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, 1) if words else 0)
        shingle_sets.append(
            {b" ".join(words[start : start + similarity.words]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        and 100 * len(a & b) >= percent * len(a | b)
    ]
    degrees = Counter(chain.from_iterable(edges))
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            compute_component_ids(ids, edges),
            (degrees[n] for n in range(len(ids))),
        )
    )


def build_tree_from_sets(sets: list, bits: int):
    return build_tree(
        [
            make_leaf(
                n,
                len(hashes),
                build_bitmap_signature(np.array([*hashes], np.uint64), bits),
            )
            for n, hashes in enumerate(sets)
        ]
    )


@settings(deadline=None, max_examples=300)
@given(SETS_STRATEGY, SETS_STRATEGY)
def test_node_pairs_containing_a_match_are_never_pruned(left, right):
    max_similarity = max(Fraction(len(a & b), len(a | b)) for a in left for b in right)
    assert may_reach_threshold(
        build_tree_from_sets(left, 8), build_tree_from_sets(right, 8), max_similarity
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.9", "1"])
def test_sets_at_threshold_share_a_prefix_key_even_if_rarest_shingles_differ(threshold):
    rng, threshold, sketch = (
        np.random.default_rng(0),
        Fraction(threshold),
        np.zeros(256),
    )
    for trial in range(4000):
        union = np.sort(
            rng.integers(0, 2**64, rng.integers(1, (12, 200)[trial % 2]), np.uint64)
        )
        num_differing = len(union) - math.ceil(threshold * len(union))
        side = np.where(
            np.arange(len(union)) < num_differing,
            rng.random(len(union)) < rng.choice([0, 0.5]),
            2,
        )
        side = rng.permutation(side) if trial % 3 == 0 else side
        left_keys, right_keys = (
            set(prefix_filter_keys(union[side != excluded], threshold, sketch))
            for excluded in (0, 1)
        )
        assert left_keys & right_keys


def test_traversal_skips_unrelated_sets_and_verifies_each_near_duplicate_once():
    rng, verified_pairs = random.Random(1), []
    unrelated = [[rng.getrandbits(64) for _ in range(100)] for _ in range(200)]
    sets = unrelated + [[*unrelated[0], rng.getrandbits(64)] for _ in range(200)]
    Traversal(
        len(sets), Fraction(9, 10), lambda *pair: not verified_pairs.append(pair)
    ).within(build_tree_from_sets(sets, 4))
    assert len(verified_pairs) == 200


@pytest.mark.parametrize(
    "similarity",
    [
        jaccard.SimilarityConfig(3, 0.9),
        jaccard.SimilarityConfig(5, 0.8, block_weight=12_000),
    ],
    ids=["whole", "blocks"],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity):
    if similarity.words == 3:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    base_text = generate_text(0, 150)
    words = [f"w{n}" for n in range(60)]
    chain = [generate_text(1, 200)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], seed, 2))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO\twords ", "éa", "Éa", *chain]
    texts += [
        generate_text(2, 30_000),
        replace_random_words(generate_text(2, 30_000), 1, 99),
    ]
    texts += [
        replace_random_words(base_text, seed, seed % 6) for seed in range(120)
    ] + [" ".join(words[:n]) for n in (20, 22, 24, 29)]
    texts += [
        f"{generate_text(3, 30)} {generate_text(seed, seed % 9)}" for seed in range(80)
    ]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[row[0] for row in rows])
    )
    assert_same_rows(
        jaccard.cluster_near_duplicates(docs, similarity, count_links=True),
        brute_force_components(rows, similarity),
    )


def test_long_chain_below_threshold_avoids_full_self_join(spark, monkeypatch):
    per_tile, row_counts = tree_join._per_tile, []

    def spy_per_tile(tiles, *args):
        row_counts.append(tiles.count())
        return per_tile(tiles, *args)

    monkeypatch.setattr(tree_join, "_per_tile", spy_per_tile)
    starts = [*range(0, 14 * 400, 14), 7, 1401, 2807]
    rows = [
        (n, " ".join(f"w{start + word}" for word in range(100)))
        for n, start in enumerate(starts)
    ]
    similarity = jaccard.SimilarityConfig(5, 0.8, block_weight=12_000)
    clusters_df = jaccard.cluster_near_duplicates(
        documents(spark, [text for _, text in rows]), similarity
    )
    assert_same_rows(
        clusters_df, [row[:3] for row in brute_force_components(rows, similarity)]
    )
    assert max(row_counts) < 10 * len(rows)


def test_keeps_one_row_per_cluster_even_with_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 120) for seed in range(3))
    expected_rows = [
        (1, first),
        (1, second),
        (None, third),
        (7, None),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (1, first),
        (2, replace_random_words(first, 0, 1)),
        (None, second),
        (3, second.upper()),
        (None, third),
    ]
    ids, texts = zip(*duplicate_rows, *expected_rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).count() == 0


def test_supplied_corpus_matches_brute_force(spark, supplied_dir):
    rows = collect_tuples(
        queries.read_table(spark, supplied_dir, "documents").select("doc_id", "text")
    )
    expected_clusters = [
        row[:3]
        for row in brute_force_components(rows, jaccard.SimilarityConfig(3, 0.9))
    ]
    assert_same_rows(queries.shingle_clusters(spark, supplied_dir), expected_clusters)
