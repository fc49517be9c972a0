"""Test embedding near-duplicate detection against a brute-force all-pairs comparison."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.llm.plain import compute_component_ids
from tests.support import assert_same_rows, make_df, collect_tuples
from titlemill.llm import embeddings, queries
from titlemill.llm.cap_filters import CapFilters

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = compute_component_ids(ids.tolist(), np.argwhere(adjacency))
    return list(
        zip(
            ids.tolist(),
            adjacency.sum(axis=1).tolist(),
            components,
            (ids == components).tolist(),
        )
    )


def test_list_decoding_finds_exactly_the_caps_containing_each_vector():
    filters = CapFilters(24, 0.93, codes=1, seed=1)
    directions = np.array(
        [
            sum(codewords)
            for codewords in product(*(block.T for block in filters.codes[0]))
        ]
    )
    vectors = normalize_vectors(np.random.default_rng(0).standard_normal((50, 24)))
    dot_products = vectors @ directions.T
    expected = (dot_products >= filters.height) | (
        dot_products == dot_products.max(axis=1, keepdims=True)
    )
    assert sorted(zip(*filters.passed(vectors))) == sorted(zip(*np.nonzero(expected)))


@pytest.mark.parametrize("dimensions", [2, 5, 16, 64, 256])
def test_pairs_at_threshold_share_a_filter(dimensions):
    rng = np.random.default_rng(2)
    filters = CapFilters(dimensions, 0.93, codes=20, seed=0)
    vectors = normalize_vectors(rng.standard_normal((500, dimensions)))
    collisions = set(zip(*filters.passed(vectors))) & set(
        zip(*filters.passed(rotate_vectors(vectors, 0.93, rng)))
    )
    assert len({row for row, _ in collisions}) >= 0.98 * len(vectors)


@pytest.mark.parametrize(
    ("dimensions", "population"),
    [(1, 10**9), (2, 10**9), (5, 10**9), (24, 10**9), (64, 10**10)],
)
def test_narrow_caps_preserve_recall_for_large_populations(dimensions, population):
    rng = np.random.default_rng(3)
    filters = CapFilters(dimensions, 0.93, codes=20, seed=0, population=population)
    vectors = normalize_vectors(rng.standard_normal((500, dimensions)))
    neighbours = rotate_vectors(vectors, 0.93, rng) if dimensions > 1 else vectors
    collisions = set(zip(*filters.passed(vectors))) & set(
        zip(*filters.passed(neighbours))
    )
    assert len({row for row, _ in collisions}) >= 0.98 * len(vectors)


@pytest.mark.parametrize("population", [5000, 100_000])
def test_buckets_of_unrelated_vectors_stay_small_as_population_grows(population):
    filters = CapFilters(24, 0.93, codes=1, seed=0, population=population)
    _, bucket_ids = filters.passed(
        normalize_vectors(np.random.default_rng(8).standard_normal((population, 24)))
    )
    bucket_sizes = np.unique(bucket_ids, return_counts=True)[1]
    assert bucket_sizes.mean() < 6 and bucket_sizes.max() < 32


def test_dense_cluster_counts_are_exact_across_blocks(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.standard_normal((150, 32)))
    cluster = rotate_vectors(base_vectors[[0] * 60], 0.99, rng)
    chain = [base_vectors[1:2]]
    for _ in range(8):
        chain.append(rotate_vectors(chain[-1], 0.95, rng))
    vectors = np.concatenate(
        [
            base_vectors,
            cluster,
            cluster[[0] * 40],
            *chain,
            rotate_vectors(base_vectors[5:40], 0.929, rng),
        ]
    )
    rows = [(900 - n, vector.tolist(), 1) for n, vector in enumerate(vectors)] + [
        (1000, base_vectors[0].tolist(), 2)
    ]
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert_same_rows(
        embeddings.cluster_embeddings(with_conflicting_columns(df), block_rows=16),
        brute_force_components(collect_tuples(df)),
    )


def test_counts_are_exact_for_overlapping_or_diffuse_clusters(spark):
    rng = np.random.default_rng(5)
    centres = normalize_vectors(rng.standard_normal((2, 32)))
    nearby_centre = rotate_vectors(centres[:1], 0.94, rng)
    cluster_specs = [
        (centres[0], 0.995, 90),
        (centres[0], 0.96, 30),
        (nearby_centre[0], 0.995, 60),
        (centres[1], 0.965, 80),
    ]
    vectors = np.concatenate(
        [
            rotate_vectors(np.tile(centre, (size, 1)), cosine, rng)
            for centre, cosine, size in cluster_specs
        ]
    )
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, (vector * (1 + n)).tolist(), 1) for n, vector in enumerate(vectors)],
    )
    assert_same_rows(
        embeddings.cluster_embeddings(df, codes=60, block_rows=32),
        brute_force_components(collect_tuples(df)),
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of vectors shuffled for verification."""
    verify, counts = embeddings._verify, []
    monkeypatch.setattr(
        embeddings,
        "_verify",
        lambda tiles, threshold: counts.append(tiles.count())
        or verify(tiles, threshold),
    )
    return counts


def test_large_input_has_high_recall_at_threshold_with_few_candidates(spark, compared):
    rng = np.random.default_rng(7)
    base_vectors = normalize_vectors(rng.standard_normal((20_000, 64)))
    vectors = np.concatenate(
        [base_vectors, rotate_vectors(base_vectors[:1000], 0.9301, rng)]
    )
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)],
    )
    duplicates = collect_tuples(
        embeddings.cluster_embeddings(df)
        .filter("NOT kept")
        .select("vec_id", "component_id")
    )
    assert len(duplicates) >= 990 and all(
        vec_id == original_id + len(base_vectors) for vec_id, original_id in duplicates
    )
    assert compared[0] < 3000


def test_tight_cluster_skips_pairwise_comparison(spark, compared):
    rng = np.random.default_rng(6)
    cluster = rotate_vectors(
        np.tile(normalize_vectors(rng.standard_normal((1, 32))), (3000, 1)), 0.995, rng
    )
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector.tolist(), 1) for n, vector in enumerate(cluster)],
    )
    assert_same_rows(
        embeddings.cluster_embeddings(df), [(n, 2999, 0, n == 0) for n in range(3000)]
    )
    assert compared[0] < len(cluster)


def test_small_cluster_is_verified_about_once_across_buckets(spark, compared):
    rng = np.random.default_rng(9)
    vectors = rotate_vectors(
        np.repeat(normalize_vectors(rng.standard_normal((40, 64))), 12, axis=0),
        0.995,
        rng,
    )
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)],
    )
    assert_same_rows(
        embeddings.cluster_embeddings(df), brute_force_components(collect_tuples(df))
    )
    assert compared[0] < 2 * len(vectors)


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows] + [(40, 0, 40, True)]
    rows += [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e30, 2e30], 1),
        (None, [1.0, 2.0], 1),
        (40, [1.0, 2.0, 0.0], 1),
    ]
    clustered = [(30, 3, 30, True)] * 2 + [(31, 3, 30, False), (None, 3, 30, False)]
    assert_same_rows(
        embeddings.cluster_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, rows)),
        singletons + clustered,
    )
    assert (
        embeddings.cluster_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, [])).count()
        == 0
    )


def test_supplied_embeddings_match_brute_force(spark, supplied_dir):
    rows = collect_tuples(queries.read_table(spark, supplied_dir, "embeddings"))
    assert_same_rows(
        queries.embedding_clusters(spark, supplied_dir), brute_force_components(rows)
    )
