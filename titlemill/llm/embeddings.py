"""Find near-duplicate embeddings by bucketing them with spherical-cap filters and verifying pairs within each bucket.

1. Identical vectors are deduplicated and indexed by the filters they pass. A filter with several vectors is a bucket.
2. False-positive bucket collisions are pruned by shuffling only ids and small sketches.
3. Near duplicates in a hot bucket are grouped into a tight ball, whose members are compared only with vectors
   outside it.
4. The remaining candidates are split into blocks, and block pairs (tiles) are distributed across tasks. Each task
   returns link counts and a spanning forest rather than the matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from titlemill.errors import SettingsError
from titlemill.llm import sign_sketch
from titlemill.llm.balls import tight_balls
from titlemill.llm.batches import map_batches, iter_rows, batch_by_weight
from titlemill.llm.cap_filters import CapFilters
from titlemill.llm.classes import with_component_leaders
from titlemill.llm.columns import fingerprint
from titlemill.llm.postings import HOT_FILTER_ROWS, find_close_postings
from titlemill.llm.sieve import sparse_join
from titlemill.operators.ranking import first_per_key
from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize, materialized

_DECODED_AT_ONCE = 1024
# The odd number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FOUND_SCHEMA = pa.schema([(name, pa.int64()) for name in ("node", "root", "links")])


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    codes: int = 20,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster embeddings by linking rows with the same label and a cosine similarity of at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Returns each row's ``vec_id``, ``n_links`` (the number of
    other rows directly linked to it), ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether that id is its own).

    Every link is verified in double precision. The default ``codes`` gives over 99% recall at the threshold and higher
    recall for closer pairs; identical vectors are always linked. The number of filters scales with the row count of
    the most frequent label, which keeps buckets small and recall constant.

    A row has no links if its label is null, or if its vector is null, empty, zero, or has a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows count as links of each other, and a null id
    is never chosen as a component's id. Empty input gives empty output, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise SettingsError("The threshold must lie between 0 and 1")
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda x: x != 0)
    digest = when(is_valid, fingerprint("label", vector)).alias("digest")
    rows = embeddings.select("vec_id", "label", "embedding", digest)

    components = _linked(rows, threshold, codes, block_rows, seed)
    component_id = coalesce("first_id", "vec_id")
    return lookup_join(
        rows.select("vec_id", "digest"),
        components,
        ["digest"],
        spread_by="vec_id",
        how="left",
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


@materialized
def _linked(
    rows: DataFrame, threshold: float, codes: int, block_rows: int, seed: int
) -> DataFrame:
    """Return ``n_links`` and the connected component's ``first_id`` for each ``digest`` whose rows have links."""
    by_digest = rows.filter(isnotnull("digest")).groupBy("digest")
    deduplicated = by_digest.agg(
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        *[first(name).alias(name) for name in ("label", "embedding")],
    )
    with_ids = deduplicated.withColumns(
        {"dimensions": size("embedding"), "node": monotonically_increasing_id()}
    )
    vectors = materialize(with_ids, "vectors")

    members = _bucket_members(
        _find_candidate_postings(vectors, threshold, codes, seed), vectors
    )
    hot_members = members.filter(
        f"bucket = fullest AND rows > {HOT_FILTER_ROWS}"
    ).selectExpr("node", "bucket AS crowd")
    balls = tight_balls(_with_vectors(hot_members, vectors), threshold)
    members = members.join(balls.selectExpr("node", "root AS ball"), "node", "left")

    matches = materialize(
        _verify(_replicate_to_tiles(vectors, members, block_rows), threshold).union(
            balls
        ),
        "links",
    )
    edges = (
        matches.filter("node != root").select("root", "node").toDF("a", "b").distinct()
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_leaders(
        vectors.select("digest", "node", "first_id", "copies"), edges
    ).join(link_counts, "node", "left")
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    return components.select("digest", n_links, "leader.first_id").filter("n_links > 0")


def _with_vectors(nodes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join ``embedding`` and ``copies`` onto ``nodes`` without shuffling the vectors of other nodes."""
    return sparse_join(
        vectors.select("node", "copies", "embedding"),
        materialize(nodes, "wanted"),
        ["node"],
        "node",
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scale first so that squaring extreme values doesn't overflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_candidate_postings(
    vectors: DataFrame, threshold: float, codes: int, seed: int
) -> DataFrame:
    """Return a row for each ``node`` and each ``filter`` that it shares with a candidate near duplicate."""
    cohorts = vectors.groupBy("label", "dimensions").count()
    total, largest_cohort = cohorts.agg(
        zeroifnull(F.sum("count")), F.max(struct("count", "dimensions"))
    ).first()
    max_cohort_size, typical_dimensions = largest_cohort or (0, 1)

    def build_projections(dimensions: int) -> tuple[CapFilters, np.ndarray]:
        return CapFilters(
            dimensions, threshold, codes, seed, max_cohort_size
        ), sign_sketch.generate_hyperplanes(dimensions, seed)

    def generate_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        get_projections = cache(build_projections)
        for batch in batches:
            for dimensions in batch["dimensions"].unique().to_pylist():
                sub_batch = batch.filter(pc.equal(batch["dimensions"], dimensions))
                for start in range(0, len(sub_batch), _DECODED_AT_ONCE):
                    yield _build_postings(
                        sub_batch.slice(start, _DECODED_AT_ONCE),
                        *get_projections(dimensions),
                    )

    rows = vectors.select(
        "node",
        "dimensions",
        "embedding",
        xxhash64("label", "dimensions").alias("cohort"),
    )
    n_postings = total * build_projections(typical_dimensions)[0].usually_passed
    return find_close_postings(
        rows, generate_postings, n_postings, sign_sketch.max_hamming_distance(threshold)
    )


def _build_postings(
    batch: pa.RecordBatch, filters: CapFilters, hyperplanes: np.ndarray
) -> np.ndarray:
    """Build a posting for each filter a vector passes: a hash of filter and cohort, the node, and one sketch word."""
    unit_vectors = _normalize_rows(
        batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
    )
    rows, filter_ids = filters.passed(unit_vectors)
    hashes = (batch["cohort"].to_numpy()[rows] + filter_ids).view(
        np.uint64
    ) * _MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    sketch_words = sign_sketch.compute_sketches(unit_vectors, hyperplanes)[
        rows, filter_ids % sign_sketch.SKETCH_WORDS
    ]
    return np.stack(
        (hashes.view(np.int64), batch["node"].to_numpy()[rows], sketch_words)
    )


@materialized
def _bucket_members(holders: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return a row per ``node`` and candidate ``bucket`` within its label, with the bucket size in ``rows``."""
    # Earlier stages compare labels by hash; from here on they are compared exactly.
    key = ["label", "dimensions", "filter"]
    node_filters = (
        holders.groupBy("node")
        .agg(collect_set("filter").alias("filters"))
        .join(vectors, "node")
    )
    members = materialize(
        node_filters.withColumn("filter", explode("filters")).select("node", *key),
        "members",
    )

    buckets = members.groupBy(key).agg(
        count("*").alias("rows"), bit_xor(xxhash64("node")).alias("members")
    )
    # Deduplicate buckets that contain exactly the same vectors.
    deduplicated = first_per_key(buckets.filter("rows > 1"), ["members", "rows"], key)
    with_ids = materialize(
        deduplicated.select(
            *key, "rows", monotonically_increasing_id().alias("bucket")
        ),
        "buckets",
    )
    return _drop_nested_buckets(
        lookup_join(members, with_ids, key, spread_by="node").select(
            "bucket", "node", "rows"
        )
    )


def _drop_nested_buckets(members: DataFrame) -> DataFrame:
    """Add each node's largest bucket as ``fullest`` and drop redundant buckets.

    A bucket is redundant if all its nodes have the same other bucket as their largest, since they are compared there.
    """
    node_buckets = members.groupBy("node").agg(
        collect_list(struct("rows", "bucket")).alias("places")
    )
    largest_bucket = array_max("places")["bucket"].alias("fullest")
    members = materialize(
        node_buckets.select("*", largest_bucket).select(
            "node", "fullest", inline("places")
        ),
        "members",
    )
    is_needed = expr("min(fullest) != max(fullest) OR min(fullest) = bucket AS needed")
    buckets = members.groupBy("bucket").agg(is_needed).filter("needed").select("bucket")
    return lookup_join(
        members, materialize(buckets, "buckets"), ["bucket"], spread_by="node"
    )


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign each ``node`` to a ``block`` in each of its buckets, and collect the assignments in ``places``.

    A node is compared with the first ``meets`` blocks of the bucket. A bucket's largest ``ball`` is its core; core
    blocks are numbered last and are not compared with each other.
    """
    ball_sizes = members.filter(isnotnull("ball")).groupBy("bucket", "ball").count()
    cores = first_per_key(ball_sizes, ["bucket"], [desc("count"), "ball"]).toDF(
        "bucket", "core", "core_rows"
    )
    core_rows = zeroifnull("core_rows")
    in_core = col("ball") == col("core")
    node_hash = xxhash64("node")
    outer_blocks = ceil((col("rows") - core_rows) / block_rows)
    core_blocks = ceil(core_rows / block_rows)
    block = (
        when(in_core, outer_blocks + pmod(node_hash, core_blocks))
        .otherwise(pmod(node_hash, outer_blocks))
        .alias("block")
    )
    blocks_to_compare = (
        when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks).alias("meets")
    )
    return (
        lookup_join(
            members,
            materialize(cores, "cores"),
            ["bucket"],
            spread_by="node",
            how="left",
        )
        .filter(outer_blocks > 0)
        .groupBy("node", "ball")
        .agg(
            sort_array(collect_list(struct("bucket", block, blocks_to_compare))).alias(
                "places"
            )
        )
    )


def _replicate_to_tiles(
    vectors: DataFrame, members: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate each vector once per block it is compared with in each bucket, along with its ``earlier`` buckets."""
    return (
        _with_vectors(_assign_blocks(members, block_rows), vectors)
        .select("*", posexplode("places").alias("rank", "place"))
        .withColumn("other", explode(sequence(lit(0), col("place.meets") - 1)))
        .select(
            "place.bucket",
            least("place.block", "other").alias("low"),
            greatest("place.block", "other").alias("high"),
            "place.block",
            "node",
            coalesce("ball", "node").alias("ball"),
            "copies",
            "embedding",
            F.slice("places.bucket", 1, col("rank")).alias("earlier"),
        )
    )


def _verify(tiles: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs and return one row per tile and linked ``node``.

    ``links`` counts the linked rows outside the node's ball, and ``root`` is the root of its spanning tree.
    """
    key = ["bucket", "low", "high"]

    def verify_tiles(rows: Iterable[tuple]) -> Iterator[np.ndarray]:
        for (*_, low, high), tile in groupby(rows, lambda row: row[: len(key)]):
            *columns, earlier_buckets = zip(*(row[len(key) :] for row in tile))
            blocks, nodes, balls, copies, vectors = map(np.array, columns)
            adjacency = _build_adjacency_matrix(
                _normalize_rows(vectors),
                earlier_buckets,
                blocks == low,
                blocks == high,
                threshold,
            )
            adjacency &= balls[:, None] != balls
            linked_rows = np.flatnonzero(adjacency.any(axis=1))
            if len(linked_rows):
                yield np.stack(
                    (
                        nodes,
                        nodes[_find_component_roots(adjacency, linked_rows)],
                        adjacency @ copies,
                    )
                )[:, linked_rows]

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batch_by_weight(
            verify_tiles(iter_rows(batches)), 100_000, lambda result: result.shape[1]
        ):
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), schema=_FOUND_SCHEMA
            )

    sorted_tiles = tiles.repartition(*key).sortWithinPartitions(*key, "node")
    return map_batches(sorted_tiles, verify_batches, from_arrow_schema(_FOUND_SCHEMA))


def _build_adjacency_matrix(
    vectors: np.ndarray,
    earlier_buckets: tuple,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Build the symmetric adjacency matrix between two blocks. A pair is counted only in its first shared bucket."""
    is_similar = vectors[left] @ vectors[right].T >= threshold
    buckets, columns = np.unique(np.concatenate(earlier_buckets), return_inverse=True)
    membership = np.zeros((len(vectors), len(buckets)), np.float32)
    membership[
        np.repeat(np.arange(len(vectors)), list(map(len, earlier_buckets))), columns
    ] = 1
    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    adjacency[np.ix_(left, right)] = is_similar & (
        membership[left] @ membership[right].T == 0
    )
    return adjacency | adjacency.T


def _find_component_roots(adjacency: np.ndarray, linked_rows: np.ndarray) -> np.ndarray:
    """Find the lowest row index reachable from each of ``linked_rows``, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for row in linked_rows.tolist():
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
