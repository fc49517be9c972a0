"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because the OR of many bitmaps has every bit set. Trees are
therefore built over candidate groups that are guaranteed to preserve every link:

1. Identical texts are deduplicated. Any two sets that reach the threshold share a pair of their rarest shingles, so
   documents are grouped by each such pair (prefix filtering).
2. Trees over these groups use only compact bitmaps to connect documents into neighbourhoods.
3. Each text that has neighbours is shuffled once. Trees with wider bitmaps are traversed over each neighbourhood,
   and leaf pairs that survive pruning are verified against the full shingle sets. A very large neighbourhood may be
   a sparse chain, so it is traversed group by group instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
)

from titlemill.errors import SettingsError
from titlemill.llm import tree_join
from titlemill.llm.batches import make_batch_udf, make_list_array, lengths_to_offsets
from titlemill.llm.classes import with_component_leaders
from titlemill.llm.columns import fingerprint
from titlemill.llm.shingles import count_shingles, prefix_filter_keys, shingle_sets
from titlemill.llm.sieve import sparse_join
from titlemill.llm.signature_tree import build_bitmap_signature
from titlemill.operators.graphs import connected_components
from titlemill.operators.skew import lookup_join, rows_with_shared_keys
from titlemill.sources.scratch import materialize, materialized, delete_materialized

_COMPACT_BITS, _WIDE_BITS = 3, 16
# Up to this many blocks, an all-pairs block join shuffles fewer texts than replicating each text to all its groups.
_MAX_UNSPLIT_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``words``-word shingle sets reach a Jaccard similarity of ``threshold``.

    ``block_weight`` is the approximate maximum number of shingles per tree. It bounds task memory and does not affect
    results.
    """

    words: int = 5
    threshold: float = 0.8
    block_weight: int = 1_000_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise SettingsError(
                "Shingles need at least one word, and a threshold above 0 and up to 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, avoiding floating-point error so that 9/10 meets a threshold of 0.9."""
        return Fraction(str(self.threshold))


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the shingle size becomes
    a single shingle. A null text or one without words has no shingles and no links, even to identical texts. Duplicate
    rows are all returned, and a null id is never chosen as a component's id. Empty input gives empty output, and other
    columns are ignored. Shingles are compared by 64-bit hashes.

    :param count_links: adds ``n_links``, the number of other rows directly linked. This verifies every near-duplicate
        pair, whereas clustering alone takes about one comparison per text.
    """
    signed = _compute_signatures(docs, similarity)
    rows = signed.select("doc_id", "size", "digest", "node")
    clustered = lookup_join(
        rows,
        _classes(docs, signed, similarity, count_links),
        ["digest"],
        "node",
        how="left",
    )
    count_exprs = ["zeroifnull(n_links) AS n_links"] if count_links else []
    return clustered.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *count_exprs,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster found by :func:`cluster_near_duplicates`.

    Only one row is kept per cluster, even if the input contains duplicate rows.
    """
    signed = _compute_signatures(docs, similarity)
    components = _classes(docs, signed, similarity)
    delete_materialized(signed)
    rows = docs.select(
        struct("*").alias("row"), "doc_id", fingerprint("text").alias("digest")
    )
    clustered = sparse_join(
        rows, components, ["digest"], spread_by="doc_id", how="left"
    )
    is_singleton = isnull("leads")
    is_leader = expr("leads AND doc_id <=> component_id")
    if components.filter("leads AND repeated").isEmpty():
        return clustered.filter(is_singleton | is_leader).select("row.*")
    return (
        clustered.filter(is_singleton)
        .unionByName(clustered.filter(is_leader).dropDuplicates(["digest"]))
        .select("row.*")
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's unique ``node``, text ``digest``, shingle set ``size``, prefix filter ``keys`` and bitmap."""
    signed = docs.select(
        "doc_id",
        fingerprint("text").alias("digest"),
        _signature_column(docs, similarity).alias("signature"),
    )
    node = monotonically_increasing_id().alias("node")
    return materialize(signed.select("doc_id", "digest", "signature.*", node), "signed")


def _signature_column(docs: DataFrame, similarity: SimilarityConfig) -> Column:
    sketch = docs.sparkSession.sparkContext.broadcast(
        count_shingles(docs, similarity.words)
    )
    threshold = similarity.fraction

    def build_signatures(texts: pa.StringArray) -> pa.StructArray:
        sets = shingle_sets(texts, similarity.words)
        keys = [
            prefix_filter_keys(shingles, threshold, sketch.value) for shingles in sets
        ]
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "keys": make_list_array(
                np.concatenate(keys).view(np.int64),
                lengths_to_offsets(list(map(len, keys))),
            ),
            "payload": pa.array(
                [build_bitmap_signature(shingles, _COMPACT_BITS) for shingles in sets],
                pa.binary(),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return make_batch_udf(
        docs.sparkSession,
        lambda: build_signatures,
        "size long, keys array<long>, payload binary",
    )("text")


@materialized
def _classes(
    docs: DataFrame,
    signed: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool = False,
) -> DataFrame:
    """Return the ``component_id`` and leader flag (``leads``) for each ``digest`` with duplicates or neighbours."""
    non_empty = signed.filter("size > 0")
    texts = _texts(non_empty)
    copied = materialize(
        texts.filter("copies > 1").select("digest", col("node").alias("original")),
        "copied",
    )

    groups = _groups(non_empty.select("digest", "node", "keys"), copied)
    neighbourhoods = connected_components(_candidate_edges(groups, signed, similarity))
    neighbours = _with_block_layout(
        texts.join(neighbourhoods.toDF("node", "group"), "node"), similarity
    )
    neighbours = materialize(neighbours, "neighbours")
    members = _with_texts(_split_large(neighbours, groups, similarity), docs)
    reader = _make_text_reader(similarity)
    with_leaders = with_component_leaders(
        texts,
        tree_join.build_spanning_edges(
            members, similarity.fraction, reader, similarity.block_weight
        ),
    )
    candidates = with_leaders.join(neighbourhoods, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    columns = (
        "digest",
        "leader.first_id AS component_id",
        "leader.node = node AS leads",
        "repeated",
    )
    if not count_links:
        return candidates.selectExpr(*columns)
    link_counts = tree_join.count_links(
        _with_texts(neighbours, docs), similarity.fraction, reader
    )
    return candidates.join(link_counts, "node", "left").selectExpr(
        *columns, "copies - 1 + zeroifnull(links) AS n_links"
    )


@materialized
def _texts(signed: DataFrame) -> DataFrame:
    """Return each digest's minimum ``node``, ``first_id``, number of ``copies``, and whether any id is ``repeated``."""
    min_node = F.min("node").alias("node")
    id_counts = signed.groupBy("digest", "size", "doc_id").agg(
        min_node, count("*").alias("rows")
    )
    agg_exprs = (
        "min(doc_id) AS first_id",
        "sum(rows) AS copies",
        "max(rows) > 1 AS repeated",
    )
    return id_counts.groupBy("digest", "size").agg(min_node, *map(expr, agg_exprs))


@materialized
def _groups(keyed: DataFrame, copied: DataFrame) -> DataFrame:
    """Return the distinct ``(group, node)`` pairs of deduplicated texts; ``group`` is the lowest node sharing a key.

    Long near duplicates share thousands of keys, so this shuffles each bitmap to a few groups instead of every key.
    """
    deduplicated = sparse_join(keyed, copied, ["digest"], "node", "left").filter(
        "original IS NULL OR original = node"
    )
    posting_columns = explode("keys").alias("key"), "node"
    shared = rows_with_shared_keys(
        deduplicated.select(*posting_columns),
        ["key"],
        spread_by="node",
        among=keyed.select(*posting_columns),
    )
    assignments = materialize(
        shared.selectExpr(
            "nvl2(lowest, NULL, key) AS hot_key", "lowest", "node"
        ).distinct(),
        "placed",
    )
    hot_rows = assignments.filter("lowest IS NULL").drop("lowest")
    resolved = assignments.filter("lowest IS NOT NULL")
    hot_key_groups = materialize(
        hot_rows.groupBy("hot_key").agg(F.min("node").alias("lowest")), "holders"
    )
    combined = resolved.unionByName(
        lookup_join(hot_rows, hot_key_groups, ["hot_key"], spread_by="node")
    )
    return combined.selectExpr("lowest AS group", "node").distinct()


def _candidate_edges(
    groups: DataFrame, signed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    bitmaps = sparse_join(
        signed.select("node", "size", "payload"), groups, ["node"], spread_by="node"
    )
    members = _with_block_layout(materialize(bitmaps, "bitmaps"), similarity)
    # Pairs just below the threshold appear in several groups. A relaxed threshold connects them immediately here, so
    # they are rejected only once, when their neighbourhood is verified.
    return tree_join.build_spanning_edges(
        members,
        similarity.fraction**3,
        _read_bitmaps_unverified,
        similarity.block_weight,
    )


@materialized
def _split_large(
    neighbours: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split large neighbourhoods back into their candidate ``groups``, using negative group ids to avoid collisions."""
    is_large = col("blocks") > _MAX_UNSPLIT_BLOCKS
    split = (
        neighbours.filter(is_large)
        .drop("group", "pivot", "blocks")
        .join(groups, "node")
    )
    renumbered = split.withColumn("group", bitwise_not("group"))
    return neighbours.filter(~is_large).unionByName(
        _with_block_layout(renumbered, similarity)
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", fingerprint("text"), "text").toDF(
        "first_id", "digest", "payload"
    )
    members = sparse_join(texts, nodes, ["digest", "first_id"], spread_by="first_id")
    # The join key (digest, id) is unique unless the input has duplicate rows, so only shuffle to deduplicate then.
    return (
        members
        if nodes.filter("repeated").isEmpty()
        else members.dropDuplicates(["group", "node"])
    )


def _make_text_reader(similarity: SimilarityConfig) -> tree_join.PayloadReader:
    threshold = similarity.fraction

    def read_payloads(payloads: Sequence[str]):
        sets = shingle_sets(pa.array(payloads, pa.string()), similarity.words)

        def meets_threshold(left: int, right: int) -> bool:
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            return overlap >= threshold * (len(sets[left]) + len(sets[right]) - overlap)

        return [
            build_bitmap_signature(shingles, _WIDE_BITS) for shingles in sets
        ], meets_threshold

    return read_payloads


def _with_block_layout(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each group's ``pivot`` and its number of ``blocks``."""
    groups = members.groupBy("group").agg(
        F.min("node").alias("pivot"), tree_join.block_count(similarity.block_weight)
    )
    return lookup_join(
        members, materialize(groups, "groups"), ["group"], spread_by="node"
    )


def _read_bitmaps_unverified(bitmaps: Sequence[bytes]):
    return bitmaps, lambda left, right: True
