"""Set similarity joins within groups of any size, using signature trees.

Each group is split into blocks of bounded weight. Each block is first joined with itself and with the group's pivot,
the member with the lowest ID. Members connected to the pivot are in the same component and need not be compared with
each other. Only the rest are joined with the other blocks, so the cost for a large group of near-duplicates is linear.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from titlemill.llm.batches import map_to_rows, iter_rows
from titlemill.llm.signature_tree import Traversal, build_tree, make_leaf
from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize

# Verifies a candidate pair, given the indices of its two members.
ConfirmFn = Callable[[int, int], bool]
# Maps member payloads to their signatures and a pair verification function.
PayloadReader = Callable[[Sequence], tuple[Sequence[bytes], ConfirmFn]]
# A columnar batch of the members that one task joins at a time.
_Tile = dict[str, tuple]

# Fixed overhead added to each member's set size to get its weight. This also bounds the number of members per block.
_MEMBER_WEIGHT = 1000
_TILE = ["group", "block", "guest_block"]
_NO_GUESTS = -1


def block_count(block_weight: int) -> Column:
    """Return an aggregate expression for the number of blocks needed, based on the members' ``size`` values."""
    return ceil(
        F.sum(least(col("size") + _MEMBER_WEIGHT, lit(block_weight))) / block_weight
    ).alias("blocks")


def build_spanning_edges(
    members: DataFrame,
    threshold: Fraction,
    read_payloads: PayloadReader,
    block_weight: int,
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the components of each group's similarity graph, at most one forest per tile.

    ``members`` must have ``group``, ``node``, ``size`` and ``payload``, plus the group's ``pivot`` and ``blocks`` count.
    """
    members = members.withColumn("block", pmod(xxhash64("node"), "blocks"))
    target_blocks = when(col("node") == col("pivot"), _index_range("blocks")).otherwise(
        array("block")
    )
    intra_block_df = members.withColumns(
        {
            "block": explode(target_blocks),
            "guest_block": lit(_NO_GUESTS),
            "guest": lit(False),
        }
    )
    roots_df = materialize(
        _find_roots(intra_block_df, threshold, read_payloads), "roots"
    )

    unresolved_df = roots_df.filter("loose")
    if not unresolved_df.isEmpty():
        block_counts_df = (
            unresolved_df.groupBy("group")
            .agg(block_count(block_weight))
            .toDF("group", "guest_blocks")
        )
        cross_block_df = lookup_join(
            members.filter("blocks > 1"),
            materialize(block_counts_df, "guests"),
            ["group"],
            "node",
        )
        cross_block_df = materialize(cross_block_df, "unsettled")
        left_df = cross_block_df.withColumns(
            {"guest_block": explode(_index_range("guest_blocks")), "guest": lit(False)}
        )
        right_df = (
            cross_block_df.join(unresolved_df, ["group", "node"], "left_semi")
            .withColumns(
                {
                    "guest_block": pmod(xxhash64("node"), "guest_blocks"),
                    "guest": lit(True),
                }
            )
            .withColumn(
                "block", explode(array_remove(_index_range("blocks"), col("block")))
            )
        )
        roots_df = roots_df.union(
            _find_roots(left_df.unionByName(right_df), threshold, read_payloads)
        )
    return (
        roots_df.filter("node != root").select("root", "node").toDF("a", "b").distinct()
    )


def count_links(
    members: DataFrame, threshold: Fraction, read_payloads: PayloadReader
) -> DataFrame:
    """Return ``links`` for each matched ``node``: the sum of ``copies`` over the members it matches in its single group.

    Counting cannot skip members that are already connected, so every pair of blocks in a group becomes a tile.
    """

    def count_tile_links(tile: _Tile) -> Iterable[tuple]:
        (signatures, confirm), link_counts = read_payloads(tile["payload"]), Counter()

        def record_match(left: int, right: int) -> bool:
            if confirm(left, right):
                link_counts[tile["node"][left]] += tile["copies"][right]
                link_counts[tile["node"][right]] += tile["copies"][left]
            return False

        _traverse_tile(tile, signatures, threshold, record_match)
        return link_counts.items()

    own_block = pmod(xxhash64("node"), "blocks")
    other_block = col("other")
    right_block = when(
        own_block != other_block, greatest(own_block, other_block)
    ).otherwise(_NO_GUESTS)
    tiles = members.withColumn("other", explode(_index_range("blocks")))
    tiles = tiles.withColumns(
        {
            "block": least(own_block, other_block),
            "guest_block": right_block,
            "guest": own_block > other_block,
        }
    )
    partial_counts_df = _per_tile(
        tiles, ["copies"], count_tile_links, "node long, links long"
    )
    return partial_counts_df.groupBy("node").agg(F.sum("links").alias("links"))


def _index_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _find_roots(
    tiles: DataFrame, threshold: Fraction, read_payloads: PayloadReader
) -> DataFrame:
    """Return the component ``root`` of every non-root or ``loose`` member of each tile.

    ``loose`` flags members of multi-block groups that the intra-block join did not connect to the pivot.
    """

    def find_tile_roots(tile: _Tile) -> Iterator[tuple]:
        signatures, confirm = read_payloads(tile["payload"])
        traversal = _traverse_tile(tile, signatures, threshold, confirm)
        needs_pivot_check = (
            tile["guest_block"][0] == _NO_GUESTS and tile["blocks"][0] > 1
        )
        for member, node in enumerate(tile["node"]):
            root = tile["node"][traversal.root(member)]
            is_unresolved = needs_pivot_check and root != tile["pivot"][0]
            if is_unresolved or root != node:
                yield tile["group"][0], node, root, tile["size"][member], is_unresolved

    return _per_tile(
        tiles,
        ["pivot", "blocks"],
        find_tile_roots,
        "group long, node long, root long, size long, loose boolean",
    )


def _traverse_tile(
    tile: _Tile, signatures: Sequence[bytes], threshold: Fraction, confirm: ConfirmFn
) -> Traversal:
    """Self-join an intra-block tile's tree, or join the left and right (``guest``) trees of a cross-block tile."""
    leaves_by_side = [], []
    for member, (size, is_right) in enumerate(zip(tile["size"], tile["guest"])):
        leaves_by_side[is_right].append(make_leaf(member, size, signatures[member]))
    traversal = Traversal(len(signatures), threshold, confirm)
    if tile["guest_block"][0] == _NO_GUESTS:
        traversal.within(build_tree(leaves_by_side[0]))
    elif all(leaves_by_side):
        traversal.between(*map(build_tree, leaves_by_side))
    return traversal


def _per_tile(
    tiles: DataFrame,
    extra: list[str],
    work: Callable[[_Tile], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    columns = [*_TILE, "node", "size", "guest", "payload", *extra]

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(iter_rows(batches), lambda row: row[: len(_TILE)]):
            yield from work(dict(zip(columns, zip(*rows))))

    return map_to_rows(
        tiles.repartition(*_TILE).sortWithinPartitions(*_TILE, "node").select(columns),
        process_partition,
        schema,
    )
