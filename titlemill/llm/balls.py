"""Tight clusters (balls) of vectors whose members can all be linked without pairwise comparison.

By the triangle inequality, two vectors within half an angle of a centroid are within that angle of each other. A group
of near-duplicates of any size therefore takes two passes: one for its centroid and one for each member's angle to it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zip_with,
)

from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize, materialized

# Safety margin, well above the floating-point error of a cosine.
_MARGIN = 1e-9
# Outside this range, a vector's squared components lose precision or overflow.
_SAFE_NORM_RANGE = 1e-100, 1e100


@materialized
def tight_balls(vectors: DataFrame, threshold: float) -> DataFrame:
    """Find the vectors close enough to their ``crowd``'s centroid that every pair has a cosine >= ``threshold``.

    ``vectors`` also has ``node``, ``embedding``, and the number of ``copies`` each row represents. Returns each
    member's ``node``, the lowest node in its ball as ``root``, and the other members' total copies as ``links``.
    """
    with_norms = vectors.select(
        "crowd", "node", "copies", "embedding", _l2_norm("embedding").alias("length")
    )
    with_norms = materialize(
        with_norms.filter(col("length").between(*_SAFE_NORM_RANGE)), "crowds"
    )
    centroids = (
        with_norms.select("crowd", "length", posexplode("embedding").alias("axis", "x"))
        .groupBy("crowd", "axis")
        .agg(F.sum(col("x") / col("length")).alias("x"))
        .groupBy("crowd")
        .agg(sort_array(collect_list(struct("axis", "x")))["x"].alias("centre"))
    )
    cosine = try_divide(_dot("embedding", "centre"), col("length") * _l2_norm("centre"))
    with_centroids = lookup_join(
        with_norms, materialize(centroids, "centres"), ["crowd"], spread_by="node"
    )
    within_radius = with_centroids.filter(
        cosine >= math.cos(math.acos(threshold) / 2) + _MARGIN
    )
    members = materialize(
        within_radius.select("crowd", "node", "copies"), "ball-members"
    )

    balls = members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    with_totals = lookup_join(
        members, materialize(balls, "balls"), ["crowd"], spread_by="node"
    )
    return with_totals.selectExpr("node", "root", "total - copies AS links")


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _l2_norm(vector: str) -> Column:
    return sqrt(_dot(vector, vector))
