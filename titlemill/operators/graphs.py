"""Connected components and PageRank on DataFrames of edges.

Both use iterative joins, regardless of graph size. Each iteration is materialized to shared scratch storage and
deletes the tables that it supersedes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize, delete_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the ID of its connected ``component``.

    The graph is contracted until no edges remain: each node merges into its lowest-ranked neighbour. Iterations
    alternate between ranking by node ID, which collapses a star centred on its lowest node in one step, and by a
    new hash. Hash ranking removes a constant fraction of the nodes for any topology, so even a chain needs only a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    merges = []
    edges = materialize(edges, "edges")
    while not merges or not edges.isEmpty():
        merges.append(
            materialize(_select_leaders(edges, iteration=len(merges)), "leaders")
        )
        edges, previous = (
            materialize(_contract_edges(edges, merges[-1]), "edges"),
            edges,
        )
        delete_materialized(previous)
    delete_materialized(edges)

    labels = merges.pop()
    for leaders in reversed(merges):
        joined = lookup_join(
            leaders, labels.toDF("component", "merged"), ["component"], "node", "left"
        )
        relabelled = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
        labels, previous = materialize(relabelled, "components"), labels
        delete_materialized(previous, leaders)
    return labels


def symmetrize_edges(
    edges: DataFrame, a: str, b: str, *extra_columns: str
) -> DataFrame:
    """Return each undirected edge in both directions, as ``node`` and ``other``."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ((a, b), (b, a))
    ]
    return edges.select(inline(array(*directed_edges)), *extra_columns)


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        rank = xxhash64(node, lit(iteration)) if iteration % 2 else lit(0)
        return struct(rank.alias("rank"), col(node).alias("id"))

    leader = least(F.min(sort_key("other")), sort_key("node"))["id"]
    return (
        symmetrize_edges(edges, "a", "b").groupBy("node").agg(leader.alias("component"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for side, other_side in ("ab", "ba"):
        edges = lookup_join(
            edges,
            leaders.toDF(side, f"leader_{side}"),
            [side],
            spread_by=other_side,
            how="left",
        )
    endpoints = ("leader_a", "leader_b")
    return (
        edges.select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .filter("a != b")
        .distinct()
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    hub_links: int = 100_000,
) -> DataFrame:
    """Compute the ``degree``, ``strength`` and weighted PageRank ``rank`` of each ``node`` in an undirected graph.

    ``edges`` holds each edge in both directions, as ``node``, ``other`` and ``weight``. The linear system of such a
    graph is symmetric once divided by node strength, so it is solved with the conjugate gradient method. This takes
    far fewer iterations than power iteration, each with one pass over the edges (Chronopoulos and Gear, 1989).

    :param tolerance: iteration stops once the residual guarantees that the L1 error of the ranks is below this.
    :param hub_links: approximate number of edges per salt when spreading a high-degree node across tasks.
    """
    edges = materialize(edges, "links")
    nodes = edges.groupBy("node").agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    nodes = materialize(nodes, "nodes")
    num_salts = ceil(col("degree") / hub_links)
    transitions = (
        lookup_join(edges, nodes, ["node"], spread_by="other")
        .select(
            "node",
            pmod(xxhash64("other"), num_salts).alias("salt"),
            "other",
            expr("weight / strength AS share"),
        )
        .repartition("node", "salt")
        .sortWithinPartitions("node", "salt")
        .persist()
    )

    def apply_system_matrix(state: DataFrame) -> DataFrame:
        """Add ``image``, the system matrix times ``residual``: the residual minus its damped incoming messages."""
        senders = state.select(
            "node", explode(sequence(lit(0), num_salts - 1)).alias("salt"), "residual"
        )
        messages = transitions.join(senders, ["node", "salt"]).selectExpr(
            "other AS node", "share * residual AS sent"
        )
        grouped = state.unionByName(messages, allowMissingColumns=True).groupBy("node")
        product = F.max("residual") - damping * F.sum("sent")
        return grouped.agg(
            *[F.max(name).alias(name) for name in state.columns[1:]],
            product.alias("image"),
        )

    initial_values = {
        "rank": 0.0,
        "direction": 0.0,
        "change": 0.0,
        "residual": (1 - damping) / max(nodes.count(), 1),
    }
    state, materialized = (
        nodes.withColumns({name: lit(value) for name, value in initial_values.items()}),
        [],
    )
    norm = alpha = None
    try:
        while True:
            previous, materialized = materialized, [
                materialize(apply_system_matrix(state), "ranks")
            ]
            delete_materialized(*previous)
            sum_terms = (
                "abs(residual)",
                "residual * residual / strength",
                "residual * image / strength",
            )
            error, new_norm, curvature = (
                materialized[0]
                .selectExpr(*[f"sum({term})" for term in sum_terms])
                .first()
            )
            if (error or 0) <= tolerance * (1 - damping):
                return materialized[0].select("node", "degree", "strength", "rank")
            beta = new_norm / norm if norm else 0.0
            norm, alpha = new_norm, new_norm / (
                curvature - (beta * new_norm / alpha if alpha else 0)
            )
            direction = col("residual") + beta * col("direction")
            change = col("image") + beta * col("change")
            updates = {
                "rank": col("rank") + alpha * direction,
                "residual": col("residual") - alpha * change,
            }
            state = (
                materialized[0]
                .withColumns({**updates, "direction": direction, "change": change})
                .drop("image")
            )
    finally:
        transitions.unpersist()
        delete_materialized(edges, nodes)
