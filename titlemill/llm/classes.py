"""Label connected components by their smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, struct

from titlemill.operators.graphs import connected_components
from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize


def with_component_leaders(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``: the smallest ``(first_id, node)`` in each item's connected component, including the item itself.

    ``items`` has one row per ``node``, and ``edges`` has endpoints ``a`` and ``b``. Null ids sort last.
    """
    sort_key = struct(isnull("first_id").alias("unnamed"), "first_id", "node")
    with_components = items.join(connected_components(edges), "node", "left")
    leaders = (
        with_components.filter(isnotnull("component"))
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"))
    )
    # Isolated items use their own node as the join key, which matches nothing. A shared null key would skew the join.
    keyed = with_components.withColumn("component", coalesce("component", "node"))
    with_leaders = lookup_join(
        keyed,
        materialize(leaders, "class-leaders"),
        ["component"],
        spread_by="node",
        how="left",
    )
    return with_leaders.withColumn("leader", coalesce("leader", sort_key)).drop(
        "component"
    )
