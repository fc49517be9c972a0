"""Graph analysis of co-productions between countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    posexplode_outer,
    size,
    sort_array,
)

from titlemill.functions.text import extract_known_countries
from titlemill.operators import graphs
from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize


def _country_lists(titles: DataFrame) -> DataFrame:
    """Split each distinct country value once into a sorted array, and return it with its row ``count``."""
    counts = titles.groupBy("country").count()
    return counts.select(
        sort_array(extract_known_countries("country")).alias("countries"), "count"
    )


def _count_shared_titles(country_lists: DataFrame) -> DataFrame:
    # Pairs are generated within each row's array, and every generated pair appears in the result.
    remaining_countries = F.slice("countries", col("index") + 2, size("countries"))
    return (
        country_lists.select(
            "*", posexplode_outer("countries").alias("index", "country_a")
        )
        .select("country_a", explode(remaining_countries).alias("country_b"), "count")
        .groupBy("country_a", "country_b")
        .agg(F.sum("count").alias("shared_titles"))
    )


def country_pairs(titles: DataFrame) -> DataFrame:
    """Return each pair of co-producing countries with its ``shared_titles`` and ``overlap`` (Jaccard similarity)."""
    country_lists = _country_lists(titles)
    totals = (
        country_lists.select(explode_outer("countries").alias("country"), "count")
        .groupBy("country")
        .sum("count")
    )
    totals = materialize(totals.toDF("country", "titles"), "country-totals")
    # The join keys can be skewed: a country that co-produces with all others appears in a large share of the pairs.
    pairs = _count_shared_titles(country_lists)
    for side, other_side in ("ab", "ba"):
        join_key = f"country_{side}"
        pairs = lookup_join(
            pairs,
            totals.toDF(join_key, f"titles_{side}"),
            [join_key],
            spread_by=f"country_{other_side}",
        )
    union_size = col("titles_a") + col("titles_b") - col("shared_titles")
    return pairs.select(
        "country_a",
        "country_b",
        "shared_titles",
        (col("shared_titles") / union_size).alias("overlap"),
    )


def country_centrality(titles: DataFrame) -> DataFrame:
    """Return each co-producing country's ``partners`` (degree), ``strength`` (sum of shared titles) and PageRank."""
    pairs = _count_shared_titles(_country_lists(titles)).withColumnRenamed(
        "shared_titles", "weight"
    )
    edges = graphs.symmetrize_edges(pairs, "country_a", "country_b", "weight")
    return graphs.page_rank(edges).toDF("country", "partners", "strength", "centrality")
