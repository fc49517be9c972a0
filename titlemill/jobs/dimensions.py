"""Build a star schema from the flat catalogue: title, country and genre dimensions, plus two bridge tables."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    xxhash64,
)

from titlemill.functions.text import entries_or_unknown
from titlemill.operators.skew import lookup_join
from titlemill.session import run_concurrently
from titlemill.sources.scratch import materialize, delete_materialized
from titlemill.sources.table import Table

TITLES = "dim_titles"


class Dimension(NamedTuple):
    """Maps a comma-separated source ``column`` to its dimension table (``entries``) and bridge table (``links``)."""

    name: str
    column: str
    entries: str
    links: str


DIMENSIONS = (
    Dimension("country", "country", "dim_countries", "title_countries"),
    Dimension("genre", "listed_in", "dim_genres", "title_genres"),
)


class Dimensions:
    """The five star schema tables, stored in one folder.

    The country and genre dimensions have ``entry_id`` and ``entry``. Bridge tables have the title's ``row_id``, an
    ``entry_id``, and ``place``, the entry's 1-based position in the title's list. The surrogate key ``entry_id`` is a
    hash of the entry, so bridge tables are built without a join or a shuffle.
    """

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        table_names = [
            TITLES,
            *(
                name
                for dimension in DIMENSIONS
                for name in (dimension.entries, dimension.links)
            ),
        ]
        self.tables = {name: Table(spark, f"{folder}/{name}") for name in table_names}

    def build(self, titles: DataFrame) -> None:
        """Overwrite all five tables, publishing only after all are written. Generates ``row_id`` if it is missing.

        Entries are trimmed and deduplicated, and empty ones are dropped. An empty list defaults to 'Unknown'.
        """
        if "row_id" not in titles.columns:
            titles = titles.select(monotonically_increasing_id().alias("row_id"), "*")
        with ExitStack() as staged_writes:

            def stage(name: str, df: DataFrame) -> DataFrame:
                return staged_writes.enter_context(self.tables[name].staging(df))

            staged_df = stage(TITLES, titles)
            run_concurrently(
                self.spark,
                *[
                    partial(_build_dimension, staged_df, dimension, stage)
                    for dimension in DIMENSIONS
                ],
            )

    def relations(self) -> dict[str, DataFrame]:
        """Return the existing tables as DataFrames, keyed by name."""
        return {
            name: table.read() for name, table in self.tables.items() if table.exists()
        }

    def links(self) -> DataFrame:
        """Return the denormalised rows of all bridge tables.

        The columns are ``row_id``, ``title``, ``dimension``, ``place``, ``entry_id`` and ``entry``.
        """
        tables = self.relations()

        def join_dimension(dimension: Dimension) -> DataFrame:
            joined_df = lookup_join(
                tables[dimension.links],
                tables[dimension.entries],
                ["entry_id"],
                spread_by="row_id",
            )
            return joined_df.withColumn("dimension", lit(dimension.name))

        links_df = reduce(DataFrame.union, map(join_dimension, DIMENSIONS))
        with_titles_df = links_df.join(
            tables[TITLES].select("row_id", "title"), "row_id"
        )
        return with_titles_df.select(
            "row_id", "title", "dimension", "place", "entry_id", "entry"
        )


def _build_dimension(
    titles: DataFrame,
    dimension: Dimension,
    stage: Callable[[str, DataFrame], DataFrame],
) -> None:
    exploded_df = titles.select(
        "row_id",
        posexplode_outer(entries_or_unknown(dimension.column)).alias("index", "entry"),
    )
    entries_df = materialize(exploded_df.select("entry").distinct(), "entries")
    # On a hash collision, retry with the next seed.
    hash_exprs = map(_entry_id, count())
    entry_id = next(
        key
        for key in hash_exprs
        if entries_df.groupBy(key).count().filter("count > 1").isEmpty()
    )
    stage(dimension.entries, entries_df.select(entry_id, "entry"))
    stage(
        dimension.links,
        exploded_df.select("row_id", entry_id, (col("index") + 1).alias("place")),
    )
    delete_materialized(entries_df)


def _entry_id(seed: int) -> Column:
    return xxhash64(lit(seed), "entry").alias("entry_id")
