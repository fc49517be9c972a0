"""Fuzzy matching of stored rows that describe the same work but are missed by exact deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    levenshtein,
    lit,
    min_by,
    nullifzero,
    overlay,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from titlemill.functions.text import fold_spelling, is_valid_title
from titlemill.operators import graphs
from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize

# Titles are hashed in blocks of this many code points to avoid copying a very long title once per character.
_BLOCK_SIZE = 64


def find_spelling_variants(titles: DataFrame) -> DataFrame:
    """Find titles stored under multiple spellings that differ only in case, whitespace or Unicode form.

    ``usual_title`` is the most frequent spelling, with ties broken by the lowest ``row_id``.
    """
    spellings = titles.groupBy("title").agg(
        count("*").alias("rows"), F.min("row_id").alias("first_row")
    )
    return (
        spellings.withColumn("folded_title", fold_spelling(col("title")))
        .filter(col("title").rlike(r"[^ \t\r\n\xa0]"))
        .groupBy("folded_title")
        .agg(
            count("*").alias("spellings"),
            F.sum("rows").alias("row_count"),
            min_by("title", struct(-col("rows"), "first_row")).alias("usual_title"),
        )
        .filter(col("spellings") > 1)
    )


def find_typo_pairs(titles: DataFrame, min_length: int = 5) -> DataFrame:
    """Find pairs of titles with the same release year and a Levenshtein distance of 1, measured in code points.

    Blocking on deletion keys avoids an all-pairs comparison. Each title is hashed once per code point, with
    that code point deleted. Two titles differ by a substitution if they share a hash at the same position,
    and by an insertion if a deletion hash of one equals the full-title hash of the other. Candidate generation
    shuffles only hashes and ids and yields few false positives. Each candidate is verified on the full titles.
    """
    works = materialize(
        titles.filter(isnotnull("release_year") & (F.length("title") >= min_length))
        .groupBy("release_year", "title")
        .agg(F.min("row_id").alias("id"), count("*").alias("rows")),
        "works",
    )
    keys = _deletion_keys(works)
    left = keys.toDF("id_1", "key", "gap_1")
    right = keys.toDF("id_2", "key", "gap_2")
    is_candidate = coalesce(col("gap_1") == col("gap_2"), lit(True)) & (
        col("id_1") < col("id_2")
    )
    candidates = (
        left.join(right.hint("merge"), "key")
        .filter(is_candidate)
        .select("id_1", "id_2")
        .distinct()
    )

    def select_works(suffix: int) -> DataFrame:
        work = struct("title", "rows", "release_year")
        return works.select(
            col("id").alias(f"id_{suffix}"), work.alias(f"work_{suffix}")
        )

    return (
        candidates.join(select_works(1), "id_1")
        .join(select_works(2), "id_2")
        .select(
            least("work_1", "work_2").alias("a"),
            greatest("work_1", "work_2").alias("b"),
        )
        .filter(
            (col("a.release_year") == col("b.release_year"))
            & (levenshtein("a.title", "b.title", 1) == 1)
        )
        .select("a.release_year", "a.title", "b.title", "a.rows", "b.rows")
        .toDF("release_year", "title_a", "title_b", "rows_a", "rows_b")
    )


def _deletion_keys(works: DataFrame) -> DataFrame:
    """Generate a hash ``key`` for each work's full title and for every deletion of a single code point from it.

    ``gap`` is the deleted position within its block, or null for the full title. A key hashes the year, the
    text before the block, the rest of the block, and the text after it. The full title is split using a block
    that is one code point shorter, so that its keys line up with the deletion keys.
    """
    start, gap = col("start"), col("gap")
    prefix_hash = xxhash64("release_year", F.left("title", start))

    def split_block(length: int) -> tuple[Column, Column]:
        return substring("title", start + 1, length), xxhash64(
            substr("title", start + length + 1)
        )

    block, suffix_hash = split_block(_BLOCK_SIZE)
    blocks = works.withColumn(
        "start", explode(sequence(lit(0), F.length("title"), lit(_BLOCK_SIZE)))
    ).select(
        "id",
        prefix_hash.alias("before"),
        block.alias("block"),
        suffix_hash.alias("after"),
        xxhash64(prefix_hash, *split_block(_BLOCK_SIZE - 1)).alias("whole"),
    )
    deletion_hash = xxhash64("before", overlay("block", lit(""), gap, 1), "after")
    return blocks.withColumn(
        "gap", explode(sequence(lit(0), F.length("block")))
    ).select(
        "id",
        when(gap == 0, col("whole")).otherwise(deletion_hash).alias("key"),
        nullifzero(gap).alias("gap"),
    )


def assign_identity_groups(titles: DataFrame) -> DataFrame:
    """Assign each ``row_id`` to a group of rows that describe the same work, using connected components.

    Rows are linked by show id, and by title and release year unless the title is blank or the
    placeholder. Links are transitive. ``group_id`` is the group's lowest ``row_id``.

    All rows with the same show id map to a single node, so the graph only has edges where a title and
    year occur under multiple ids.
    """
    work_key = when(
        is_valid_title("title"), _namespaced_key("title", "release_year", "title")
    )
    node_key = coalesce(
        _namespaced_key("show", "show_id"), work_key, _namespaced_key("row", "row_id")
    )
    keyed = titles.select(
        "row_id", "show_id", work_key.alias("work"), node_key.alias("node")
    )

    work_rows = keyed.filter(isnotnull("work"))
    shared_works = (
        work_rows.groupBy("work")
        .agg(F.min("node").alias("anchor"), F.max("node").alias("last"))
        .filter(col("anchor") != col("last"))
        .drop("last")
    )
    links = lookup_join(
        work_rows,
        materialize(shared_works, "shared-works"),
        ["work"],
        spread_by="row_id",
    )
    edges = (
        links.filter(col("node") != col("anchor"))
        .select("anchor", "node")
        .toDF("a", "b")
        .distinct()
    )
    components = graphs.connected_components(edges)

    joined = lookup_join(keyed, components, ["node"], spread_by="row_id", how="left")
    members = materialize(
        joined.select(
            "row_id", "show_id", coalesce("component", "node").alias("group")
        ),
        "members",
    )
    groups = members.groupBy("group").agg(
        F.min("row_id").alias("group_id"),
        count("*").alias("group_rows"),
        count_distinct("show_id").alias("group_show_ids"),
    )
    return lookup_join(
        members, materialize(groups, "groups"), ["group"], spread_by="row_id"
    ).drop("show_id", "group")


def _namespaced_key(namespace: str, *columns: str) -> Column:
    """Build a composite string key, prefixed to avoid collisions across namespaces. Null if any column is null."""
    return concat(
        lit(namespace),
        *[part for name in columns for part in (lit(":"), col(name).cast("string"))],
    )
