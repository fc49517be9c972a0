"""Tests for code paths specific to large or skewed data, and for query plan efficiency."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    create_isolated_session,
    collect_tuples,
)
from titlemill.errors import SettingsError
from titlemill.operators import cleaning, graphs, skew
from titlemill.plans import (
    analytics_sql,
    cleaning_sql,
    deliveries_sql,
    matching_sql,
    named_queries,
)
from titlemill.sources.datasets import read_dataset
from titlemill.sources.scratch import (
    materialize,
    materialized,
    delete_materialized,
    scratch_path,
)


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to simulate large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return create_isolated_session(spark, settings)


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return cluster.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_salted_join_distributes_hot_keys_and_preserves_rows(cluster, skewed):
    names = {0: "hot", None: "null", 1: "rare"}
    joined_df = skew.salted_join(
        skewed,
        make_df(cluster, "key bigint, name string", names.items()),
        ["key"],
        "id",
        "left",
    )
    rows = collect_tuples(joined_df.select("id", "key", "name", spark_partition_id()))
    assert sorted(row[0] for row in rows) == list(range(30_000))
    assert all(name == names.get(key) for _, key, name, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 30_000 / 4


def test_rows_with_shared_keys_avoids_partition_skew(skewed):
    df = skewed.union(skewed.filter("id = 1").withColumn("id", -col("id")))
    rows = collect_tuples(
        skew.rows_with_shared_keys(df, ["key"], "id").select(
            "key", "lowest", spark_partition_id()
        )
    )
    assert Counter(row[:2] for row in rows) == {
        (0, None): 10_000,
        (None, None): 10_000,
        (1, -1): 2,
    }
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 20_000 / 3


def test_split_by_hot_keys_isolates_all_hot_key_rows(skewed):
    regular_df, hot_df = skew.split_by_hot_keys(skewed, ["key"])
    assert sorted(collect_tuples(regular_df)) == [
        (key, key) for key in range(1, 30_000, 3)
    ]
    assert Counter(key for _, key in collect_tuples(hot_df)) == {
        0: 10_000,
        None: 10_000,
    }


def test_hot_keys_can_be_detected_from_superset(skewed):
    result_df = skew.rows_with_shared_keys(
        skewed.filter("id IN (0, 1)"), ["key"], "id", among=skewed
    )
    assert collect_tuples(result_df.select("id", "lowest")) == [(0, None)]


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', 8000)",
        "array_repeat(1L, 1000)",
        "map(1, named_struct('a.b', array(repeat('x', 8000), NULL)))",
    ],
    ids=["text", "numbers", "nested"],
)
def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, value):
    lookup_df = materialize(
        spark.range(10_000).selectExpr("id", f"IF(id > 0, {value}, NULL) AS value"),
        "lookup",
    )
    assert skew.can_broadcast(lookup_df.filter("id < 5000"))
    assert not skew.can_broadcast(lookup_df)


def test_lookup_join_broadcasts_only_below_size_threshold(skewed, plan, monkeypatch):
    lookup_df = materialize(skewed.select("key").distinct(), "lookup")
    assert "SortMergeJoin" not in plan(
        skew.lookup_join(skewed, lookup_df, ["key"], "id")
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    assert "SortMergeJoin" in plan(skew.lookup_join(skewed, lookup_df, ["key"], "id"))


def test_slicing_preserves_sort_order_and_splits_hot_keys(skewed):
    slicing = skew.Slicing.for_cluster(skewed, ["key", "id"])
    slice_ids = [
        slice_id
        for (slice_id,) in collect_tuples(
            skewed.orderBy("key", "id").select(slicing.slice_number().alias("n"))
        )
    ]
    assert set(slicing.hot_values()) == {0, None}
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 30_000 / 10


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("dropped_rows_quarantine", cleaning_sql.DROPPED_ROWS_QUARANTINE),
        ("duplicate_conflicts", cleaning_sql.DUPLICATE_CONFLICTS),
        ("resent_files", deliveries_sql.RESENT_FILES),
        ("title_identity_groups", matching_sql.TITLE_IDENTITY_GROUPS),
        ("coproduction_pairs", analytics_sql.COPRODUCTION_PAIRS),
    ],
    ids=["quarantine", "conflicts", "resent", "identity", "coproductions"],
)
def test_results_match_sql_without_broadcast(
    cluster, awkward_dir, monkeypatch, name, sql
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        named_queries()[name](cluster, str(awkward_dir)).toArrow(), sql, awkward_dir
    )


def test_connected_components_handles_long_chain_and_hub(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(301, 500)),
        (500, 501),
    ]
    members = defaultdict(list)
    for node, component in sorted(
        collect_tuples(
            graphs.connected_components(make_df(spark, "a int, b int", edges))
        )
    ):
        members[component].append(node)
    assert list(members.values()) == [
        list(range(300)),
        list(range(300, 500)),
        [500, 501],
    ]


def test_page_rank_with_salted_hub_matches_reference_and_leaves_one_scratch_table(
    cluster,
):
    edges = [(0, leaf, 1 + leaf % 3) for leaf in range(1, 60)] + [
        (node, node + 1, 1) for node in range(59, 75)
    ]
    edges.append((80, 81, 1))
    edges_df = graphs.symmetrize_edges(
        make_df(cluster, "one int, two int, weight bigint", edges),
        "one",
        "two",
        "weight",
    )
    groups = [[src, dst] for src, dst, weight in edges for _ in range(weight)]
    scratch_dir = Path(scratch_path(cluster, "any")).parent
    paths_before = set(scratch_dir.glob("*"))
    assert_same_rows(
        graphs.page_rank(edges_df, damping=0.85, hub_links=10),
        brute_force.page_rank(groups, damping=0.85),
    )
    assert len(set(scratch_dir.glob("*")) - paths_before) == 1


def test_cleaning_partially_deduplicates_before_single_shuffle(
    spark, supplied_dir, plan
):
    post_shuffle, pre_shuffle = plan(
        cleaning.clean(read_dataset(spark, supplied_dir, "titles_raw"))
    ).split("Exchange")
    assert "row_number(), 1, Partial" in pre_shuffle
    assert "Python" not in pre_shuffle + post_shuffle


@pytest.mark.parametrize("name", ["scan_csv", "file_run_ledger"])
def test_delivered_files_are_read_without_shuffle_or_python_udfs(
    spark, supplied_dir, plan, name
):
    plan_text = plan(named_queries()[name](spark, str(supplied_dir)))
    assert "Exchange" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("titles_of_year", "EqualTo(release_year,2020)"),
        ("country_title_count", "EqualTo(country,Japan)"),
        ("catalog_as_of", "LessThan(received_at,2025-02-01T00:00)"),
        ("titles_and_types", "ReadSchema: struct<type:string,title:string>"),
        ("stored_top_countries", "TakeOrderedAndProject"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, supplied_dir, plan, name, expected
):
    session = create_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": 5000}
    )
    assert expected in plan(named_queries()[name](session, str(supplied_dir)))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cleanup_deletes_only_intermediate_tables(spark, tmp_path):
    @materialized
    def duplicate_rows(df):
        return materialize(df, "half").union(df)

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    existing_df = materialize(source_df, "earlier")
    scratch_dir = Path(scratch_path(spark, "any")).parent
    result_df = duplicate_rows(existing_df)
    delete_materialized(source_df)
    assert (source_df.count(), existing_df.count(), result_df.count()) == (3, 3, 6)
    assert not list(scratch_dir.glob("half-*"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch_path(session, "rows")
