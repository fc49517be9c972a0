"""Tests for each sparse join strategy, checked against a regular null-safe join."""

import pytest

from tests.support import (
    assert_same_rows,
    collect_plan_metrics,
    create_isolated_session,
)
from titlemill.llm import sieve
from titlemill.operators import skew
from titlemill.sources.scratch import materialize


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame (10% key 0, a few null keys) in a session with automatic broadcast joins disabled."""
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    return session.range(10_000).selectExpr(
        "id", "CASE WHEN id % 10 = 1 THEN 0 WHEN id > 5 THEN id END AS key"
    )


@pytest.fixture
def listed(rows):
    return materialize(
        rows.filter("id % 50 = 0 OR id = 1").selectExpr("key", "-id AS value"), "listed"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "blocks",
    [None, 1000, 4, 1],
    ids=["broadcast", "roomy sieve", "crowded sieve", "no sieve"],
)
def test_each_strategy_matches_null_safe_join(rows, listed, monkeypatch, blocks, how):
    if blocks:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(sieve, "_MOST_BLOCKS", blocks)
    joined = sieve.sparse_join(rows, listed, ["key"], "id", how)
    assert_same_rows(joined, skew.null_safe_join(rows, listed, ["key"], how))


def test_few_unmatched_rows_are_shuffled(rows, listed, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    joined = sieve.sparse_join(rows, listed, ["key"], "id", "left")
    assert (
        1200
        < max(collect_plan_metrics(joined, "Exchange", "shuffleRecordsWritten"))
        < 1400
    )


def test_handles_empty_input_on_either_side(rows, listed, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert (
        sieve.sparse_join(
            rows, materialize(listed.limit(0), "listed"), ["key"], "id", "left"
        ).count()
        == 10_000
    )
    assert sieve.sparse_join(rows.limit(0), listed, ["key"], "id", "left").count() == 0
