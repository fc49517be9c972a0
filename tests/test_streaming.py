"""Arrival order, batch boundaries and restarts don't change what a stream ends with."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_plan_metrics,
    create_isolated_session,
)
from titlemill.plans import streams_sql
from titlemill.sources.datasets import dataset_path
from titlemill.sources.table import Table
from titlemill.streaming.catalogue import (
    CleanedTitles,
    CountryMart,
    CurrentShows,
    LiveReport,
)
from titlemill.streaming.deliveries import FileIngest
from titlemill.streaming.events import DailyCounts, GradeCounts, ValidationLog
from titlemill.streaming.inputs import replay_dataset, read_parquet_stream
from titlemill.streaming.keyed import KeyedTable

EXPECTED_SQL_BY_STREAM = {
    CleanedTitles: streams_sql.STREAM_CLEAN_TITLES,
    CurrentShows: streams_sql.STREAM_UPSERT_LATEST,
    CountryMart: streams_sql.STREAM_MART_BY_COUNTRY,
    LiveReport: streams_sql.STREAM_REPORT,
    ValidationLog: streams_sql.STREAM_VALIDATION_FAILURES,
    DailyCounts: streams_sql.STREAM_DAILY_COUNTS,
    GradeCounts: streams_sql.STREAM_GRADE_COUNTS,
}


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, tmp_path_factory):
    """Every job after it was stopped between storing its second batch and committing it, and started again."""
    root = tmp_path_factory.mktemp("streams")

    def stop_and_resume(job):
        class Stopping(job):
            def take(self, batch, load_id):
                super().take(batch, load_id)
                if load_id.endswith("-1"):
                    raise InterruptedError("stopped by the test")

        session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": 2})
        folder = root / job.__name__
        stream = read_parquet_stream(
            session,
            dataset_path(awkward_dir, job.dataset),
            job.dataset,
            files_per_batch=1,
        )
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            Stopping(session, folder).catch_up(stream)
        resumed = job(session, folder)
        resumed.catch_up(stream)
        return resumed

    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(stop_and_resume, job)
            for job in (FileIngest, *EXPECTED_SQL_BY_STREAM)
        }


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM)
def test_a_batch_that_comes_again_counts_once(restarted, awkward_dir, job):
    assert_matches_sql(
        restarted[job].result().result().toArrow(),
        EXPECTED_SQL_BY_STREAM[job],
        awkward_dir,
    )


def test_files_that_come_again_are_stored_once(restarted, awkward_dir):
    deliveries = pq.read_table(dataset_path(awkward_dir, "export_files")).to_pylist()
    files = [
        brute_force.read_delivery(row["file_id"], row["content"]) for row in deliveries
    ]
    rows = [
        tuple(row.values())
        for file in files
        if file.verdict() == "loaded"
        for row in file.cleaned()
    ]
    job = restarted[FileIngest].result()
    assert_same_rows(job.store.read(), rows)
    assert_same_rows(
        job.result().select("file_id", "status"),
        [(file.file_id, file.verdict()) for file in files],
    )


def records(spark, *versions: tuple[int, int, str]):
    """Feed records of one show and title from their seq, export day and country."""
    rows = [
        {
            "seq": seq,
            "exported_at": datetime(2025, 1, day),
            "show_id": "s1",
            "title": "Kite",
            "country": country,
        }
        for seq, day, country in versions
    ]
    return make_df(spark, "title_feed", rows)


@pytest.mark.parametrize(
    ("job", "derived", "winner"),
    [(CountryMart, "cells", "Chad"), (LiveReport, "tally", "Fiji")],
)
def test_a_stop_between_two_tables_of_one_batch_loses_nothing(
    spark, tmp_path, job, derived, winner
):
    first = job(spark, tmp_path)
    first.take(first.prepare(records(spark, (1, 5, "Peru"))), "batch-0")
    batch = first.prepare(records(spark, (2, 6, "Chad"), (3, 4, "Fiji")))
    write = getattr(first, derived).write

    def write_and_stop(*arguments, **options):
        write(*arguments, **options)
        raise InterruptedError

    getattr(first, derived).write = write_and_stop
    with pytest.raises(InterruptedError):
        first.take(batch, "batch-1")
    resumed = job(spark, tmp_path)
    resumed.take(batch, "batch-1")

    result = resumed.result().toArrow()
    assert {"Peru", "Chad", "Fiji"} & {
        value for row in result.to_pylist() for value in row.values()
    } == {winner}


def test_the_live_report_reorders_a_tie_when_a_first_row_is_displaced(spark, tmp_path):
    job = LiveReport(spark, tmp_path)

    def countries_after(
        load_id: str, day: int, *rows: tuple[int, str, str]
    ) -> list[str]:
        exported = {"exported_at": datetime(2025, 1, day)}
        batch = make_df(
            spark,
            "title_feed",
            [dict(zip(("seq", "title", "country"), row), **exported) for row in rows],
        )
        job.take(job.prepare(batch), load_id)
        return list(json.loads((tmp_path / "report.json").read_text())["top_10_pays"])

    on_time = [
        (1, "Kite", "Peru"),
        (2, "Sea", "Chad"),
        (3, "Hill", "Peru"),
        (4, "Moon", "Chad"),
    ]
    assert countries_after("batch-0", 5, *on_time) == ["Peru", "Chad"]
    assert countries_after("batch-1", 4, (9, "Kite", "Peru")) == ["Chad", "Peru"]


def test_a_keyed_table_compacts_itself_and_ignores_late_rows(spark, tmp_path):
    shows = KeyedTable(
        Table(spark, tmp_path), ["show_id"], latest_wins=True, compact_after=3
    )
    for seq, day in enumerate([2, 9, 9, 1, 3]):
        shows.upsert(records(spark, (seq, day, "Peru")), f"batch-{seq}")
    assert len(shows.table.folders()) == 1
    assert_same_rows(shows.read().select("seq"), [(2,)])


def test_a_large_keyed_table_is_not_rewritten_for_a_few_rows(spark, tmp_path):
    shows = KeyedTable(
        Table(spark, tmp_path), ["show_id"], latest_wins=True, compact_after=2
    )
    many = spark.range(20_000).selectExpr(
        "id AS seq", "TIMESTAMP_NTZ '2025-01-01' AS exported_at", "id AS show_id"
    )
    shows.upsert(many, "batch-0")
    shows.upsert(many.filter("seq = 7"), "batch-1")
    assert len(shows.table.folders()) == 2
    assert shows.read().count() == 20_000


def test_every_reader_of_a_keyed_table_sees_one_row_per_key_after_each_batch(
    spark, tmp_path
):
    shows = KeyedTable(Table(spark, tmp_path), ["show_id"], latest_wins=True)
    for seq, (day, winner) in enumerate([(5, 0), (6, 1), (4, 1)]):
        shows.upsert(records(spark, (seq, day, "Peru")), f"batch-{seq}")
        assert_same_rows(Table(spark, tmp_path).read().select("seq"), [(winner,)])
    assert Table(spark, tmp_path).has_superseded_rows()


def test_a_small_batch_reads_a_small_part_of_a_keyed_table(spark, tmp_path):
    shows = KeyedTable(Table(spark, tmp_path), ["show_id"], latest_wins=True)
    many = spark.range(600_000).selectExpr(
        "id AS seq", "TIMESTAMP_NTZ '2025-01-01' AS exported_at", "id AS show_id"
    )
    shows.upsert(many, "batch-0")
    with shows.upserting(
        many.filter("seq = 7").replace(7, 700_000, "seq"), "batch-1", []
    ) as changes:
        assert_same_rows(changes.select("seq", "sign"), [(7, -1), (700_000, 1)])
        assert sum(collect_plan_metrics(changes, "Scan", "numOutputRows")) < 600_000 / 3


def test_a_stream_gets_its_own_settings_and_leaves_the_session_as_it_was(
    spark, awkward_dir, tmp_path
):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": 200})
    before = session.conf.getAll
    entries = read_parquet_stream(
        session, dataset_path(awkward_dir, "score_entries"), "score_entries"
    )
    stream = GradeCounts(session, tmp_path).start(entries, partitions=2)
    stream.awaitTermination()
    (state,) = stream.lastProgress["stateOperators"]
    assert (state["numShufflePartitions"], state["numRowsTotal"]) == (2, 200)
    assert session.conf.getAll == before


@pytest.mark.parametrize("job", [GradeCounts, ValidationLog])
def test_a_new_checkpoint_does_not_count_events_again(
    spark, awkward_dir, tmp_path, job
):
    stream = read_parquet_stream(
        spark, dataset_path(awkward_dir, job.dataset), job.dataset
    )
    earlier = job(spark, tmp_path / "earlier")
    later = job(spark, tmp_path / "later")
    later.table = earlier.table
    earlier.catch_up(stream, partitions=1)
    assert_matches_sql(
        later.catch_up(stream, partitions=1).toArrow(),
        EXPECTED_SQL_BY_STREAM[job],
        awkward_dir,
    )


def test_a_single_file_is_replayed_whole_in_several_batches(
    spark, supplied_dir, tmp_path
):
    writer = replay_dataset(
        spark, str(supplied_dir), "score_entries"
    ).writeStream.format("noop")
    stream = writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))
    stream.awaitTermination()
    batches = [progress["numInputRows"] for progress in stream.recentProgress]
    assert len(batches) == 3
    assert (
        sum(batches)
        == pq.read_table(dataset_path(supplied_dir, "score_entries")).num_rows
    )
