"""Tests for table write modes, atomic commits and idempotent updates."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import assert_same_rows, get_file_mtimes, make_df
from titlemill.errors import (
    ExtraColumnsError,
    MissingInputError,
    SettingsError,
    TableExistsError,
    WriteModeError,
)
from titlemill.jobs import maintenance
from titlemill.jobs.models import refresh_mart
from titlemill.operators import marts
from titlemill.sources.files import Location
from titlemill.sources.table import Table

KITE = ("Kite", 2020)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "title string, release_year bigint", values)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, tmp_path / "my table, v1")
    table.write(rows(KITE))
    return table


def test_unwritten_table_does_not_exist(spark, tmp_path):
    assert not Table(spark, tmp_path).exists()
    with pytest.raises(MissingInputError):
        Table(spark, tmp_path).read()


def test_filesystem_root_can_be_listed(spark, tmp_path):
    assert tmp_path.parts[1] in Location(spark, tmp_path.anchor).names()
    assert Location(spark, tmp_path).names() == []


def test_append_matches_columns_by_name_and_fills_missing_with_null(table, rows):
    table.write(rows(KITE).select("release_year", "title"), "append")
    table.write(rows(("Sea", 1)).select("title"), "append")
    assert_same_rows(table.read(), [KITE, KITE, ("Sea", None)])


def test_rejected_writes_leave_files_unchanged(table, rows, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ExtraColumnsError, match="cast"):
        table.write(rows(KITE).withColumnRenamed("title", "cast"), "append")
    with pytest.raises(TableExistsError):
        table.write(rows(KITE), "fail")
    with pytest.raises(WriteModeError):
        table.write(rows(KITE), "merge")
    with pytest.raises(SettingsError):
        table.write(rows(KITE), load_id="../elsewhere")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_self_overwrite_keeps_previous_snapshot_readable(table):
    snapshot_df, (folder,) = table.read(), table.folders()
    table.write(snapshot_df.selectExpr("release_year + 1 AS next_year"))
    assert_same_rows(table.read(), [(2021,)])
    assert_same_rows(snapshot_df, [KITE])
    assert table.expired_folders() == [folder]


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_interrupted_write_is_not_visible_and_retry_is_idempotent(table, rows, mode):
    with pytest.raises(InterruptedError), table.staging(
        rows(("Sea", 1)), mode, load_id="monday"
    ):
        raise InterruptedError
    assert_same_rows(table.read(), [KITE])
    for _ in range(2):
        table.write(rows(("Sea", 1)), mode, load_id="monday")
    assert_same_rows(
        table.read(), [("Sea", 1), KITE] if mode == "append" else [("Sea", 1)]
    )


def test_cleanup_deletes_only_expired_loads_from_current_run(spark, table, rows):
    (previous_run_folder,) = table.folders()
    reopened_table = Table(spark, table.location)
    for year in range(3):
        reopened_table.write(rows(("Sea", year)))
        reopened_table.discard_own_expired()
    assert Path(previous_run_folder).exists()
    assert len(reopened_table.expired_folders()) == 2
    assert_same_rows(reopened_table.read(), [("Sea", 2)])


def test_append_new_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path)
    schema = "title string, date_added timestamp_ntz"
    table.write(make_df(spark, schema, [("Kite", None)] * 2))
    batch_df = make_df(spark, schema, [("Kite", None), ("kite", None)])
    assert [maintenance.append_new(table, batch_df).count() for _ in range(2)] == [1, 0]
    assert table.read().count() == 3


def test_compact_keeps_first_written_row_and_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path)
    for country in ("Peru", "Chad"):
        batch_df = make_df(
            spark,
            "title string, date_added timestamp_ntz, country string",
            [("Kite", None, country)],
        )
        table.write(batch_df, "append")
    assert_same_rows(maintenance.compact(table), [("Kite", None, "Peru", 2)])
    assert_same_rows(maintenance.compact(table), [("Kite", None, "Peru", 1)])
    assert "copies" not in table.read().columns


def test_merge_feed_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path)
    exported_at = datetime(2025, 1, 1)
    feed_df = make_df(
        spark,
        "title_feed",
        [{"seq": 1, "exported_at": exported_at, "show_id": "s1", "title": "Kite"}],
    )
    assert [
        maintenance.merge_feed(table, feed_df).first().outcome for _ in range(2)
    ] == ["inserted", "kept"]


def test_refresh_mart_is_idempotent_per_batch_id(spark, tmp_path):
    titles_df = make_df(
        spark,
        "country string, type string, release_year bigint",
        [("Peru", "Movie", 2020)],
    )
    mart = Table(spark, tmp_path)
    mart.write(marts.build_country_mart(titles_df))
    for batch_id in ("monday", "tuesday", "monday"):
        refresh_mart(mart, titles_df, batch_id)
    assert_same_rows(mart.read(), [("Peru", 3, 3, 0, 2020, 2020)])
