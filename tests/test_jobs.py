"""Tests for job outputs, failure handling and recovery. All exports are synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import DEFAULT, Mock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from tests.support import assert_same_rows, get_file_mtimes, make_df
from titlemill import errors
from titlemill.jobs import backfill, dimensions
from titlemill.jobs.batch import run_batch
from titlemill.jobs.daily import STEPS, DailyRun
from titlemill.jobs.deliveries import load_folder, load_new_deliveries
from titlemill.jobs.failures import FailureLog
from titlemill.jobs.models import STAGING_VIEW, Models
from titlemill.jobs.settings import Settings
from titlemill.operators.feed import arrived_on_time
from titlemill.sources import exports
from titlemill.sources.csv_files import read_typed_csv, write_csv
from titlemill.sources.deliveries import read_delivery_folder
from titlemill.sources.table import Table

EXPORT_CSV = """\
title,type,country,release_year,date_added,cast
Kite,Movie,Peru,2020,"March 4, 2021","Ana Vale,
Bo Ness"
Kite,TV Show,Chad,2020,"March 04, 2021",
NA,Movie,Chad,2020,,
Sea,Clip,Japan,,soon,
"""


@pytest.fixture
def settings(tmp_path) -> Settings:
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    return Settings(
        *(
            str(tmp_path / name)
            for name in ("export.csv", "out/cleaned.csv", "table", "out/report.json")
        )
    )


def read_report(settings: Settings) -> dict:
    return json.loads(Path(settings.report).read_text())


def test_settings_precedence_is_explicit_then_environment_then_defaults():
    settings = Settings.resolve(
        {"INPUT_PATH": "a.csv", "DB_PATH": "b"}, input="c.csv", table=None
    )
    assert (settings.input, settings.table, settings.if_exists) == (
        "c.csv",
        "b",
        "replace",
    )


@pytest.mark.parametrize(
    "given",
    [
        {"if_exists": "merge"},
        {"dates": "long,any"},
        {"cleaned_output": "data"},
        {"cleaned_output": "outputs/"},
    ],
)
def test_rejects_invalid_or_unsafe_settings_on_construction(given):
    with pytest.raises(errors.SettingsError):
        Settings(**given)


def test_append_reports_on_batch_and_ranks_countries_over_full_table(
    spark, settings, caplog
):
    run_batch(spark, settings)
    result = run_batch(spark, replace(settings, if_exists="append"))

    cleaned_rows = [
        ("Kite", "Movie", "Peru", 2020, datetime(2021, 3, 4), "Ana Vale,\nBo Ness"),
        ("Sea", "Clip", "Japan", None, None, None),
    ]
    assert_same_rows(result.table.read(), cleaned_rows * 2)
    assert_same_rows(
        read_typed_csv(spark, settings.cleaned_output, result.table.read().schema),
        cleaned_rows,
    )
    assert list(read_report(settings)["top_10_pays"].items()) == [
        ("Peru", 1),
        ("Japan", 1),
    ]
    assert_same_rows(result.top_countries, [(1, "Japan", 2), (2, "Peru", 2)])
    assert result.sample_counts is None
    assert "1 rows fail accepted_values on type" in caplog.text
    failures_df = FailureLog(result.table).table.read()
    assert_same_rows(
        failures_df.select("record_no", "title", "failure_case"),
        [(4, "Sea", "Clip")] * 2,
    )
    assert failures_df.select("run_id").distinct().count() == 2
    with pytest.raises(errors.TableExistsError):
        run_batch(spark, replace(settings, if_exists="fail"))


@pytest.mark.parametrize(
    ("export", "error"),
    [
        ("title,type\nKite,Movie\n", errors.MissingColumnsError),
        (EXPORT_CSV + ",,,,,,x\n", errors.UnreadableInputError),
    ],
    ids=["columns", "fields"],
)
def test_rejected_export_creates_no_table_or_report(spark, settings, export, error):
    Path(settings.input).write_text(export)
    with pytest.raises(error):
        run_batch(spark, settings)
    assert not Table(spark, settings.table).exists()
    assert not Path(settings.report).parent.exists()


def test_report_is_not_written_when_cleaned_csv_write_fails(spark, settings):
    Path(settings.cleaned_output, "something else").mkdir(parents=True)
    with pytest.raises(errors.SettingsError):
        run_batch(spark, settings)
    assert not Path(settings.report).exists()


def test_running_step_out_of_order_raises(spark, settings):
    with pytest.raises(errors.StepOrderError):
        DailyRun(spark, settings, "monday").run_step("store")


def test_daily_run_retries_once_and_skips_completed_steps_on_resume(
    spark, settings, tmp_path
):
    settings = replace(settings, if_exists="append")
    audit = Mock(side_effect=OSError("lost"))
    failing_run = DailyRun(spark, settings, "monday", audit)
    with pytest.raises(OSError, match="lost"):
        failing_run.run(retry_delay=0)
    assert audit.call_count == 2
    assert [step for step in STEPS if failing_run.record(step)] == ["load", "clean"]
    assert not failing_run.table.exists() and not Path(settings.report).exists()

    cleaned_mtimes = get_file_mtimes(settings.cleaned_output)
    summary = DailyRun(spark, settings, "monday").run(retry_delay=0)
    assert [summary[name] for name in ("raw_rows", "cleaned_rows", "dropped_rows")] == [
        4,
        2,
        2,
    ]
    assert get_file_mtimes(settings.cleaned_output) == cleaned_mtimes
    assert list(read_report(settings)["top_10_pays"]) == ["Peru", "Japan"]
    assert read_report(settings)["titres_par_annee"] == {"2020": 1}

    all_mtimes = get_file_mtimes(tmp_path)
    assert DailyRun(spark, settings, "monday").run() == summary
    assert get_file_mtimes(tmp_path) == all_mtimes

    # Simulate a crash after the rows are committed but before the step is marked complete.
    (Path(settings.table) / "_runs/monday/store.json").unlink()
    DailyRun(spark, settings, "monday").run_step("store")
    assert failing_run.table.read().count() == 2


def test_resumed_run_rejects_cleaned_output_overwritten_by_another_run(spark, settings):
    daily_run = DailyRun(spark, settings, "monday")
    for step in ("load", "clean"):
        daily_run.run_step(step)
    write_csv(make_df(spark, "title string", [("Tuesday's",)]), settings.cleaned_output)
    with pytest.raises(errors.MissingInputError, match="no longer holds"):
        daily_run.run_step("store")


def test_model_build_records_run_status(spark, tmp_path):
    def make_seed_df(year: int | None):
        return make_df(
            spark,
            "title_handover",
            [{"title": " Kite ", "type": "Movie", "release_year": year}],
        )

    models = Models(spark, tmp_path)
    assert (
        models.build(make_seed_df(2020)).passed
        and models.last_run()["status"] == "passed"
    )
    assert spark.table(STAGING_VIEW).first().title == "Kite"

    assert (
        not models.build(make_seed_df(None)).passed
        and models.last_run()["status"] == "failed"
    )
    with pytest.raises(Exception, match="not a 32-bit integer"):
        models.build(make_seed_df(2**31))
    assert models.last_run()["status"] == "unfinished"
    assert_same_rows(models.mart.read(), [("Unknown", 1, 1, 0, None, None)])


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_row(seq: int, day: int, days_late: int = 0) -> dict:
        timestamps = {
            "exported_at": datetime(2025, 1, day, 23, 59),
            "received_at": datetime(2025, 1, day + days_late),
        }
        return {"seq": seq, "title": "Kite", **timestamps}

    df = make_df(
        spark,
        "title_feed",
        [
            make_row(11, 1),
            make_row(10, 1, 2),
            make_row(21, 2),
            make_row(20, 2, 2),
            make_row(31, 3),
        ],
    )
    backfill.overwrite_day_partitions(df.filter(arrived_on_time()), tmp_path)
    out_of_range_mtimes = get_file_mtimes(tmp_path / "export_day=2025-01-01")
    for _ in range(2):
        backfill.backfill(
            df.filter("seq != 31"), tmp_path, date(2025, 1, 2), date(2025, 1, 4)
        )
        assert_same_rows(
            backfill.read_day_partitions(spark, tmp_path).select("seq"), [(11,), (20,)]
        )
    assert get_file_mtimes(tmp_path / "export_day=2025-01-01") == out_of_range_mtimes
    with pytest.raises(errors.SettingsError):
        backfill.backfill(df, tmp_path, date(2025, 1, 2), date(2025, 1, 1))


def test_files_load_exactly_once_despite_interruption(spark, tmp_path):
    inbox = tmp_path / "inbox"
    target = Table(spark, tmp_path / "store")
    log = Table(spark, tmp_path / "log")
    inbox.mkdir()
    (inbox / "fits.csv").write_text(EXPORT_CSV.replace("cast", "director"))
    (inbox / "too-wide.csv").write_text(EXPORT_CSV)

    def load_inbox():
        results_df = load_new_deliveries(
            read_delivery_folder(spark, inbox), target, log
        )
        return results_df.select("status", "reason", "stored_rows")

    with patch.object(log, "write", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        load_inbox()
    (inbox / "later.csv").write_bytes(b"\xff")
    assert_same_rows(load_inbox(), [("loaded", None, 2), ("extra_columns", "cast", 0)])
    assert_same_rows(load_inbox(), [("unreadable", "bad_encoding", 0)])
    assert_same_rows(load_inbox(), [])
    assert target.read().count() == 2


def test_large_files_match_small_files_and_load_exactly_once_despite_interruption(
    spark, tmp_path
):
    inbox = tmp_path / "in box"
    valid_csv = EXPORT_CSV.replace("cast", "director").encode()
    # Synthetic files, most of them intentionally malformed.
    contents = {
        "fits [50%].csv": valid_csv,
        "marked.csv": b"\xef\xbb\xbf" + valid_csv.replace(b"\n", b"\r\n"),
        "too-wide.csv": EXPORT_CSV.encode(),
        "latin.csv": valid_csv + b"\ns9,Movie,Caf\xe9\n",
        "overlong.csv": valid_csv + b"\n" + b"x," * 30,
        "unclosed.csv": valid_csv + b'\ns9,"Movie',
        "nothing.csv": b"",
    }
    inbox.mkdir()
    for name, content in contents.items():
        (inbox / name).write_bytes(content)
    baseline, baseline_log, target, log = (
        Table(spark, tmp_path / name) for name in ("whole", "whole-log", "store", "log")
    )
    expected_log_df = load_folder(inbox, baseline, baseline_log)

    # The second log write is for the first large file, whose rows have already been committed by then.
    interrupt_log_write = patch.object(
        log, "write", wraps=log.write, side_effect=[DEFAULT, InterruptedError]
    )
    with interrupt_log_write, pytest.raises(InterruptedError):
        load_folder(inbox, target, log, whole_file_bytes=10)
    assert load_folder(inbox, target, log, whole_file_bytes=10).count() > 0
    assert load_folder(inbox, target, log, whole_file_bytes=10).count() == 0
    assert_same_rows(log.read().drop("reason"), expected_log_df.drop("reason"))
    assert_same_rows(target.read(), baseline.read())
    assert target.read().count() == 4


def test_folders_with_separate_logs_can_share_target_table(spark, tmp_path):
    target = Table(spark, tmp_path / "store")
    for inbox in (tmp_path / "east", tmp_path / "west"):
        inbox.mkdir()
        (inbox / "titles.csv").write_text(EXPORT_CSV.replace("cast", "director"))
        load_new_deliveries(
            read_delivery_folder(spark, inbox), target, Table(spark, f"{inbox}-log")
        )
    assert target.read().count() == 4


PARAMETRIZE_JOBS = pytest.mark.parametrize(
    "job",
    [run_batch, lambda spark, settings: DailyRun(spark, settings, "monday").run(0)],
    ids=["batch", "daily"],
)


@PARAMETRIZE_JOBS
def test_stores_all_validation_failures_and_counts_unparsed_dates(
    spark, settings, caplog, job
):
    rows = [
        f"Work {n},Kind {n},Peru,2020,2021-03-0{day}"
        for n in range(100)
        for day in (4, 5)
    ] + ["Sea,Movie,,,NA"]
    Path(settings.input).write_text(
        "\n".join(["title,type,country,release_year,date_added", *rows])
    )
    job(spark, settings)
    failures = FailureLog(Table(spark, settings.table)).table
    assert_same_rows(
        failures.read().select("title", "failure_case"),
        [(f"Work {n}", f"Kind {n}") for n in range(100)],
    )
    assert (
        f"100 rows fail accepted_values on type; see the table {failures.location}"
        in caplog.text
    )
    assert "200 dates such as '2021-03-05'" in caplog.text and "--dates" in caplog.text


def test_rejects_run_id_reused_with_different_settings(spark, settings):
    DailyRun(spark, settings, "monday").run_step("load")
    with pytest.raises(
        errors.SettingsError, match=f"started with input={settings.input}"
    ):
        DailyRun(spark, replace(settings, input="other.csv"), "monday").run()


@pytest.mark.parametrize(
    ("appended", "inspections"), [("", 1), ("Moon,Movie,Fiji,,,\n", 2)]
)
def test_daily_run_reinspects_export_only_when_changed(
    spark, settings, appended, inspections
):
    with patch.object(
        exports, "inspect_files", wraps=exports.inspect_files
    ) as inspect_files_spy:
        DailyRun(spark, settings, "monday").run_step("load")
        if appended:
            Path(settings.input).write_text(EXPORT_CSV + appended)
        assert DailyRun(spark, settings, "monday").run_step("clean")[
            "cleaned_rows"
        ] == 2 + bool(appended)
    assert inspect_files_spy.call_count == inspections


def test_zero_byte_file_is_logged_as_unreadable(spark, tmp_path):
    inbox = tmp_path / "in box"
    log = Table(spark, tmp_path / "log")
    inbox.mkdir()
    (inbox / "fits 50%.csv").write_text(EXPORT_CSV.replace("cast", "director"))
    (inbox / "nothing 50%.csv").touch()
    for _ in range(2):
        load_new_deliveries(
            read_delivery_folder(spark, inbox), Table(spark, tmp_path / "store"), log
        )
    assert_same_rows(
        log.read().select("status", "reason"),
        [("loaded", None), ("unreadable", "empty")],
    )


def test_load_jobs_share_failure_table_and_log_each_run_once(
    spark, settings, tmp_path, caplog
):
    shared_settings = replace(settings, failures=str(tmp_path / "failures"))
    run_batch(spark, shared_settings)
    for table in ("east", "west", "west"):
        for step in ("load", "clean"):
            DailyRun(
                spark, replace(shared_settings, table=str(tmp_path / table)), "monday"
            ).run_step(step)
        # Simulate a crash before the step is marked complete.
        (tmp_path / table / "_runs/monday/clean.json").unlink()

    caplog.clear()
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/titles.csv").write_text(EXPORT_CSV.replace("cast", "director"))
    target = Table(spark, tmp_path / "store")
    log = Table(spark, tmp_path / "log")
    load_new_deliveries(
        read_delivery_folder(spark, tmp_path / "inbox"),
        target,
        log,
        failures=shared_settings.failures,
    )
    assert "1 dates such as 'soon'" in caplog.text and "--dates" in caplog.text
    assert f"see the table {shared_settings.failures}" in caplog.text

    df = (
        Table(spark, shared_settings.failures)
        .read()
        .select("job", isnotnull("file_id"), "record_no", "failure_case")
    )
    assert_same_rows(
        df,
        [
            (job, job == "files", 4, "Clip")
            for job in ("main", "daily", "daily", "files")
        ],
    )


def test_dimension_build_is_atomic_and_handles_hash_collisions(spark, tmp_path):
    def make_titles_df(country: str):
        return make_df(
            spark, "stored_titles", [{"row_id": 1, "title": "Kite", "country": country}]
        )

    star_schema = dimensions.Dimensions(spark, tmp_path)
    star_schema.build(make_titles_df("Fiji"))
    with patch.object(
        dimensions,
        "_entry_id",
        lambda seed: (F.ascii("entry") * seed).alias("entry_id"),
    ):
        star_schema.build(make_titles_df(" Peru,,Chad , Peru"))
    with patch.object(
        dimensions, "_entry_id", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        star_schema.build(make_titles_df("Mali").withColumn("title", lit("Sea")))
    links_df = star_schema.links().select("title", "place", "entry_id", "entry")
    assert_same_rows(
        links_df,
        [("Kite", 1, 80, "Peru"), ("Kite", 2, 67, "Chad"), ("Kite", 1, 0, "Unknown")],
    )
