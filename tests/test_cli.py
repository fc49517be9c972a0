"""End-to-end CLI tests, from argument parsing to exit status. The CSV export is synthetic."""

import json

import pytest

from titlemill import cli
from titlemill.jobs.daily import STEPS
from titlemill.jobs.settings import SETTING_ENV_VARS
from titlemill.plans import named_queries

EXPORT_CSV = """\
show_id,title,type,country,release_year,date_added,listed_in,description
s1,Kite,Movie,Japan,2020,"March 4, 2021",Drama,A kite.
s2,Sea,TV Show,Peru,,,Talk,The sea.
"""


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    """Set all paths via environment variables and provide a CLI runner that checks the exit status and returns the output."""
    (tmp_path / "input").write_text(EXPORT_CSV)
    for setting, env_var in SETTING_ENV_VARS.items():
        monkeypatch.setenv(
            env_var,
            {"if_exists": "append", "dates": "long"}.get(
                setting, str(tmp_path / setting)
            ),
        )

    def run(*args: object, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status == cli.EXIT_REJECTED else captured.out

    return run


def test_run_query_and_table_maintenance_commands(command, tmp_path):
    assert "japan_rows" in command(
        "run", "--show-examples", "--report", tmp_path / "flag.json"
    )
    assert (tmp_path / "flag.html").exists() and not (tmp_path / "report").exists()
    assert "|Kite |" in command(
        "sql", "SELECT title FROM titles WHERE release_year = 2020"
    )
    assert "`titel` cannot be resolved" in command(
        "sql", "SELECT titel FROM titles", status=cli.EXIT_REJECTED
    )
    assert command("append-new") == "Rows added: 0\n"
    assert command("compact") == "Rows kept: 2\n"
    assert [
        len(command("folders", *flags).splitlines()) for flags in ([], ["--expired"])
    ] == [1, 2]


def test_daily_steps_can_run_individually(command):
    assert "has to wait" in command(
        "daily", "--step", "clean", status=cli.EXIT_REJECTED
    )
    *_, summary = [
        json.loads(command("daily", "--run-id", "monday", "--step", step))
        for step in STEPS
    ]
    assert (summary["raw_rows"], summary["dropped_rows"], summary["mode"]) == (
        2,
        0,
        "append",
    )


def test_failed_data_tests_fail_the_command(command, tmp_path):
    assert "Japan" in command(
        "models", "--folder", tmp_path / "models", status=cli.EXIT_TESTS_FAILED
    )


def test_models_built_from_seed_file_are_queryable(command, spark, tmp_path):
    (tmp_path / "seed.csv").write_text(EXPORT_CSV.replace("Peru,,", "Peru,1999,"))
    assert "1999" in command(
        "models", "--folder", tmp_path / "models", "--seed", tmp_path / "seed.csv"
    )
    assert not (tmp_path / "table").exists()
    spark.catalog.dropTempView("stg_titles")
    statement = "SELECT s.title FROM seed JOIN stg_titles s USING (country) JOIN mart_by_country USING (country)"
    assert "|Kite |" in command("sql", statement, "--models", tmp_path / "models")

    (tmp_path / "seed.csv").write_text(EXPORT_CSV.replace("Peru", "Chad"))
    output = command(
        "seed", tmp_path / "seed.csv", "--folder", tmp_path / "models"
    ).replace(" ", "")
    assert (
        "|Chad|1|1|0|" in output and "|Peru|0|0|1|" in output and "Japan" not in output
    )


def test_titles_can_be_filtered_by_dimension(command, tmp_path):
    command("append-new")
    command("dimensions", "--folder", tmp_path / "models")
    from_clause = (
        "dim_titles JOIN title_genres USING (row_id) JOIN dim_genres USING (entry_id)"
    )
    output = command(
        "sql",
        f"SELECT title FROM {from_clause} WHERE entry = 'Talk'",
        "--models",
        tmp_path / "models",
    )
    assert "Sea" in output and "Kite" not in output


def test_loads_export_with_alternative_date_format(command, tmp_path):
    (tmp_path / "input").write_text(EXPORT_CSV.replace("March 4, 2021", "04/03/2021"))
    assert "|day_first|1|1|0|0|" in command("check-dates").replace(" ", "")
    command("append-new", "--dates", "iso, day_first", "--db", tmp_path / "other")
    assert "2021-03-04 00:00:00" in command("sql", "--table", tmp_path / "other")


def test_missing_export_prints_single_line_error(command, tmp_path):
    message = command(
        "run", "--input", tmp_path / "absent.csv", status=cli.EXIT_REJECTED
    )
    assert message == f"titlemill: There is no CSV at {tmp_path}/absent.csv\n"


def test_load_files_reports_file_counts_by_outcome(command, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/fits.csv").write_text(EXPORT_CSV)
    (tmp_path / "inbox/narrow.csv").write_text("title\nKite\n")
    output = command(
        "load-files",
        tmp_path / "inbox",
        "--table",
        tmp_path / "store",
        "--log",
        tmp_path / "log",
    )
    assert "|loaded|1|\n|missing_columns|1|" in output.replace(" ", "")


def test_feed_merge_backfill_and_stream_commands(command, awkward_dir, tmp_path):
    feed_path = awkward_dir / "title_feed.parquet"
    assert "inserted" in command("merge-feed", feed_path, "--table", tmp_path / "shows")
    command(
        "backfill",
        feed_path,
        tmp_path / "days",
        "--first-day",
        "2025-01-02",
        "--last-day",
        "2025-01-02",
    )
    assert [
        partition.name for partition in (tmp_path / "days").glob("export_day=*")
    ] == ["export_day=2025-01-02"]
    command("stream", "mart", feed_path, tmp_path / "live")
    assert "Japan" in command("sql", "--table", tmp_path / "live" / "mart_by_country")
    assert "Japan" in command("stream-result", "mart", tmp_path / "live")


def test_named_queries_are_listed_and_run(command, spark, awkward_dir, tmp_path):
    assert [line.split()[0] for line in command("queries").splitlines()] == list(
        named_queries()
    )
    command("query", "score_band_counts", awkward_dir, "--output", tmp_path / "grades")
    assert spark.read.parquet(str(tmp_path / "grades")).count() == 6
