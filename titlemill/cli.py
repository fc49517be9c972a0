"""Clean, store, test and report on a catalogue of films and series."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from titlemill.errors import CatalogueError, SettingsError
from titlemill.functions.dates import DATE_FORMS
from titlemill.jobs import backfill, daily, maintenance, statements
from titlemill.jobs.batch import run_batch
from titlemill.jobs.deliveries import load_folder
from titlemill.jobs.dimensions import Dimensions
from titlemill.jobs.models import Models
from titlemill.jobs.settings import SETTING_ENV_VARS, Settings
from titlemill.operators import audits, cleaning
from titlemill.plans import named_queries
from titlemill.session import create_session
from titlemill.sources.datasets import SCHEMAS
from titlemill.sources.exports import SEQ, open_export
from titlemill.sources.table import WRITE_MODES, Table
from titlemill.streaming import catalogue, deliveries, events
from titlemill.streaming.inputs import read_parquet_stream

# Exit codes; 1 is reserved for unexpected errors and 2 for usage errors.
EXIT_REJECTED = 3
EXIT_TESTS_FAILED = 4

STREAMS = {
    "files": deliveries.FileIngest,
    "clean": catalogue.CleanedTitles,
    "shows": catalogue.CurrentShows,
    "mart": catalogue.CountryMart,
    "report": catalogue.LiveReport,
    "validation": events.ValidationLog,
    "daily-counts": events.DailyCounts,
    "grades": events.GradeCounts,
}

_MODELS_FOLDER = "data/models"

_SETTING_HELP = {
    "input": "the CSV export: a file or a folder of part files",
    "cleaned_output": "the folder for the cleaned CSV",
    "table": "the folder of the stored table",
    "report": "the JSON report; the HTML page goes beside it",
    "if_exists": "what to do if the table exists",
    "dates": f"the forms of date_added, separated by commas: {', '.join(DATE_FORMS)}",
    "failures": "the table of validation failures, if not _failures inside the stored table",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("titlemill").setLevel(logging.INFO)
    try:
        return options.action(options) or 0
    except (CatalogueError, AnalysisException) as error:
        print(f"titlemill: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return EXIT_REJECTED


def _cmd_run(options: argparse.Namespace) -> None:
    """Clean the export, validate it, write it as CSV, store it and write the reports."""
    settings = _resolve_settings(options)
    result = run_batch(create_session(), settings, options.show_examples)
    result.top_countries.show(truncate=False)
    if options.show_examples:
        result.sample_counts.show()


def _cmd_daily(options: argparse.Namespace) -> None:
    """Do the same in five steps, all or one of them; a stopped run resumes under its id."""
    settings = _resolve_settings(options)
    daily_run = daily.DailyRun(create_session(), settings, options.run_id)
    run_record = (
        daily_run.run_step(options.step)
        if options.step
        else daily_run.run(retry_delay=options.retry_delay)
    )
    print(json.dumps(run_record, indent=2))


def _cmd_models(options: argparse.Namespace) -> int:
    """Run the main job, then build and test the seed table, the staging view and the country mart."""
    settings = _resolve_settings(options)
    models = Models(create_session(), options.folder)
    result = (
        models.build_from_file(options.seed)
        if options.seed
        else models.build_from_export(settings)
    )
    result.mart.show(10, truncate=False)
    result.test_results.show(truncate=False)
    return 0 if result.passed else EXIT_TESTS_FAILED


def _cmd_seed(options: argparse.Namespace) -> None:
    """Reload the seed alone from a cleaned CSV, and show the countries in which the mart now lags behind."""
    models = Models(create_session(), options.folder)
    models.load_seed_file(options.file)
    if models.mart.exists():
        _write_or_show(models.mart_lag().filter("staged_rows != mart_rows"), options)


def _cmd_dimensions(options: argparse.Namespace) -> None:
    """Split a table into titles, countries and genres with link tables, beside the models."""
    table = _table(options)
    Dimensions(table.spark, options.folder).build(table.read())


def _cmd_check_dates(options: argparse.Namespace) -> None:
    """Show the forms of the export's dates, and the dates and rows that are lost without --dates."""
    with open_export(create_session(), _resolve_settings(options).input) as export_df:
        audits.summarize_date_losses(export_df).orderBy(
            "row_count", ascending=False
        ).show()


def _sql(options: argparse.Namespace) -> None:
    """Query a table as 'titles', and built models and dimensions by their names."""
    table, tables = _table(options), {}
    if options.statement:
        tables = (
            Models(table.spark, options.models).relations()
            | Dimensions(table.spark, options.models).relations()
        )
    if table.exists() or not tables:
        tables[options.table_name] = table.read()
    _write_or_show(statements.query_tables(tables, options.statement), options)


def _cmd_load_files(options: argparse.Namespace) -> None:
    """Load the CSV files of a folder that weren't seen before, each cleaned or refused on its own."""
    settings = _resolve_settings(options)
    target_table = _table(options)
    log_table = Table(target_table.spark, options.log)
    outcomes_df = load_folder(
        options.files,
        target_table,
        log_table,
        failures=settings.failures,
        date_forms=settings.date_forms,
    )
    outcomes_df.groupBy("status").count().orderBy("status").show()


def _cmd_append_new(options: argparse.Namespace) -> None:
    """Clean the export and store only the titles that the table lacks."""
    settings = _resolve_settings(options)
    table = _table(options)
    with open_export(table.spark, settings.input) as export_df:
        appended_df = maintenance.append_new(
            table, cleaning.clean(export_df, date_forms=settings.date_forms).drop(SEQ)
        )
    print(f"Rows added: {appended_df.count()}")


def _cmd_compact(options: argparse.Namespace) -> None:
    """Rewrite a table without the duplicates that appends have piled up."""
    print(f"Rows kept: {maintenance.compact(_table(options), options.order).count()}")


def _cmd_merge_feed(options: argparse.Namespace) -> None:
    """Merge each show's latest feed record into a table that has one row per show."""
    table = _table(options)
    merged_df = maintenance.merge_feed(table, _read_feed(table.spark, options.feed))
    merged_df.groupBy("outcome").count().orderBy("outcome").show()


def _cmd_backfill(options: argparse.Namespace) -> None:
    """Load or rerun a range of the feed's export days, leaving all other days alone."""
    backfill.backfill(
        _read_feed(create_session(), options.feed),
        options.days,
        options.first_day,
        options.last_day,
    )


def _cmd_folders(options: argparse.Namespace) -> None:
    """List the Parquet folders that make up a table, or those that it no longer needs."""
    table = _table(options)
    if not options.expired and table.has_superseded_rows():
        raise SettingsError(
            "This table's folders hold superseded rows; export it with 'sql --output' instead"
        )
    for folder in table.expired_folders() if options.expired else table.folders():
        print(folder)


def _cmd_stream(options: argparse.Namespace) -> None:
    """Keep a table or report current from a folder that Parquet files keep arriving in."""
    job = STREAMS[options.job](create_session(), options.folder)
    stream_df = read_parquet_stream(
        job.spark, options.source, job.dataset, options.files_per_batch
    )
    job.start(stream_df, options.every).awaitTermination()
    _write_or_show(job.result(), options)


def _cmd_stream_result(options: argparse.Namespace) -> None:
    """Give a stream's result as of its last batch, also while it is running."""
    _write_or_show(
        STREAMS[options.job](create_session(), options.folder).result(), options
    )


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet datasets."""
    _write_or_show(
        named_queries()[options.name](create_session(), options.data), options
    )


def _cmd_queries(_options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _resolve_settings(options: argparse.Namespace) -> Settings:
    return Settings.resolve(
        **{name: getattr(options, name, None) for name in SETTING_ENV_VARS}
    )


def _table(options: argparse.Namespace) -> Table:
    return Table(create_session(), _resolve_settings(options).table)


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["title_feed"]).parquet(path)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="titlemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *settings: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for setting in settings:
            subparser.add_argument(
                *(
                    ["--table", "--db"]
                    if setting == "table"
                    else [f"--{setting.replace('_', '-')}"]
                ),
                choices=WRITE_MODES if setting == "if_exists" else None,
                help=f"{_SETTING_HELP[setting]} (default: ${SETTING_ENV_VARS[setting]}, else {getattr(Settings, setting)})",
            )
        return subparser

    run_parser = add_command("run", _cmd_run, *SETTING_ENV_VARS)
    run_parser.add_argument(
        "--show-examples",
        action="store_true",
        help="also run the four sample statements",
    )

    daily_parser = add_command("daily", _cmd_daily, *SETTING_ENV_VARS)
    daily_parser.add_argument(
        "--run-id",
        default=date.today().isoformat(),
        help="names the run (default: today)",
    )
    daily_parser.add_argument(
        "--step",
        choices=daily.STEPS,
        help="do only this step, and leave retries to the scheduler",
    )
    daily_parser.add_argument(
        "--retry-delay",
        type=float,
        default=daily.RETRY_DELAY_SECONDS,
        help="seconds before a retry",
    )

    models_parser = add_command(
        "models",
        _cmd_models,
        "input",
        "table",
        "report",
        "if_exists",
        "dates",
        "failures",
    )
    models_parser.add_argument(
        "--seed", help="build from this cleaned CSV instead of running the main job"
    )

    seed_parser = add_command("seed", _cmd_seed)
    seed_parser.add_argument("file", help="the cleaned CSV")

    for model_subparser in (
        models_parser,
        seed_parser,
        add_command("dimensions", _cmd_dimensions, "table"),
    ):
        model_subparser.add_argument(
            "--folder",
            default=_MODELS_FOLDER,
            help="where the models lie (default: %(default)s)",
        )

    add_command("check-dates", _cmd_check_dates, "input")

    sql_parser = add_command("sql", _sql, "table")
    sql_parser.add_argument(
        "statement",
        nargs="?",
        help="a Spark SQL query, with names in double quotes (default: all rows)",
    )
    sql_parser.add_argument(
        "--models",
        default=_MODELS_FOLDER,
        help="where the models lie (default: %(default)s)",
    )
    sql_parser.add_argument(
        "--table-name",
        default=statements.TABLE_NAME,
        help="another name for the table in the statement",
    )

    load_files_parser = add_command("load-files", _cmd_load_files, "dates", "failures")
    load_files_parser.add_argument("files", help="the folder of delivered files")
    load_files_parser.add_argument(
        "--table", required=True, help="the table of the files' rows"
    )
    load_files_parser.add_argument(
        "--log", required=True, help="the table that records every file's outcome"
    )

    add_command("append-new", _cmd_append_new, "input", "table", "dates")

    compact_parser = add_command("compact", _cmd_compact, "table")
    compact_parser.add_argument(
        "--order",
        help="the column whose lowest value stays (default: the row stored first)",
    )

    merge_feed_parser = add_command("merge-feed", _cmd_merge_feed)
    merge_feed_parser.add_argument("feed", help="the feed's Parquet files")
    merge_feed_parser.add_argument("--table", required=True, help="the table of shows")

    backfill_parser = add_command("backfill", _cmd_backfill)
    backfill_parser.add_argument("feed", help="the feed's Parquet files")
    backfill_parser.add_argument(
        "days", help="the Parquet table with a folder per export day"
    )
    for flag in ("--first-day", "--last-day"):
        backfill_parser.add_argument(
            flag, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
        )

    folders_parser = add_command("folders", _cmd_folders, "table")
    folders_parser.add_argument(
        "--expired", action="store_true", help="list what later writes have superseded"
    )

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("source", help="the folder to watch")
    stream_parser.add_argument(
        "folder", help="where the job keeps its tables and its checkpoint"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch as often as '1 minute' (default: catch up and end)",
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)

    stream_result_parser = add_command("stream-result", _cmd_stream_result)
    stream_result_parser.add_argument("job", choices=STREAMS)
    stream_result_parser.add_argument(
        "folder", help="the folder that the stream was started with"
    )

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="see the command 'queries'",
    )
    query_parser.add_argument("data", help="the folder of the datasets")

    add_command("queries", _cmd_queries)

    for output_subparser in (
        sql_parser,
        seed_parser,
        stream_parser,
        stream_result_parser,
        query_parser,
    ):
        output_subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        output_subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to show otherwise (default: %(default)s)",
        )
    return parser
