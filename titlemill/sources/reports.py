"""Report I/O: machine-readable indented JSON and a human-readable HTML page."""

import html
import json
import posixpath
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, posexplode

from titlemill.errors import SettingsError
from titlemill.operators import report
from titlemill.sources.files import Location
from titlemill.sources.scratch import materialize

# Maximum entries collected to the driver at once. Larger reports, which very dirty data can produce, are streamed.
MAX_COLLECTED_ENTRIES = 50_000

_CARD_TITLES = {
    report.TITLES: "Titles",
    report.COUNTRIES: "Distinct countries",
    report.MISSING_DATES: "Without a date added",
}
_TABLE_TITLES = {
    report.BY_TYPE: ("Titles by type", "Type"),
    report.TOP_COUNTRIES: ("Top 10 countries", "Country"),
    report.BY_YEAR: ("Titles by release year", "Year"),
}

_SectionReader = Callable[[str], Iterable[Row]]


def html_report_path(json_path: str) -> str:
    """Return the JSON report's path with its extension replaced by ``.html``."""
    return posixpath.splitext(str(json_path))[0] + ".html"


def write_reports(titles_df: DataFrame, json_path: str, *, page: bool = True) -> None:
    """Write the JSON report, and optionally the HTML page next to it, from cleaned titles that include ``seq``.

    Creates the directory if needed and overwrites existing reports.
    """
    write_reports_from_counts(
        materialize(report.tally(titles_df), "tally"), json_path, page=page
    )


def write_reports_from_counts(
    counts_df: DataFrame,
    json_path: str,
    *,
    page: bool = True,
    fetched: int = MAX_COLLECTED_ENTRIES,
) -> None:
    """Write the reports from the materialized output of :func:`~titlemill.operators.report.tally`."""
    spark = counts_df.sparkSession
    if page and html_report_path(json_path) == str(json_path):
        raise SettingsError(
            f"The HTML page would overwrite the JSON report at {json_path}"
        )
    read_section = _make_section_reader(
        report.with_display_columns(report.entries(counts_df)), fetched
    )
    Location(spark, json_path).write_text(_render_json_document(read_section))
    if page:
        Location(spark, html_report_path(json_path)).write_text(
            _render_html_page(read_section, datetime.now())
        )


def read_report(spark: SparkSession, json_path: str) -> DataFrame:
    """Read a JSON report into the row format of :func:`~titlemill.operators.report.entries`."""
    scalar_types = {
        report.TITLES: "bigint",
        report.COUNTRIES: "bigint",
        report.MISSING_DATES: "double",
    }
    schema = ", ".join(
        f"{name} {scalar_types.get(name, 'map<string, bigint>')}"
        for name in report.SECTIONS
    )
    report_df = spark.read.schema(schema).json(
        str(json_path), multiLine=True, mode="FAILFAST"
    )
    list_entries_df = (
        report_df.unpivot([], list(report.LIST_SECTIONS), "section", "counts")
        .select("section", posexplode("counts").alias("place", "label", "n"))
        .withColumn("place", col("place") + 1)
    )
    return list_entries_df.unionByName(
        report.scalar_entries(report_df), allowMissingColumns=True
    )


def _make_section_reader(entries_df: DataFrame, fetched: int) -> _SectionReader:
    rows = entries_df.orderBy("section", "place").take(fetched + 1)
    if len(rows) <= fetched:
        return lambda name: (row for row in rows if row.section == name)
    return (
        lambda name: entries_df.filter(col("section") == name)
        .orderBy("place")
        .toLocalIterator()
    )


def _render_json_document(read_section: _SectionReader) -> Iterator[str]:
    for index, name in enumerate(report.SECTIONS):
        yield ("," if index else "{") + f'\n  "{name}": '
        if name not in report.LIST_SECTIONS:
            (row,) = read_section(name)
            yield json.dumps(row.rate if name == report.MISSING_DATES else row.n)
            continue
        closing = "{}"
        for row in read_section(name):
            yield (
                "," if row.place > 1 else "{"
            ) + f"\n    {json.dumps(row.label, ensure_ascii=False)}: {row.n}"
            closing = "\n  }"
        yield closing
    yield "\n}\n"


def _render_html_page(
    read_section: _SectionReader, written_at: datetime
) -> Iterator[str]:
    style = (
        resources.files(__package__).joinpath("report.css").read_text(encoding="utf-8")
    )
    yield (
        '<!DOCTYPE html>\n<html lang="en">\n<head>\n<meta charset="utf-8">\n'
        '<meta name="viewport" content="width=device-width">\n'
        f"<title>Catalogue report</title>\n<style>\n{style}</style>\n</head>\n<body>\n<main>\n"
        f"<h1>Catalogue report</h1>\n<p>Written {written_at:%d/%m/%Y %H:%M}</p>\n<dl>\n"
    )
    for name, title in _CARD_TITLES.items():
        (row,) = read_section(name)
        yield f"<div><dt>{title}</dt><dd>{row.shown or '&ndash;'}</dd></div>\n"
    yield "</dl>\n"
    for name, (title, heading) in _TABLE_TITLES.items():
        yield f"<h2>{title}</h2>\n<table>\n<thead><tr><th>{heading}</th><th>Titles</th></tr></thead>\n<tbody>\n"
        yield from map(_render_html_row, read_section(name))
        yield "</tbody>\n</table>\n"
    yield "</main>\n</body>\n</html>\n"


def _render_html_row(row: Row) -> str:
    label = html.escape(row.label)
    cells = f'<th scope="row">{label}</th><td>{row.shown}</td>'
    if row.bar_px is not None:
        cells += f'<td title="{label}: {row.shown}"><div style="width: {row.bar_px}px"></div></td>'
    return f"<tr>{cells}</tr>\n"
