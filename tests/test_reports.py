"""Tests for the JSON and HTML report output."""

import json
import re
from datetime import datetime

import pytest

from tests.support import assert_same_rows, make_df
from titlemill.errors import SettingsError
from titlemill.operators import report
from titlemill.sources.reports import write_reports, write_reports_from_counts
from titlemill.sources.scratch import materialize

SCHEMA = "seq bigint, type string, country string, release_year bigint, date_added timestamp_ntz"

# The markup values are synthetic and exercise HTML escaping.
TITLES = [
    (1, None, "Per\xfa", 2016, datetime(2021, 1, 1)),
    (2, "<script>", "Chad", 999, datetime(2021, 2, 5)),
    (3, "Movie", 'A & "B"', None, None),
    (4, "Movie", 'A & "B"', 2016, datetime(2021, 2, 5)),
]
DOCUMENT = {
    "nb_titres": 4,
    "nb_pays_uniques": 3,
    "repartition_par_type": {"Movie": 2, "nan": 1, "<script>": 1},
    "top_10_pays": {'A & "B"': 2, "Per\xfa": 1, "Chad": 1},
    "titres_par_annee": {"999": 1, "2016": 2},
    "taux_date_added_manquante": 0.25,
}
DOCUMENT_TEXT = json.dumps(DOCUMENT, indent=2, ensure_ascii=False) + "\n"


def test_write_reports_creates_directory_and_overwrites_existing_reports(
    spark, tmp_path
):
    path = tmp_path / "new" / "report.json"
    write_reports(make_df(spark, SCHEMA, []), str(path))
    assert list(json.loads(path.read_text()).values()) == [0, 0, {}, {}, {}, None]

    write_reports(make_df(spark, SCHEMA, TITLES), str(path))
    assert path.read_text(encoding="utf-8") == DOCUMENT_TEXT
    assert sorted(file.name for file in path.parent.iterdir()) == [
        "report.html",
        "report.json",
    ]


def test_html_report_escapes_markup(spark, tmp_path):
    write_reports(make_df(spark, SCHEMA, TITLES), str(tmp_path / "report.json"))
    html = (tmp_path / "report.html").read_text(encoding="utf-8")
    assert (
        "<script>" not in html
        and "&lt;script&gt;" in html
        and "A &amp; &quot;B&quot;" in html
    )
    assert re.findall(r"<dd>(.*?)</dd>", html) == ["4", "3", "25.0%"]
    assert re.findall(r'style="width: (\d+)px"', html) == ["300", "150", "150"]
    assert re.search(r"Written \d\d/\d\d/\d{4} \d\d:\d\d", html)


def test_report_exceeding_fetch_limit_is_written_in_full(spark, tmp_path):
    counts_df = materialize(report.tally(make_df(spark, SCHEMA, TITLES)), "tally")
    write_reports_from_counts(
        counts_df, str(tmp_path / "report.json"), page=False, fetched=3
    )
    assert (tmp_path / "report.json").read_text(encoding="utf-8") == DOCUMENT_TEXT


def test_rejects_json_path_that_collides_with_html_report(spark, tmp_path):
    with pytest.raises(SettingsError):
        write_reports_from_counts(
            report.tally(make_df(spark, SCHEMA, TITLES)), str(tmp_path / "report.html")
        )


def test_count_deltas_invalidate_first_seen_when_first_row_is_deleted(spark):
    changes_df = make_df(
        spark,
        f"{SCHEMA}, sign int",
        [(*TITLES[1], -1), (*TITLES[2], -1), (9, *TITLES[0][1:], 1)],
    )
    updated_df = report.apply_count_deltas(
        report.tally(make_df(spark, SCHEMA, TITLES)), changes_df
    )
    countries_df = updated_df.filter("dimension = 'country'").drop("dimension")
    assert_same_rows(countries_df, [("Per\xfa", 2, 0, 1), ('A & "B"', 1, 0, None)])
    assert ("country", 'A & "B"') not in report.find_unresolved_ties(updated_df)

    insert_df = make_df(spark, f"{SCHEMA}, sign int", [(10, *TITLES[2][1:], 1)])
    assert ("country", 'A & "B"') in report.find_unresolved_ties(
        report.apply_count_deltas(updated_df, insert_df)
    )


def test_first_seen_is_required_only_for_countries_tied_in_top_ten(spark):
    def make_counts_df(unresolved_count: int):
        top_countries = [("country", f"Land {i}", 5, 0, i) for i in range(10)]
        rows = [
            *top_countries,
            ("country", "Peru", unresolved_count, 0, None),
            ("release_year", "2020", 9, 0, None),
        ]
        return make_df(
            spark,
            "dimension string, label string, n bigint, undated bigint, first_seen bigint",
            rows,
        )

    assert [report.find_unresolved_ties(make_counts_df(n)) for n in (4, 5, 6)] == [
        [],
        [("country", "Peru")],
        [],
    ]
