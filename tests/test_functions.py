"""Tests for column-level functions on hand-picked edge cases."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, transform

from tests.support import make_df, create_isolated_session, collect_tuples
from titlemill.functions import csv_text, dates, grades, numbers, text
from titlemill.schemas import MISSING_MARKERS

MARCH_4 = datetime(2021, 3, 4)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a function maps each key of ``cases`` to its value and ``null_cases`` to null."""

    def assert_outputs(column_fn, cases: dict, null_cases=(), session=spark) -> None:
        expected = cases | dict.fromkeys(null_cases)
        df = make_df(session, "value string", [(value,) for value in expected])
        assert (
            dict(
                collect_tuples(
                    df.select("value", column_fn(col("value")).alias("outcome"))
                )
            )
            == expected
        )

    return assert_outputs


def test_parse_long_date_accepts_only_export_format(check):
    valid = {
        "March 4, 2021": MARCH_4,
        "mARCH 04, 2021": MARCH_4,
        "February 29, 2020": datetime(2020, 2, 29),
    }
    invalid = [
        None,
        "",
        " March 4, 2021",
        "March 4, 2021 ",
        "March 4, 2021\n",
        "March  4, 2021",
        "Mar 4, 2021",
        "2021-03-04",
        "March 4, 21",
        "March 004, 2021",
        "March 4, 12021",
        "March 4, 0000",
        "February 29, 2021",
        "April 31, 2021",
    ]
    check(dates.parse_long_date, valid, invalid)


@pytest.mark.parametrize("zone", ["Pacific/Apia", "America/Sao_Paulo"])
def test_parse_long_date_handles_time_zone_and_calendar_gaps(spark, check, zone):
    cases = {
        "December 30, 2011": datetime(2011, 12, 30),
        "November 4, 2018": datetime(2018, 11, 4),
        "October 10, 1582": datetime(1582, 10, 10),
        "January 1, 0001": datetime(1, 1, 1),
    }
    check(
        dates.parse_long_date,
        cases,
        session=create_isolated_session(spark, {"spark.sql.session.timeZone": zone}),
    )


def test_parses_short_iso_and_day_first_dates(check):
    check(
        dates.parse_short_date,
        {"MAR 4, 2021": MARCH_4},
        ["March 4, 2021", "Sept 4, 2021", "Abc 4, 2021"],
    )
    check(
        dates.parse_iso_date,
        {"2021-03-04": MARCH_4},
        ["2021-3-4", "2021-13-01", "2021-03-04 00:00:00", "2021"],
    )
    check(
        dates.parse_day_first_date,
        {"04/03/2021": MARCH_4},
        ["4/3/2021", "03/13/2021", "31/04/2021"],
    )


def test_parse_iso_timestamp_validates_format_and_padding(check):
    valid = {
        " 2021-03-04": MARCH_4,
        "2021-03-04T05:06:07.25  ": datetime(2021, 3, 4, 5, 6, 7, 250_000),
    }
    invalid = [
        "2021-03-04 ",
        "\t2021-03-04",
        "2021",
        "2020-07",
        "2021-03-04 05:06",
        "2021-03-04 24:00:00",
        "2021-02-30",
    ]
    check(dates.parse_iso_timestamp, valid, invalid)


def test_years_must_be_whole_numbers(check):
    valid = {
        "2010": 2010,
        "+2010.0": 2010,
        "\t2e3 ": 2000,
        "1.": 1,
        "-5": -5,
        "999999999999999": 10**15 - 1,
    }
    invalid = [
        None,
        "",
        "2010.5",
        "inf",
        "nan",
        "2,017",
        "2010f",
        "0x10",
        "1e15",
        "1000000000000000",
        "1e999",
        "\xa02010",
    ]
    check(numbers.parse_whole_number, valid, invalid)


@pytest.mark.parametrize("ansi", [True, False])
def test_strict_int_raises_on_32_bit_overflow(spark, ansi):
    years_df = make_df(
        create_isolated_session(spark, {"spark.sql.ansi.enabled": ansi}),
        "year bigint",
        [(2**31,)],
    )
    with pytest.raises(
        PySparkException, match="year is not a 32-bit integer: 2147483648"
    ):
        years_df.select(numbers.strict_int(col("year"), "year")).collect()


def test_grade_boundary_values(check):
    scores_by_grade = {
        "A": ["1", "1.", ".9", " 9e-1\n"],
        "B": ["0.8999999999", "0.8"],
        "C": ["0.79", "+0.7"],
        "D": ["0.69", "0.6"],
        "F": ["0.59", "0", "-0.0", "nan", " -NaN "],
        "Bad score": [
            None,
            "",
            "1.0000001",
            "-0.01",
            "inf",
            "0,8",
            "85%",
            "0.9f",
            "good",
        ],
    }
    check(
        grades.grade,
        {score: grade for grade, scores in scores_by_grade.items() for score in scores},
    )


def test_missing_value_markers_require_exact_match(check):
    non_markers = [" ", " NA", "none", "Null", "N/A N/A"]
    check(
        lambda _: text.null_if_missing_marker("value"),
        dict(zip(non_markers, non_markers)),
        [None, *MISSING_MARKERS],
    )


def test_list_parsing_trims_spaces_and_drops_empty_and_duplicate_entries(check):
    cases = {
        " a b , c,,a b,": ["a b", "c"],
        "a,\tA": ["a", "\tA"],
        " , ": ["Unknown"],
        None: ["Unknown"],
    }
    check(text.entries_or_unknown, cases)


def test_fold_spelling_normalizes_case_whitespace_and_unicode_but_keeps_accents(check):
    cases = {
        "AME\N{COMBINING ACUTE ACCENT}LIE": "am\xe9lie",
        " Red\xa0\t\r\nKite! ": "red kite!",
        "\xa0": "",
    }
    check(text.fold_spelling, cases, [None])


def test_csv_text_splits_on_unquoted_commas_and_newlines(check):
    def parse_csv(value):
        records = transform(csv_text.split_records(value), csv_text.split_fields)
        return transform(records, lambda fields: transform(fields, csv_text.unquote))

    long_value = 'a "b",\n' * 50_000
    cases = {
        "a,b\r\n\r\n,\nc": [["a", "b"], ["", ""], ["c"]],
        '"a,""b""\r\n",c\\': [['a,"b"\r\n', "c\\"]],
        '"a"b"c,5" nail': [['ab"c', '5" nail']],
        '"' + long_value.replace('"', '""') + '"': [[long_value]],
    }
    check(parse_csv, cases)
