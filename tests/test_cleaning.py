"""Tests for cleaning and validation, using inputs small enough to verify by hand."""

from datetime import datetime

import pytest

from tests.support import assert_same_rows, make_df
from titlemill.errors import MissingColumnsError
from titlemill.operators import cleaning, validation

DAY = "March 4, 2021"


def export(spark, *rows: dict):
    return make_df(
        spark, "titles_raw", [{"seq": seq, **row} for seq, row in enumerate(rows, 1)]
    )


def test_casts_columns_without_trimming(spark):
    row = {
        "title": " Harbour",
        "type": "null",
        "country": "NA",
        "date_added": DAY,
        "release_year": "2010.0",
    }
    cleaned_df = cleaning.clean(export(spark, row)).select(*row)
    assert [dtype for _, dtype in cleaned_df.dtypes] == [
        "string",
        "string",
        "string",
        "timestamp_ntz",
        "bigint",
    ]
    assert_same_rows(
        cleaned_df, [(" Harbour", None, "Unknown", datetime(2021, 3, 4), 2010)]
    )


def test_drops_missing_titles_but_keeps_whitespace_titles(spark):
    raw_df = export(spark, *({"title": title} for title in (None, "", "N/A", " ")))
    assert_same_rows(cleaning.clean(raw_df).select("title"), [(" ",)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_keeps_first_row_regardless_of_partitioning(spark, partitions):
    keys = [
        ("Kite", DAY),
        ("Kite", "MARCH 04, 2021"),
        ("kite", DAY),
        ("Kite", "soon"),
        ("Kite", None),
        ("Kite", "?"),
    ]
    raw_df = export(
        spark, *({"title": title, "date_added": day} for title, day in keys * 5)
    )
    shuffled_df = raw_df.orderBy("seq", ascending=False).repartition(partitions)
    assert_same_rows(cleaning.clean(shuffled_df).select("seq"), [(1,), (3,), (4,)])


def test_parses_only_configured_date_formats(spark):
    raw_df = export(
        spark,
        *(
            {"title": "Kite", "date_added": day}
            for day in ("2021-03-04", DAY, "04/03/2021")
        )
    )
    cleaned_df = cleaning.clean(raw_df, date_forms=["long", "iso"])
    assert_same_rows(
        cleaned_df.select("seq", "date_added"), [(1, datetime(2021, 3, 4)), (3, None)]
    )


def test_cleaning_is_idempotent(spark):
    cleaned_df = cleaning.clean(
        export(spark, {"title": "Kite", "date_added": DAY, "release_year": "1850"})
    )
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)


def test_preserves_extra_columns_with_special_characters_in_names(spark):
    raw_df = export(spark, {"title": "Kite", "rating": "NA", "director": "Ana Vale"})
    renamed_df = raw_df.withColumnsRenamed(
        {"rating": "run.time", "director": "a `cast`"}
    )
    (row,) = cleaning.clean(renamed_df).collect()
    assert (row["run.time"], row["a `cast`"]) == (None, "Ana Vale")


def test_error_lists_missing_columns_in_order(spark):
    with pytest.raises(MissingColumnsError, match="country, date_added, release_year$"):
        cleaning.clean(export(spark).select("type", "title"))


def test_fills_nulls_from_first_non_null_duplicate(spark):
    dated = {"title": "Kite", "date_added": DAY}
    undated = {"title": "Kite"}
    raw_df = export(
        spark,
        dated | {"type": "Movie"},
        dated | {"type": "TV Show", "country": "Peru"},
        dated | {"country": "Chad", "release_year": "2020"},
        undated,
        undated | {"country": "Fiji"},
    )
    assert_same_rows(
        cleaning.clean_and_fill_nulls(raw_df).select(
            "seq", "type", "country", "release_year", "filled_columns"
        ),
        [
            (1, "Movie", "Peru", 2020, "country,release_year"),
            (4, None, "Unknown", None, ""),
        ],
    )


def test_validation_reports_and_logs_all_failures(spark, caplog):
    raw_df = export(
        spark,
        {"title": "Kite", "type": "movie", "release_year": "1899"},
        {"title": "Sea", "type": "Movie", "release_year": "2030"},
        {"title": "Harbour"},
    )
    failures = validation.validate(cleaning.clean(raw_df), keep=["seq"]).cases
    assert_same_rows(
        failures,
        [
            (1, "type", "accepted_values", "movie"),
            (1, "release_year", "in_range", "1899"),
        ],
    )
    assert [record.levelname for record in caplog.records] == ["WARNING", "WARNING"]
    assert "1 rows fail accepted_values on type" in caplog.text
    assert "1 rows fail in_range on release_year" in caplog.text


def test_validation_reports_type_mismatches_without_casting(spark, caplog):
    raw_df = export(spark, {"title": "Kite", "country": "Peru", "release_year": "soon"})
    assert validation.validate(raw_df, ["seq"]).total == 2
    assert "release_year is string, expected bigint" in caplog.text
    assert validation.validate(raw_df.select("seq"), ["seq"]).total == 5
