"""DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.quality`."""

from titlemill.plans import shared_sql as sql
from titlemill.plans.marts_sql import MART_BY_COUNTRY, STG_TITLES

_INVALID_TYPE_CONDITION = "type NOT IN ('Movie', 'TV Show')"

VALIDATION_FAILURE_CASES = sql.failure_cases(sql.CLEANED_EXPORT, "seq")

VALIDATION_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{check}' AS check_name, count(*) AS checked_rows,
           count(*) FILTER ({failure_condition}) AS failing_rows, count(DISTINCT {name}) FILTER ({failure_condition}) AS failing_values,
           failing_rows / nullif(checked_rows, 0) AS failure_rate
    FROM title_handover"""
    for name, check, failure_condition in (
        ("title", "not_null", "title IS NULL"),
        ("country", "not_null", "country IS NULL"),
        ("type", "accepted_values", _INVALID_TYPE_CONDITION),
        ("release_year", "in_range", "release_year NOT BETWEEN 1900 AND 2030"),
    )
)

UNACCEPTED_TYPES = f"SELECT type, count(*) AS row_count FROM title_handover WHERE {_INVALID_TYPE_CONDITION} GROUP BY type"

MODEL_DATA_TESTS = (
    f"WITH staging AS ({STG_TITLES}), mart AS ({MART_BY_COUNTRY}) "
    + " UNION ALL ".join(
        f"""
    SELECT '{model}' AS model, '{name}' AS column_name, '{test}' AS test_name,
           count(*) AS failures, count(*) = 0 AS passed
    FROM ({failure_query})"""
        for model, name, test, failure_query in (
            ("seed", "title", "not_null", "FROM title_handover WHERE title IS NULL"),
            ("seed", "type", "accepted_values", UNACCEPTED_TYPES),
            ("staging", "title", "not_null", "FROM staging WHERE title IS NULL"),
            (
                "staging",
                "release_year",
                "not_null",
                "FROM staging WHERE release_year IS NULL",
            ),
            ("mart", "country", "not_null", "FROM mart WHERE country IS NULL"),
            (
                "mart",
                "country",
                "unique",
                "SELECT country FROM mart GROUP BY country HAVING count(country) > 1",
            ),
        )
    )
)

MODEL_TEST_FAILURES = " UNION ALL ".join(
    f"SELECT '{test}' AS test_name, show_id, title, type, release_year FROM title_handover WHERE {failure_condition}"
    for test, failure_condition in (
        ("seed_title_not_null", "title IS NULL"),
        ("seed_type_accepted_values", _INVALID_TYPE_CONDITION),
        ("staging_release_year_not_null", "title IS NOT NULL AND release_year IS NULL"),
    )
)

REPEATED_SHOW_IDS = """
    SELECT show_id, count(*) AS row_count, count(DISTINCT title) AS distinct_titles,
           min(row_id) AS first_row_id, max(row_id) AS last_row_id
    FROM stored_titles GROUP BY show_id HAVING count(show_id) > 1"""

REPORT_MART_RECONCILIATION = f"""
    SELECT merged AS country, count(*) AS mart_rows, count(*) FILTER (spelling = merged) AS report_rows,
           mart_rows - report_rows AS gap, count(DISTINCT spelling) AS spellings
    FROM (SELECT country AS spelling, {sql.MART_COUNTRY} AS merged FROM stored_titles)
    GROUP BY merged HAVING gap > 0"""
