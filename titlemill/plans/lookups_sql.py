"""DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.lookups`."""

ADHOC_SQL = """
    SELECT release_year // 10 * 10 AS decade, type, count(*) AS title_count, max(date_added) AS last_added
    FROM stored_titles WHERE release_year BETWEEN 1900 AND 2030 GROUP BY decade, type"""

STORED_TABLE_SCAN = "SELECT * FROM stored_titles"

TITLES_OF_YEAR = "SELECT * FROM stored_titles WHERE release_year = 2020"

TITLES_AND_TYPES = "SELECT title, type FROM stored_titles"

RECENT_MOVIES = (
    "SELECT * FROM stored_titles WHERE type = 'Movie' AND release_year >= 2020"
)

COUNTRY_TITLE_COUNT = "SELECT count(*) AS n FROM stored_titles WHERE country = 'Japan'"
