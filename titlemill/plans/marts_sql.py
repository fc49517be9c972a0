"""DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.marts`."""

from titlemill.plans import shared_sql as sql

STG_TITLES = r"""
    SELECT show_id, trim(title, ' ') AS title, trim(type, ' ') AS type, trim(country, ' ') AS country,
           CAST(release_year AS INTEGER) AS release_year,
           CASE WHEN regexp_full_match(date_added, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *)?')
                THEN try_cast(trim(date_added, ' ') AS TIMESTAMP) END AS date_added,
           listed_in, description
    FROM title_handover WHERE title IS NOT NULL"""

MART_BY_COUNTRY = sql.build_country_mart(f"({STG_TITLES})")

MART_BY_SINGLE_COUNTRY = f"""
    SELECT country, {sql.MART_AGGREGATES}, sum(1 / entry_count) AS weighted_titles
    FROM (SELECT type, release_year, unnest(countries) AS country, len(countries) AS entry_count
          FROM (SELECT type, release_year, {sql.entries_or_unknown("country")} AS countries FROM stored_titles))
    GROUP BY country"""

MART_BY_GENRE = f"""
    SELECT genre, {sql.MART_AGGREGATES}
    FROM (SELECT type, release_year, unnest({sql.entries_or_unknown("listed_in")}) AS genre FROM stored_titles)
    GROUP BY genre"""

MART_INCREMENTAL_REFRESH = f"""
    SELECT {sql.MART_COUNTRY} AS country, {sql.MART_AGGREGATES}, count(seq) AS batch_rows
    FROM (FROM stored_titles UNION ALL BY NAME FROM {sql.CLEANED_EXPORT}) GROUP BY 1"""
