"""DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.analytics`."""

from titlemill.plans import shared_sql as sql

STORED_TOP_COUNTRIES = (
    f"SELECT * FROM {sql.top_ten_countries('stored_titles', 'country')}"
)

TOP_COUNTRIES_PER_YEAR = """
    SELECT release_year,
           CAST(row_number() OVER (PARTITION BY release_year ORDER BY count(*) DESC, country) AS INTEGER) AS place,
           country, count(*) AS title_count, count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS share
    FROM stored_titles WHERE release_year IS NOT NULL GROUP BY release_year, country QUALIFY place <= 10"""

TOP_GENRES_PER_COUNTRY = f"""
    SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, genre) AS INTEGER) AS place,
           genre, count(*) AS title_count
    FROM (SELECT country, unnest({sql.entries_or_unknown("listed_in")}) AS genre
          FROM (SELECT unnest({sql.entries_or_unknown("country")}) AS country, listed_in FROM stored_titles))
    GROUP BY country, genre QUALIFY place <= 3"""

CATALOG_CUBE = """
    SELECT ['type,country,release_year', 'type,country', 'type,release_year', 'type',
            'country,release_year', 'country', 'release_year', 'all'][grouping(type, country, release_year) + 1]
               AS grouped_by,
           type, country, release_year, count(*) AS title_count, count(DISTINCT title) AS distinct_titles,
           avg(CAST(date_added IS NULL AS DOUBLE)) AS missing_date_rate
    FROM stored_titles GROUP BY CUBE (type, country, release_year) HAVING count(*) > 0"""

RELEASE_TO_ADDED_LAG = """
    SELECT added_year, type, count(*) AS title_count, avg(age) AS mean_lag, CAST(median(age) AS DOUBLE) AS median_lag,
           max(age) AS max_lag, avg(CAST(age <= 1 AS DOUBLE)) AS fresh_share
    FROM (SELECT CAST(year(date_added) AS INTEGER) AS added_year, type, year(date_added) - release_year AS age
          FROM stored_titles WHERE date_added IS NOT NULL AND release_year BETWEEN 1900 AND 2030)
    GROUP BY added_year, type"""

CATALOG_GROWTH_BY_MONTH = f"""
    WITH dated AS (
             SELECT CAST(date_trunc('month', date_added) AS DATE) AS month_start, title, trim(type, ' ') AS type
             FROM {sql.DEDUPLICATED_STORED} WHERE date_added IS NOT NULL),
         calendar AS (
             SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
                 AS month_start
             FROM dated)
    SELECT month_start, count(title) AS added_titles, count(*) FILTER (type = 'Movie') AS added_movies,
           count(*) FILTER (type = 'TV Show') AS added_tv_shows,
           CAST(sum(count(title)) OVER (ORDER BY month_start) AS BIGINT) AS total_titles
    FROM calendar LEFT JOIN dated USING (month_start) GROUP BY month_start"""

COPRODUCTION_PAIRS = f"""
    WITH credits AS (
        SELECT *, count(*) OVER (PARTITION BY country) AS titles
        FROM (SELECT row_id, unnest({sql.entries("country")}) AS country FROM stored_titles)
        WHERE country <> 'Unknown')
    SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_titles,
           count(*) / (a.titles + b.titles - count(*)) AS overlap
    FROM credits AS a JOIN credits AS b ON a.row_id = b.row_id AND a.country < b.country
    GROUP BY a.country, b.country, a.titles, b.titles"""
