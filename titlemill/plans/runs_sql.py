"""DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.runs`."""

from titlemill.plans import shared_sql as sql
from titlemill.plans.cleaning_sql import RECOVER_DATES

_APPENDED_ROWS = f"(FROM stored_titles UNION ALL BY NAME FROM {sql.CLEANED_EXPORT})"

BATCH_JOB_REPLACE = f"SELECT {sql.CATALOGUE_COLUMNS} FROM {sql.CLEANED_EXPORT}"

BATCH_JOB_APPEND = f"""
    SELECT 'batch' AS scope, * FROM {sql.top_ten_countries(sql.CLEANED_EXPORT, "min(seq)")}
    UNION ALL
    SELECT 'store', * FROM {sql.top_ten_countries(_APPENDED_ROWS, "country")}"""

BATCH_JOB_EXAMPLES = f"""
    SELECT count(*) FILTER (release_year = 2020) AS year_2020_rows, count(*) AS title_type_rows,
           count(*) FILTER (type = 'Movie' AND release_year >= 2020) AS recent_movie_rows,
           count(*) FILTER (country = 'Japan') AS japan_rows
    FROM {sql.CLEANED_EXPORT}"""

DAILY_JOB = f"""
    SELECT raw_rows, cleaned_rows, raw_rows - cleaned_rows AS dropped_rows,
           cleaned_rows AS stored_rows, cleaned_rows AS reported_titles
    FROM (SELECT (SELECT count(*) FROM titles_raw) AS raw_rows, count(*) AS cleaned_rows FROM {sql.CLEANED_EXPORT})"""

DAILY_JOB_RESTART = f"SELECT {sql.CATALOGUE_COLUMNS} FROM {_APPENDED_ROWS}"

MODEL_BUILD_JOB = sql.build_country_mart(
    f"(SELECT * REPLACE (CAST(release_year AS INTEGER) AS release_year) FROM {sql.CLEANED_EXPORT})"
)

MODEL_REOPEN_JOB = f"""
    SELECT country, coalesce(seed_rows, 0) AS seed_rows, coalesce(staged_rows, 0) AS staged_rows,
           coalesce(title_count, 0) AS mart_rows
    FROM (SELECT {sql.MART_COUNTRY} AS country, count(*) AS seed_rows, count(title) AS staged_rows
          FROM title_handover GROUP BY 1)
    FULL JOIN ({MODEL_BUILD_JOB}) USING (country)"""

DATE_LOSS_WARNING = f"""
    SELECT date_form, count(*) AS row_count, count(*) FILTER (given AND parsed IS NULL) AS lost_dates,
           count(*) FILTER (dropped) AS dropped_rows, count(*) FILTER (dropped AND would_stay) AS recoverable_rows
    FROM (
        SELECT date_form, raw.date_added NOT IN {sql.NULL_MARKERS} AS given, {sql.export_date("raw.date_added")} AS parsed,
               seq > min(seq) OVER (PARTITION BY title, parsed) AS dropped,
               seq = min(seq) OVER (PARTITION BY title, recovered.date_added) AS would_stay
        FROM titles_raw AS raw JOIN ({RECOVER_DATES}) AS recovered USING (seq) WHERE title NOT IN {sql.NULL_MARKERS})
    GROUP BY date_form"""
