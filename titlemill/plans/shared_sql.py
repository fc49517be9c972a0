"""DuckDB SQL fragments shared by the ``_sql`` modules.

The rules are reimplemented without importing the Spark code, so its bugs aren't reproduced in the reference results.
"""

# Strings that represent a missing value in an export.
NULL_MARKERS = """(
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
    '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""

CATALOGUE_COLUMNS = "show_id, type, title, director, country, date_added, release_year, rating, listed_in, description"
CORE_COLUMNS = (
    "show_id, type, title, country, date_added, release_year, listed_in, description"
)

MONTH_NAMES = "January|February|March|April|May|June|July|August|September|October|November|December"
WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def null_if_marker(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {NULL_MARKERS} THEN {text} END"


def parse_date_format(text: str, pattern: str, date_format: str) -> str:
    parsed_date = f"try_strptime({text}, '{date_format}')"
    return f"CASE WHEN regexp_full_match({text}, '(?i){pattern}') AND year({parsed_date}) > 0 THEN {parsed_date} END"


def export_date(text: str) -> str:
    return parse_date_format(text, rf"({MONTH_NAMES}) \d\d?, \d{{4}}", "%B %d, %Y")


def number(text: str) -> str:
    pattern = rf"{WHITESPACE_PATTERN}([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){WHITESPACE_PATTERN}"
    return f"try_cast(regexp_extract({text}, '^{pattern}$', 1) AS DOUBLE)"


def whole_number(text: str) -> str:
    value = number(text)
    return f"CASE WHEN {value} = floor({value}) AND abs({value}) < 1e15 THEN try_cast({value} AS BIGINT) END"


def entries(text: str) -> str:
    trimmed = f"list_transform(string_split(coalesce({text}, ''), ','), lambda entry: trim(entry, ' '))"
    return f"list_distinct(list_filter({trimmed}, lambda entry: entry <> ''))"


def entries_or_unknown(text: str) -> str:
    return (
        f"CASE WHEN len({entries(text)}) > 0 THEN {entries(text)} ELSE ['Unknown'] END"
    )


def first_per_key(relation: str, key: str, order_by: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def _apply_row_rules(table: str, *text_columns: str) -> str:
    return f"""(
        SELECT * REPLACE (
            {", ".join(f"{null_if_marker(name)} AS {name}" for name in text_columns)},
            coalesce({null_if_marker("country")}, 'Unknown') AS country,
            {export_date("date_added")} AS date_added,
            {whole_number("release_year")} AS release_year)
        FROM {table} WHERE title NOT IN {NULL_MARKERS})"""


TYPED_EXPORT = _apply_row_rules(
    "titles_raw", "show_id", "type", "director", "rating", "listed_in", "description"
)
TYPED_FEED = _apply_row_rules(
    "title_feed", "show_id", "type", "listed_in", "description"
)
CLEANED_EXPORT = first_per_key(TYPED_EXPORT, "title, date_added", "seq")
DEDUPLICATED_STORED = first_per_key("stored_titles", "title, date_added", "row_id")


def latest_per_show(condition: str = "true") -> str:
    records = f"(SELECT seq, exported_at, {CORE_COLUMNS} FROM {TYPED_FEED} WHERE show_id IS NOT NULL AND {condition})"
    return first_per_key(records, "show_id", "exported_at DESC, seq DESC")


MART_COUNTRY = "coalesce(nullif(trim(country, ' '), ''), 'Unknown')"
MART_AGGREGATES = """
    count(*) AS title_count,
    count(*) FILTER (trim(type, ' ') = 'Movie') AS movie_count,
    count(*) FILTER (trim(type, ' ') = 'TV Show') AS tv_show_count,
    min(release_year) AS min_release_year,
    max(release_year) AS max_release_year"""


def build_country_mart(relation: str) -> str:
    return f"SELECT {MART_COUNTRY} AS country, {MART_AGGREGATES} FROM {relation} GROUP BY 1"


def top_ten_countries(relation: str, tiebreaker: str) -> str:
    return f"""(
        SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {tiebreaker}) AS INTEGER) AS place,
               country, count(*) AS title_count
        FROM {relation} GROUP BY country QUALIFY place <= 10)"""


def failure_cases(relation: str, passthrough_columns: str) -> str:
    return f"""
        WITH checked AS {relation}
        SELECT {passthrough_columns}, 'type' AS column_name, 'accepted_values' AS check_name, type AS failure_case
        FROM checked WHERE type NOT IN ('Movie', 'TV Show')
        UNION ALL
        SELECT {passthrough_columns}, 'release_year', 'in_range', CAST(release_year AS VARCHAR)
        FROM checked WHERE release_year NOT BETWEEN 1900 AND 2030"""


def report_entries(relation: str) -> str:
    return f"""
        WITH titles AS {relation}
        SELECT section, CAST(place AS INTEGER) AS place, label, n, rate FROM (
            SELECT 'nb_titres' AS section, 1 AS place, NULL AS label, count(*) AS n, NULL AS rate FROM titles
            UNION ALL
            SELECT 'nb_pays_uniques', 1, NULL, count(DISTINCT country), NULL FROM titles
            UNION ALL
            SELECT 'taux_date_added_manquante', 1, NULL, NULL, avg(CAST(date_added IS NULL AS DOUBLE)) FROM titles
            UNION ALL
            SELECT 'repartition_par_type', row_number() OVER (ORDER BY count(*) DESC, min(seq)),
                   coalesce(type, 'nan'), count(*), NULL
            FROM titles GROUP BY type
            UNION ALL
            SELECT 'top_10_pays', place, country, title_count, NULL FROM {top_ten_countries("titles", "min(seq)")}
            UNION ALL
            SELECT 'titres_par_annee', row_number() OVER (ORDER BY release_year),
                   CAST(release_year AS VARCHAR), count(*), NULL
            FROM titles WHERE release_year IS NOT NULL GROUP BY release_year)"""


def summarize_runs(relation: str, run_key: str) -> str:
    return f"""
        SELECT {run_key} AS run, count(*) AS raw_rows,
               count(*) FILTER (NOT titled) AS no_title_rows,
               count(*) FILTER (titled AND NOT leads) AS duplicate_rows,
               count(*) FILTER (titled AND leads) AS cleaned_rows,
               count(*) FILTER (titled AND leads AND invalid) AS invalid_rows,
               avg(CAST(parsed IS NULL AS DOUBLE)) FILTER (titled AND leads) AS missing_date_rate
        FROM (
            SELECT *, {null_if_marker("title")} IS NOT NULL AS titled, {export_date("date_added")} AS parsed,
                   row_number() OVER (PARTITION BY {run_key}, title, parsed ORDER BY seq) = 1 AS leads,
                   {null_if_marker("type")} NOT IN ('Movie', 'TV Show')
                       OR {whole_number("release_year")} NOT BETWEEN 1900 AND 2030 AS invalid
            FROM {relation})
        GROUP BY ALL"""


GRADED_ENTRIES = f"""(
    SELECT *, CASE WHEN {number("score")} BETWEEN 0 AND 1 THEN {number("score")} END AS valid_score,
           CASE WHEN valid_score >= 0.9 THEN 'A' WHEN valid_score >= 0.8 THEN 'B'
                WHEN valid_score >= 0.7 THEN 'C' WHEN valid_score >= 0.6 THEN 'D'
                WHEN valid_score IS NOT NULL OR regexp_full_match(score, '(?i){WHITESPACE_PATTERN}[+-]?nan{WHITESPACE_PATTERN}') THEN 'F'
                ELSE 'Bad score' END AS grade
    FROM (SELECT DISTINCT * FROM score_entries))"""
