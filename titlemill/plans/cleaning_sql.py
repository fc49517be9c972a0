"""DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.cleaning`."""

from titlemill.plans import shared_sql as sql

CLEAN_TITLES = f"SELECT * FROM {sql.CLEANED_EXPORT}"

NORMALIZE_NULLS = f"""
    SELECT seq, {", ".join(f"{sql.null_if_marker(name)} AS {name}" for name in sql.CATALOGUE_COLUMNS.split(", "))} FROM titles_raw"""

CAST_COLUMNS = f"SELECT * FROM {sql.TYPED_EXPORT}"

RUN_SUMMARY = (
    f"""SELECT * EXCLUDE (run) FROM ({sql.summarize_runs("titles_raw", "'all'")})"""
)

DROPPED_ROWS_QUARANTINE = f"""
    SELECT seq, 'no_title' AS reason, CAST(NULL AS BIGINT) AS kept_seq, {sql.CATALOGUE_COLUMNS}
    FROM titles_raw WHERE {sql.null_if_marker("title")} IS NULL
    UNION ALL
    SELECT seq, 'duplicate', min(seq) OVER (PARTITION BY title, {sql.export_date("date_added")}) AS kept_seq,
           {sql.CATALOGUE_COLUMNS}
    FROM titles_raw WHERE title NOT IN {sql.NULL_MARKERS} QUALIFY seq > kept_seq"""

_COMPARED_COLUMNS = (
    "show_id",
    "type",
    "director",
    "country",
    "release_year",
    "rating",
    "listed_in",
    "description",
)

DUPLICATE_CONFLICTS = (
    f"WITH typed AS {sql.TYPED_EXPORT}, kept AS {sql.CLEANED_EXPORT} "
    + " UNION ALL ".join(
        f"""
    SELECT kept.seq AS kept_seq, '{name}' AS column_name, kept.title, count(*) AS group_rows,
           count(*) FILTER (typed.{name} IS DISTINCT FROM kept.{name}) AS differing_rows
    FROM kept JOIN typed ON typed.title = kept.title AND typed.date_added IS NOT DISTINCT FROM kept.date_added
    GROUP BY kept.seq, kept.title HAVING differing_rows > 0"""
        for name in _COMPARED_COLUMNS
    )
)

_FIRST_NON_NULL_EXPRS = ", ".join(
    f"first_value({name} IGNORE NULLS) OVER duplicates AS any_{name}"
    for name in _COMPARED_COLUMNS
)
_FILLED_VALUE_EXPRS = ", ".join(
    f"if(one_work, any_{name}, {name}) AS {name}" for name in _COMPARED_COLUMNS
)
_FILLED_NAME_EXPRS = ", ".join(
    f"CASE WHEN one_work AND kept.{name} IS NULL AND any_{name} IS NOT NULL THEN '{name}' END"
    for name in sorted(_COMPARED_COLUMNS)
)

COMPLETED_TITLES = f"""
    WITH kept AS (
        SELECT *, date_added IS NOT NULL AND title <> 'Untitled' AND trim(title, ' ') <> '' AS one_work,
               {_FIRST_NON_NULL_EXPRS}
        FROM (SELECT * REPLACE (nullif(country, 'Unknown') AS country) FROM {sql.TYPED_EXPORT})
        WINDOW duplicates AS (
            PARTITION BY title, date_added ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
        QUALIFY seq = min(seq) OVER duplicates)
    SELECT * REPLACE (coalesce(country, 'Unknown') AS country)
    FROM (SELECT seq, title, date_added, {_FILLED_VALUE_EXPRS}, concat_ws(',', {_FILLED_NAME_EXPRS}) AS filled_columns FROM kept)"""

PARSE_LOSS_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS row_count, min(seq) AS first_seq
    FROM titles_raw WHERE {name} NOT IN {sql.NULL_MARKERS} AND {parse(name)} IS NULL GROUP BY {name}"""
    for name, parse in (
        ("date_added", sql.export_date),
        ("release_year", sql.whole_number),
    )
)

_LONG_DATE = sql.export_date("bare")
_SHORT_DATE = sql.parse_date_format("bare", r"[a-z]{3} \d\d?, \d{4}", "%b %d, %Y")
_ISO_DATE = sql.parse_date_format("bare", r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
_DAY_FIRST_DATE = sql.parse_date_format("bare", r"\d\d/\d\d/\d{4}", "%d/%m/%Y")

RECOVER_DATES = f"""
    SELECT seq, coalesce({_LONG_DATE}, {_SHORT_DATE}, {_ISO_DATE}, {_DAY_FIRST_DATE}) AS date_added,
           CASE WHEN bare IS NULL THEN 'missing'
                WHEN {_LONG_DATE} IS NOT NULL THEN 'long'
                WHEN {_SHORT_DATE} IS NOT NULL THEN 'short'
                WHEN {_ISO_DATE} IS NOT NULL THEN 'iso'
                WHEN {_DAY_FIRST_DATE} IS NOT NULL THEN 'day_first'
                ELSE 'unreadable' END AS date_form
    FROM (SELECT seq, trim({sql.null_if_marker("date_added")}, ' ') AS bare FROM titles_raw)"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    (WITH cells AS (SELECT {name} AS raw, {sql.null_if_marker(name)} AS cell FROM titles_raw),
          commonest AS (
              SELECT cell, count(*) AS n FROM cells WHERE cell IS NOT NULL GROUP BY cell ORDER BY n DESC, cell LIMIT 1)
     SELECT '{name}' AS column_name, count(*) - count(raw) AS null_rows, count(raw) - count(cell) AS marker_rows,
            avg(CAST(cell IS NULL AS DOUBLE)) AS missing_rate, count(DISTINCT cell) AS distinct_values,
            CAST(max(length(cell)) AS INTEGER) AS max_length,
            (SELECT cell FROM commonest) AS top_value, (SELECT n FROM commonest) AS top_rows
     FROM cells)""" for name in sql.CATALOGUE_COLUMNS.split(", "))
