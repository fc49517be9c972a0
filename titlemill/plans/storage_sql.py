"""DuckDB SQL equivalents of the queries in :mod:`titlemill.plans.storage`."""

from titlemill.plans import shared_sql as sql

_TEXT_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "country",
    "rating",
    "listed_in",
    "description",
)

CLEANED_CSV_ROUNDTRIP = f"""
    SELECT * REPLACE ({", ".join(f"{sql.null_if_marker(name)} AS {name}" for name in _TEXT_COLUMNS)}) FROM stored_titles"""

TABLE_WRITE_MODES = f"""
    SELECT write_mode, table_existed, outcome,
           stored * (SELECT count(*) FROM stored_titles) + batch * (SELECT count(*) FROM {sql.CLEANED_EXPORT})
               AS rows_after
    FROM (VALUES
        ('replace', true, 'written', 0, 1), ('replace', false, 'written', 0, 1),
        ('append', true, 'written', 1, 1), ('append', false, 'written', 0, 1),
        ('fail', true, 'table_exists', 1, 0), ('fail', false, 'written', 0, 1),
        ('merge', true, 'bad_mode', 1, 0), ('merge', false, 'bad_mode', NULL, NULL)
    ) AS attempts(write_mode, table_existed, outcome, stored, batch)"""

APPEND_NEW_TITLES = f"""
    SELECT 'stored' AS origin, row_id AS source_id, {sql.CATALOGUE_COLUMNS} FROM stored_titles
    UNION ALL
    SELECT 'export', seq, {sql.CATALOGUE_COLUMNS} FROM {sql.CLEANED_EXPORT} AS batch
    WHERE NOT EXISTS (
        FROM stored_titles AS s WHERE s.title = batch.title AND s.date_added IS NOT DISTINCT FROM batch.date_added)"""

_FEED_COLUMNS = sql.CORE_COLUMNS.split(", ")

UPSERT_TITLES = f"""
    SELECT {sql.CATALOGUE_COLUMNS}, outcome FROM (
        SELECT {", ".join(f"if(f.show_id IS NULL, s.{name}, f.{name}) AS {name}" for name in _FEED_COLUMNS)},
               s.director, s.rating,
               CASE WHEN s.show_id IS NULL THEN 'inserted' WHEN f.show_id IS NULL THEN 'kept'
                    WHEN {" OR ".join(f"s.{name} IS DISTINCT FROM f.{name}" for name in _FEED_COLUMNS)} THEN 'updated'
                    ELSE 'kept' END AS outcome
        FROM {sql.first_per_key("(FROM stored_titles WHERE show_id IS NOT NULL)", "show_id", "row_id DESC")} AS s
        FULL JOIN {sql.latest_per_show()} AS f ON s.show_id = f.show_id)"""

COMPACT_STORE = """
    SELECT *, count(*) OVER repeats AS copies FROM stored_titles
    WINDOW repeats AS (PARTITION BY title, date_added) QUALIFY row_id = min(row_id) OVER repeats"""

_COMPARED_COLUMNS = (
    "country",
    "description",
    "director",
    "listed_in",
    "rating",
    "release_year",
    "show_id",
    "type",
)
_CHANGED_NAME_EXPRS = ", ".join(
    f"CASE WHEN e.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)

EXPORT_STORE_DIFF = f"""
    SELECT coalesce(e.title, s.title) AS title, coalesce(e.date_added, s.date_added) AS date_added,
           CASE WHEN row_id IS NULL THEN 'added' WHEN seq IS NULL THEN 'removed' ELSE 'changed' END AS change,
           seq, row_id, CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_NAME_EXPRS}) END AS changed_columns
    FROM {sql.CLEANED_EXPORT} AS e FULL JOIN {sql.DEDUPLICATED_STORED} AS s
        ON e.title = s.title AND e.date_added IS NOT DISTINCT FROM s.date_added
    WHERE changed_columns IS DISTINCT FROM ''"""
