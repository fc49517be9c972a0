"""DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.feed`."""

from titlemill.plans import shared_sql as sql

_EXPORT_DAY = "CAST(exported_at AS DATE)"


def _clean_by_day(condition: str = "true") -> str:
    subquery = f"(SELECT {_EXPORT_DAY} AS export_day, seq, {sql.CORE_COLUMNS} FROM {sql.TYPED_FEED} WHERE {condition})"
    return sql.first_per_key(subquery, "export_day, title, date_added", "seq")


DAILY_APPEND_RUNS = f"""
    SELECT {sql.CATALOGUE_COLUMNS} FROM (FROM stored_titles UNION ALL BY NAME FROM {_clean_by_day()})"""

_LOADED_CONDITION = f"CAST(received_at AS DATE) <= {_EXPORT_DAY} OR {_EXPORT_DAY} BETWEEN DATE '2025-01-13' AND DATE '2025-02-02'"

DAILY_BACKFILL = f"SELECT * FROM {_clean_by_day(_LOADED_CONDITION)}"

BACKFILL_IMPACT = f"""
    SELECT rerun.export_day, count(*) AS cleaned_rows, count(*) - count(loaded.seq) AS added_rows,
           count(*) FILTER (loaded.seq <> rerun.seq) AS displaced_rows, max(received_at) AS settled_at
    FROM {_clean_by_day()} AS rerun
    JOIN (SELECT DISTINCT seq, received_at FROM title_feed) AS arrivals ON arrivals.seq = rerun.seq
    LEFT JOIN {_clean_by_day(f"CAST(received_at AS DATE) <= {_EXPORT_DAY}")} AS loaded
        ON loaded.export_day = rerun.export_day AND loaded.title = rerun.title
        AND loaded.date_added IS NOT DISTINCT FROM rerun.date_added
    GROUP BY rerun.export_day"""

DAILY_RUN_LEDGER = f"SELECT run AS export_day, * EXCLUDE (run) FROM ({sql.summarize_runs('title_feed', _EXPORT_DAY)})"

DAILY_VOLUME_ALERTS = f"""
    WITH calendar AS (
             SELECT CAST(unnest(generate_series(min({_EXPORT_DAY}), max({_EXPORT_DAY}), INTERVAL 1 DAY)) AS DATE) AS export_day
             FROM title_feed),
         volumes AS (
             SELECT export_day, count(DISTINCT seq) AS records
             FROM calendar LEFT JOIN title_feed ON {_EXPORT_DAY} = export_day GROUP BY export_day)
    SELECT *, CASE WHEN count(*) OVER last_week = 7 THEN avg(records) OVER last_week END AS baseline,
           CASE WHEN records = 0 THEN 'missing' WHEN baseline IS NULL THEN 'no_baseline'
                WHEN records < baseline / 2 THEN 'low' WHEN records > baseline * 2 THEN 'high' ELSE 'ok' END AS status
    FROM volumes WINDOW last_week AS (ORDER BY export_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

TITLE_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM (SELECT DISTINCT * FROM {sql.TYPED_FEED} WHERE show_id IS NOT NULL)
        WINDOW timeline AS (PARTITION BY show_id ORDER BY exported_at, seq)
        QUALIFY {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER timeline" for name in sql.CORE_COLUMNS.split(", "))})
    SELECT {sql.CORE_COLUMNS}, row_number() OVER versions AS version_no, exported_at AS valid_from,
           lead(exported_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
    FROM starts WINDOW versions AS (PARTITION BY show_id ORDER BY exported_at, seq)"""

CATALOG_AS_OF = "SELECT * FROM " + sql.latest_per_show(
    "received_at < TIMESTAMP '2025-02-01'"
)
