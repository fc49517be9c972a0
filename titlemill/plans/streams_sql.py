"""DuckDB SQL batch queries that compute the final results of :mod:`titlemill.plans.streams`."""

from titlemill.plans import shared_sql as sql

_DEDUPLICATED_FEED = sql.first_per_key(
    sql.TYPED_FEED, "title, date_added", "exported_at, seq"
)

STREAM_CLEAN_TITLES = (
    f"SELECT seq, exported_at, {sql.CORE_COLUMNS} FROM {_DEDUPLICATED_FEED}"
)

STREAM_UPSERT_LATEST = f"SELECT * FROM {sql.latest_per_show()}"

STREAM_MART_BY_COUNTRY = sql.build_country_mart(sql.latest_per_show())

STREAM_REPORT = sql.report_entries(_DEDUPLICATED_FEED)

STREAM_VALIDATION_FAILURES = sql.failure_cases(
    f"(SELECT DISTINCT * FROM {sql.TYPED_FEED})", "seq, exported_at"
)

STREAM_DAILY_COUNTS = f"""
    SELECT CAST(exported_at AS DATE) AS export_day, count(*) AS records,
           count(*) FILTER ({sql.null_if_marker("title")} IS NULL) AS no_title_records,
           count(*) FILTER (received_at > exported_at + INTERVAL 24 HOUR) AS late_records,
           max(received_at) AS last_received_at
    FROM (SELECT DISTINCT * FROM title_feed) GROUP BY export_day"""

STREAM_GRADE_COUNTS = f"""
    SELECT CAST(entered_at AS DATE) AS entry_day, grade, count(*) AS entries
    FROM {sql.GRADED_ENTRIES} GROUP BY entry_day, grade"""
