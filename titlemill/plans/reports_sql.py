"""DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.reports`."""

from titlemill.plans import shared_sql as sql

REPORT_JSON = sql.report_entries(sql.CLEANED_EXPORT)

REPORT_HTML = f"""
    SELECT part AS section, coalesce(card_place, place) AS place, coalesce(card, label) AS label,
           coalesce(CAST(n AS VARCHAR), printf('%.1f%%', rate * 100)) AS shown,
           CASE WHEN part = 'countries' THEN CAST(trunc(n / max(n) OVER (PARTITION BY part) * 300) AS INTEGER) END
               AS bar_px
    FROM ({REPORT_JSON}) JOIN (VALUES
        ('nb_titres', 'cards', 1, 'titles'),
        ('nb_pays_uniques', 'cards', 2, 'countries'),
        ('taux_date_added_manquante', 'cards', 3, 'missing_dates'),
        ('repartition_par_type', 'types', NULL, NULL),
        ('top_10_pays', 'countries', NULL, NULL),
        ('titres_par_annee', 'years', NULL, NULL)) AS page(section, part, card_place, card) USING (section)"""

REPORT_SCALARS = f"""
    SELECT count(*) AS titles, count(DISTINCT country) AS countries,
           avg(CAST(date_added IS NULL AS DOUBLE)) AS missing_date_rate
    FROM {sql.CLEANED_EXPORT}"""

COUNT_BY_TYPE = (
    f"SELECT type, count(*) AS title_count FROM {sql.CLEANED_EXPORT} GROUP BY type"
)

TOP_COUNTRIES = f"SELECT * FROM {sql.top_ten_countries(sql.CLEANED_EXPORT, 'min(seq)')}"

TITLES_BY_YEAR = f"""
    SELECT release_year, count(*) AS title_count FROM {sql.CLEANED_EXPORT}
    WHERE release_year IS NOT NULL GROUP BY release_year"""

EXPORT_DRIFT = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           CAST(sum(stored) AS BIGINT) AS rows_before, CAST(sum(exported) AS BIGINT) AS rows_after,
           count(*) FILTER (stored = 0) AS new_values, count(*) FILTER (exported = 0) AS lost_values,
           sum(gap) / 2 AS shift
    FROM (SELECT *, abs(stored / nullif(sum(stored) OVER (), 0) - exported / nullif(sum(exported) OVER (), 0)) AS gap
          FROM (SELECT count(row_id) AS stored, count(seq) AS exported
                FROM (FROM stored_titles UNION ALL BY NAME FROM {sql.CLEANED_EXPORT}) GROUP BY {name}))
    HAVING count(*) > 0""" for name in ("type", "country", "release_year"))
