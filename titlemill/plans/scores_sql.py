"""DuckDB SQL equivalents of the queries in :mod:`titlemill.plans.scores`."""

from titlemill.plans import shared_sql as sql

SCORE_BAND = f"SELECT entry_id, show_id, score, grade FROM {sql.GRADED_ENTRIES}"

SCORE_BAND_COUNTS = f"""
    SELECT grade, count(entry_id) AS entries, entries / nullif(sum(count(entry_id)) OVER (), 0) AS share
    FROM (SELECT unnest(['A', 'B', 'C', 'D', 'F', 'Bad score']) AS grade) LEFT JOIN {sql.GRADED_ENTRIES} USING (grade)
    GROUP BY grade"""

GRADES_BY_COUNTRY = f"""
    SELECT country, count(*) AS entries,
           count(*) FILTER (grade = 'A') AS a_count, count(*) FILTER (grade = 'B') AS b_count,
           count(*) FILTER (grade = 'C') AS c_count, count(*) FILTER (grade = 'D') AS d_count,
           count(*) FILTER (grade = 'F') AS f_count, count(*) FILTER (grade = 'Bad score') AS bad_count,
           avg(valid_score) AS mean_score
    FROM {sql.GRADED_ENTRIES} LEFT JOIN {sql.first_per_key("stored_titles", "show_id", "row_id DESC")} USING (show_id)
    GROUP BY country"""

ORPHAN_SCORES = """
    SELECT show_id, count(DISTINCT entry_id) AS entries,
           min(entered_at) AS first_entered_at, max(entered_at) AS last_entered_at
    FROM score_entries ANTI JOIN stored_titles USING (show_id) WHERE show_id IS NOT NULL GROUP BY show_id"""
