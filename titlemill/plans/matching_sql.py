"""Brute-force DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.matching`."""

TITLE_SPELLING_VARIANTS = r"""
    SELECT folded_title, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS row_count,
           first(title ORDER BY n DESC, first_row) AS usual_title
    FROM (SELECT title, count(*) AS n, min(row_id) AS first_row,
                 trim(regexp_replace(lower(nfc_normalize(title)), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ') AS folded_title
          FROM stored_titles GROUP BY title)
    WHERE folded_title <> '' GROUP BY folded_title HAVING count(*) > 1"""

# DuckDB's built-in edit distance counts bytes, so match titles using a wildcard for one code point instead.
TITLE_TYPO_PAIRS = """
    WITH places AS (
             SELECT release_year, title, count(*) AS n, unnest(range(length(title) + 1)) AS place
             FROM stored_titles WHERE release_year IS NOT NULL AND length(title) >= 5 GROUP BY release_year, title),
         patterns AS (
             SELECT *, left(title, place) AS head, unnest([substr(title, place + 1), substr(title, place + 2)]) AS tail
             FROM places)
    SELECT DISTINCT release_year, a.title AS title_a, b.title AS title_b, a.n AS rows_a, b.n AS rows_b
    FROM patterns AS a JOIN patterns AS b USING (release_year, head, tail) WHERE a.title < b.title"""

TITLE_IDENTITY_GROUPS = """
    WITH RECURSIVE
        spokes AS (
            SELECT row_id, min(row_id) OVER (PARTITION BY show_id) AS hub FROM stored_titles WHERE show_id IS NOT NULL
            UNION
            SELECT row_id, min(row_id) OVER (PARTITION BY title, release_year) FROM stored_titles
            WHERE release_year IS NOT NULL AND title <> 'Untitled' AND trim(title, ' ') <> ''),
        links AS (SELECT row_id AS a, hub AS b FROM spokes UNION SELECT hub, row_id FROM spokes),
        reached(row_id, origin) AS (
            SELECT row_id, row_id FROM stored_titles
            UNION
            SELECT b, origin FROM reached JOIN links ON a = row_id WHERE origin < b)
    SELECT row_id, group_id, count(*) OVER members AS group_rows, count(DISTINCT show_id) OVER members AS group_show_ids
    FROM (SELECT row_id, min(origin) AS group_id FROM reached GROUP BY row_id) JOIN stored_titles USING (row_id)
    WINDOW members AS (PARTITION BY group_id)"""
