"""DuckDB reference SQL used in tests, for the named queries that can be fully expressed in SQL."""

URL_VERDICTS = """
WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT *, (
        SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path))
        FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ) AS best
    FROM parsed p
)
SELECT page_id, host, path, best.rule AS rule, coalesce(best.verdict, 'allow') AS verdict FROM judged
"""
