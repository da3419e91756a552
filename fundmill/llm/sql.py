"""DuckDB reference queries for validating the Spark jobs, covering the corpus logic expressible in plain SQL."""

# Count the secrets matching each known pattern, per document.
SECRET_COUNTS_SQL = """
WITH found AS (
    SELECT
        doc_id,
        regexp_extract_all(
            coalesce(text, ''), '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) AS assigned,
        regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') AS hex_runs
    FROM documents
)
SELECT
    doc_id,
    len([x FOR x IN assigned IF length(x) >= 6]) AS n_assign,
    len([x FOR x IN access_keys IF length(x) >= 20]) AS n_access,
    len([x FOR x IN hex_runs IF length(x) >= 24]) AS n_hex
FROM found
"""

# Return each page's host, path and longest matching rule.
URL_RULE_MATCHES_SQL = """
WITH rules (rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), located AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""
