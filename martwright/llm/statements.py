"""Reference DuckDB SQL for the URL filtering and exact deduplication jobs, used to validate them on small datasets."""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id, row_number() OVER () AS place,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rules.host || rules.path) DESC) = 1
"""

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""
