"""DuckDB reference queries for some of the jobs in ``queries``, written for clarity over speed."""

from scholarweave.llm.corpus import WORD
from scholarweave.llm.queries import BLOCKED_PATTERNS, SITES


def _ascii_lower(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _split(text_expr: str) -> str:
    words_expr = f"regexp_extract_all(coalesce({text_expr}, ''), '{WORD}')"
    return (
        f"split AS MATERIALIZED (SELECT doc_id, {words_expr} AS words FROM documents)"
    )


NEAR_DUPLICATES = f"""WITH RECURSIVE {_split(_ascii_lower("text"))},
    shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, unnest(list_transform(
                  range(1, greatest(2, len(words) - 3)),
                  lambda start: array_to_string(words[start:start + 4], ' '))) AS shingle
              FROM split WHERE len(words) > 0)),
    links AS MATERIALIZED (
        SELECT a.doc_id AS src, b.doc_id AS dst FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY src, dst, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM split
        UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
    GROUP BY doc_id, size"""

_PATTERN_REGEX = r"""'(?i)(^|[^a-z0-9]' || if(regexp_matches(pattern, '^[a-z0-9]'), ')', '|)')
    || replace(regexp_escape(pattern), '\*', '.*') || '([^a-z0-9]|$)'"""

URL_VERDICTS = f"""WITH
    sites(site, folder, verdict) AS (VALUES {", ".join(map(repr, SITES))}),
    patterns AS (SELECT unnest({BLOCKED_PATTERNS!r}) AS pattern),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address,
               {_ascii_lower("regexp_extract(address, '^[^/?]*')")} AS host,
               regexp_extract(address, '^[^/?]*([^?]*)', 1) AS path
        FROM pages),
    by_site AS (
        SELECT page_id, site || folder AS rule, verdict FROM parts JOIN sites
        ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, folder)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1),
    by_pattern AS (
        SELECT page_id, min(pattern) AS pattern
        FROM parts ANTI JOIN by_site USING (page_id)
        JOIN patterns ON regexp_matches(address, {_PATTERN_REGEX}) GROUP BY page_id)
    SELECT page_id, host, path, rule,
           coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
    FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)"""
