"""SQL fragments shared by the reference queries. They favour readability over speed."""

from __future__ import annotations

from datetime import date

from scholarweave.queries import defaults


def build_statement(*parts: str) -> str:
    """Build a query from common table expressions (CTEs) followed by a final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def before_day(column: str, day: date) -> str:
    """Build a predicate that is true if ``column`` is null or before the given UTC day."""
    return f"({column} IS NULL OR {column} < TIMESTAMPTZ '{day} 00:00:00+00')"


def links(name: str = "links", condition: str = "true") -> str:
    """Build a CTE of the distinct authorships whose author and article both exist."""
    return f"""{name} AS MATERIALIZED (
        SELECT DISTINCT author_id, article_id FROM authorships
        WHERE author_id IN (SELECT id FROM authors) AND article_id IN (SELECT id FROM articles)
          AND {condition})"""


def edges(name: str, member: str, group: str, source: str = "links") -> str:
    """Build a CTE of ``(src, dst, weight)`` edges between members that share a group."""
    return f"""{name} AS MATERIALIZED (
        SELECT a.{member} AS src, b.{member} AS dst, count(*) AS weight
        FROM {source} a JOIN {source} b ON a.{group} = b.{group} AND a.{member} <> b.{member}
        GROUP BY ALL)"""


def components(name: str, vertices: str, edge_table: str) -> str:
    """Build a connected components CTE, ``(id, component)``, using minimum-id propagation."""
    return f"""{name}(id, component) USING KEY (id) AS (
        SELECT id, id FROM {vertices}
        UNION ALL
        SELECT e.dst, min(news.component)
        FROM {name} news JOIN {edge_table} e ON e.src = news.id
        JOIN recurring.{name} known ON known.id = e.dst
        WHERE news.component < known.component GROUP BY e.dst)"""


def pagerank(
    vertices: str,
    edge_table: str,
    iterations: int,
    start: str = "1",
    reset: str = "0.15",
) -> str:
    """Build PageRank CTEs: ``unscaled(id, rank)``, and ``ranks(id, pagerank)`` scaled to mean 1."""
    ctes = [
        f"""shares AS MATERIALIZED (
            SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share
            FROM {edge_table})""",
        f"rank0 AS (SELECT id, ({start})::DOUBLE AS rank FROM {vertices})",
    ]
    ctes += [
        f"""rank{step + 1} AS MATERIALIZED (
            SELECT id, {reset} + 0.85 * coalesce(received, 0) AS rank
            FROM {vertices} LEFT JOIN (
                SELECT dst, sum(rank * share) AS received
                FROM rank{step} JOIN shares ON src = id GROUP BY dst) ON dst = id)"""
        for step in range(iterations)
    ]
    ctes.append(f"unscaled AS (SELECT * FROM rank{iterations})")
    ctes.append(
        "ranks AS (SELECT id, rank / avg(rank) OVER () AS pagerank FROM unscaled)"
    )
    return ",\n".join(ctes)


def jaccard(name: str, sets_sql: str, source_filter: str = "true") -> str:
    """Build Jaccard similarity CTEs over ``(id, kind, neighbour)`` rows.

    The result has the columns ``(node1, node2, shared, similarity)``.
    """
    return f"""{name}_sets AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ({sets_sql}) s(id, kind, neighbour)),
    {name} AS (
        SELECT a.id AS node1, b.id AS node2, count(*) AS shared,
               count(*) / (a.size + b.size - count(*)) AS similarity
        FROM (SELECT * FROM {name}_sets WHERE {source_filter}) a
        JOIN {name}_sets b ON a.kind = b.kind AND a.neighbour = b.neighbour AND a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size)"""


def author_sets(link_table: str = "links", edge_table: str = "coauthors") -> str:
    """Build a query for each author's neighbours: their articles and their co-authors."""
    return f"""SELECT author_id, 'article', article_id FROM {link_table}
        UNION ALL SELECT src, 'author', dst FROM {edge_table}"""


def top_ten_matches(name: str, pair_table: str) -> str:
    """Build a CTE of the top ten matches for each ``node1``, with their ``position``."""
    return f"""{name} AS (
        SELECT *, row_number() OVER (PARTITION BY node1 ORDER BY similarity DESC, node2)::INT
                  AS position
        FROM {pair_table} QUALIFY position <= 10)"""


def matches_keywords(name: str, query: str) -> str:
    """Build a predicate that is true if ``name`` matches the search keywords in ``query``."""
    spaces = r"[\t-\r\x{85}\p{Z}]+"
    pattern = f"lower(regexp_replace(' ' || {query} || ' ', '{spaces}', '.*', 'g'))"
    newlines = r"[\r\x{85}\x{2028}\x{2029}]"
    return f"regexp_full_match(regexp_replace(lower({name}), '{newlines}', chr(10), 'g'), {pattern})"


def scores(text_table: str) -> str:
    """Build the sentiment CTE ``scores(text, polarity, subjectivity)``.

    It has one row for each distinct, non-null text in ``text_table``.
    """
    negates = (
        "coalesce({0} IN ('no', 'not', 'never') OR {0} LIKE '%n''t', false)".format
    )
    return rf"""numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS number, text
        FROM (SELECT DISTINCT text FROM {text_table} WHERE text IS NOT NULL)),
    tokens AS (
        SELECT number, unnest(list) AS token, generate_subscripts(list, 1) AS place
        FROM (SELECT number, regexp_extract_all(lower(text), '[\p{{L}}'']+|!') AS list
              FROM numbered)),
    context AS (
        SELECT number, word, polarity, subjectivity, is_modifier,
               lag(token) OVER along AS previous, lag(token, 2) OVER along AS earlier,
               lead(token) OVER along AS next_token, lead(word) OVER along AS next_word,
               lag(CASE WHEN is_modifier THEN intensity END) OVER along AS modifier
        FROM tokens LEFT JOIN sentiment_lexicon ON word = token
        WINDOW along AS (PARTITION BY number ORDER BY place)),
    scoring AS (
        SELECT *, {negates("previous")} OR (modifier IS NOT NULL AND {negates("earlier")})
                  AS negated,
               coalesce(CASE WHEN negated THEN 1 / modifier ELSE modifier END, 1) AS factor,
               CASE WHEN next_token = '!' THEN 1.25 ELSE 1 END AS emphasis
        FROM context WHERE word IS NOT NULL AND NOT (is_modifier AND next_word IS NOT NULL)),
    means AS (
        SELECT number,
               avg(greatest(-1, least(1, polarity * factor * emphasis))
                   * CASE WHEN negated THEN -0.5 ELSE 1 END) AS polarity,
               avg(greatest(0, least(1, subjectivity * factor))) AS subjectivity
        FROM scoring GROUP BY number),
    scores AS (
        SELECT text, round(coalesce(polarity, 0), 12) + 0 AS polarity,
               coalesce(subjectivity, 0) AS subjectivity
        FROM numbered LEFT JOIN means USING (number))"""


LINKS = links()
FIELD_LINKS = """field_links AS MATERIALIZED (
    SELECT DISTINCT field_id, article_id FROM article_fields
    WHERE field_id IN (SELECT id FROM research_fields)
      AND article_id IN (SELECT id FROM articles))"""
COAUTHORS = edges("coauthors", "author_id", "article_id")
SAMEAUTHOR = edges("sameauthor", "article_id", "author_id")
VERTICES = """vertices AS (
    SELECT 'author' AS label, id, name FROM authors
    UNION ALL SELECT 'article', id, name FROM articles
    UNION ALL SELECT 'field', id, name FROM research_fields)"""
VISITS = """visits AS (
    SELECT DISTINCT visit_id, page, method,
           try_cast(regexp_extract(entity_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
    FROM page_visits)"""
REVIEW_LINES = r"""lines AS (
    SELECT seq, sent_at, (generate_subscripts(list, 1) - 1)::INT AS line_no, unnest(list) AS text
    FROM (SELECT seq, sent_at, string_split_regex(text, '\r\n|\r|\n') AS list
          FROM review_submissions))"""
SENTIMENT = """CASE WHEN polarity < 0 THEN 'Negative' WHEN polarity = 0 THEN 'Neutral'
    WHEN polarity > 0 THEN 'Positive' END"""
DEFAULT_AUTHOR_ID = (
    f"(SELECT min(id) FROM authors WHERE name = '{defaults.AUTHOR_NAME}')"
)
DEFAULT_ARTICLE_ID = f"(SELECT min(id) FROM articles WHERE name = '{defaults.TITLE}')"
CONNECTED_AUTHORS = ",\n".join(
    [LINKS, COAUTHORS, components("components", "authors", "coauthors")]
)
CONNECTED_ARTICLES = ",\n".join(
    [LINKS, SAMEAUTHOR, components("components", "articles", "sameauthor")]
)
AUTHOR_PAIRS = ",\n".join([LINKS, COAUTHORS, jaccard("pairs", author_sets())])
TOP_AUTHOR_MATCHES = ",\n".join([AUTHOR_PAIRS, top_ten_matches("best", "pairs")])
TOP_MATCHES_BY_NAME = f"""{TOP_AUTHOR_MATCHES},
    pooled AS (
        SELECT a.name AS page_name, a.id AS author_id, b.id, b.name, similarity,
               row_number() OVER (
                   PARTITION BY a.name ORDER BY similarity DESC, b.name NULLS LAST, b.id, a.id
               )::INT AS place
        FROM best JOIN authors a ON a.id = node1 JOIN authors b ON b.id = node2
        QUALIFY place <= 10)"""
DISTANCES = f"""distances(id, distance) USING KEY (id) AS (
    SELECT id, 0 FROM authors WHERE id = {DEFAULT_AUTHOR_ID}
    UNION ALL
    SELECT DISTINCT dst, distance + 1 FROM distances JOIN coauthors ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.distances))"""
