"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from itertools import permutations
from string import ascii_lowercase, ascii_uppercase

from tabrisk.llm.queries import URL_RULES

URL_VERDICTS_SQL = f"""
    WITH parsed AS (
        SELECT page_id, parts.path,
               translate(parts.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host
        FROM (SELECT page_id,
                     regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path'])
                         AS parts
              FROM pages)
    ),
    rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
    SELECT page_id, host, path, rule_host || rule_path AS rule,
           coalesce(verdict, 'allow') AS verdict
    FROM parsed LEFT JOIN rules
        ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_FINITE_VECTORS_SQL = """(
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)"""

NEAR_DUPLICATE_VECTORS_SQL = f"""
    WITH RECURSIVE pointing AS (
        SELECT * FROM {_FINITE_VECTORS_SQL} WHERE len([x FOR x IN vector IF x <> 0]) > 0
    ),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM pointing AS a, pointing AS b
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
    ),
    reached(vec_id, origin) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(origin) AS component_id, vec_id = component_id AS kept
    FROM reached GROUP BY vec_id
"""

TOP_INNER_PRODUCTS_SQL = f"""
    WITH steps AS (SELECT vec_id, [floor(64 * x) FOR x IN vector] AS vector FROM {_FINITE_VECTORS_SQL})
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM (SELECT asking.vec_id AS query_id, other.vec_id,
                 list_inner_product(asking.vector, other.vector)::BIGINT AS score
          FROM steps AS asking, steps AS other
          WHERE asking.vec_id % 20 = 0 AND asking.vec_id <> other.vec_id)
    QUALIFY rank <= 20
"""

FILTER_INTERACTIONS_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), judged AS (
        SELECT part, good, toxic, [
            if(len(words) < 200, 'A', '-'),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '-'),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', '-'),
            if(regexp_matches(body, '[#$%&*|]'), 'D', '-'),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '-')
        ] AS fails
        FROM texts LEFT JOIN (
            SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic
            FROM labels GROUP BY doc_id
        ) USING (doc_id)
    ), walked AS (
        SELECT *, [strpos(filter_order, name) FOR name IN fails IF name <> '-'] AS places,
               coalesce(list_min(places), 6) AS leaves_at
        FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
             (SELECT unnest({["".join(order) for order in permutations("ABCDE")]}) AS filter_order),
             (SELECT unnest([1, 2, 3, 4, 5]) AS step)
    ), counted AS (
        SELECT part, filter_order, step,
               sum(if(leaves_at > step, n, 0))::BIGINT AS kept,
               sum(if(leaves_at = step, n, 0))::BIGINT AS removed,
               sum(if(leaves_at < step AND step IN places, n, 0))::BIGINT AS redundant,
               sum(if(places = [step], n, 0))::BIGINT AS unique_fails,
               sum(if(leaves_at = step AND good, n, 0))::BIGINT AS good_lost,
               sum(if(leaves_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
        FROM walked GROUP BY ALL
    )
    SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley,
           filter_order[step] AS "filter"
    FROM counted
"""
