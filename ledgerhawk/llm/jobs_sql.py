"""Straightforward DuckDB reference queries for the corpus jobs that have exact results."""

_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

SEARCH_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, stored.vec_id,
           list_dot_product(asking.vector, stored.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS stored ON asking.vec_id != stored.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""

REPORT_REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER alike >= 5
              AND doc_id < max(doc_id) OVER alike AS goes
    FROM (SELECT *, {_ASCII_LOWER_TEMPLATE.format(_STRIPPED_LINE)} AS key FROM lines)
    WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

GROUP_NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_TEMPLATE.format("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(range(1, greatest(len(words) - 4, 1) + 1),
               lambda n: array_to_string(words[n:n + 4], ' '))) AS members
    FROM texts WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, coalesce(any_value(len(members)), 0) AS n_shingles, min(reached) AS component_id,
       min(reached) = doc_id AS kept
FROM reachable LEFT JOIN sets USING (doc_id) GROUP BY doc_id
"""
