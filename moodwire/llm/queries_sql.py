"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN original END AS refers_to
FROM compared
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id,
           list_distinct([
               array_to_string(words[start:start + 4], ' ')
               FOR start IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
           ]) AS shingles
    FROM split
), members AS MATERIALIZED (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM sets WHERE doc_id IS NOT NULL
), links AS (
    SELECT a.doc_id AS node, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_no, b.row_no, a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(node, root) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT links.other, reached.root FROM reached JOIN links USING (node)
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(root) FROM reached WHERE node = doc_id) AS component_id
FROM sets
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

# The part of the URL filter's output that is determined by the rules alone.
URL_RULE_VERDICTS = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path,
       (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS rule
FROM parts
"""
