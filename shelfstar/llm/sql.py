"""DuckDB queries for the corpus jobs whose full output can be expressed in SQL."""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT doc, doc_id, item_id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
),
placed AS (
    SELECT doc, item_id, len(words) AS n_words, row_number() OVER () AS owner,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
ahead AS MATERIALIZED (
    SELECT *,
           list(word) OVER (
               PARTITION BY owner ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS run
    FROM placed
),
windows AS (SELECT item_id, run FROM ahead WHERE doc IS NULL AND len(run) = least(n_words, 10)),
tried AS (
    SELECT doc, place, run[:width] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(run)
    WHERE doc IS NOT NULL
),
hits AS (
    SELECT doc, item_id, unnest(range(place, place + len(run))) AS hit
    FROM tried JOIN windows USING (run)
),
found AS (
    SELECT doc, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc)
WHERE doc IS NOT NULL
"""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = len([value FOR value IN embedding IF isfinite(value)])
      AND len([value FOR value IN embedding IF value <> 0]) > 0
),
measured AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_distance(asked.vector, other.vector) AS score
    FROM usable AS asked JOIN usable AS other
      ON len(asked.vector) = len(other.vector) AND asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
       vec_id, score
FROM measured
QUALIFY rank <= 10
"""
