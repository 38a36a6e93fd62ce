"""DuckDB equivalents of the corpus jobs, limited to the columns that can be expressed in SQL."""

BEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

BASE_PHRASES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), single AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), labelled AS (
    SELECT number, place, CASE
        WHEN [word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w]
            = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN word IN ('apache', 'mit') AND lead(word) OVER w = 'license' THEN word
        WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by' END AS label
    FROM single WINDOW w AS (PARTITION BY number ORDER BY place)
), found AS (
    SELECT number, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM labelled WHERE label IS NOT NULL GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (number)
"""

# Water-filling: the target per unit weight is the maximum, over all n, of the level obtained by
# capping the first n sources to be exhausted at their limits.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (2 * sum(source_size) OVER later - 0.5::DOUBLE * sum(source_size) OVER ())
           / sum(weight) OVER later AS level
    FROM sources WINDOW later AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
