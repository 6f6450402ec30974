"""Brute-force (all-pairs) DuckDB SQL reference implementations of the exact corpus queries."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_GROUPS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 2], ' ') AS shingle
        FROM (
            SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS place
            FROM (SELECT doc_id, {_WORDS.format(_LOWER_TEXT)} AS words FROM documents)
            WHERE len(words) > 0)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
            GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
    reached AS (
        SELECT doc_id, doc_id AS member FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
    SELECT doc_id, n_shingles,
        (SELECT min(member) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
    FROM sizes"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS levels FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.levels, v.levels)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0)
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 20"""
