"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL.format("text")} AS list FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS length
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, length = 13 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(list[n:n + 2], ' ') FOR n IN range(1, greatest(len(list) - 1, 2))])
        AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWER_CASE_SQL)} AS list FROM documents) WHERE len(list) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles, min(origin) AS component_id
FROM reached GROUP BY doc_id"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY query.vec_id ORDER BY list_inner_product(query.vector, other.vector) DESC, other.vec_id
    )::INT AS rank,
    other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 20 = 0 QUALIFY rank <= 20"""
