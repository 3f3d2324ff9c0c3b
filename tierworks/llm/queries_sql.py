"""Brute-force DuckDB reference queries that compute the exact expected results of ``queries``."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _ngrams_sql(text_expr: str, length: int) -> str:
    """Build a query that returns one row per word.

    Each row has the word's one-based position (``place``), its document's word count (``total``) and the n-gram that
    starts at the word (``run``).
    """
    return f"""
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING) AS run
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
            FROM (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD_PATTERN}) AS words FROM documents))"""


SUBSTRING_DEDUP_SQL = f"""
    WITH runs AS ({_ngrams_sql("text", 13)}),
    judged AS (SELECT *, place + 12 <= total AND doc_id > min(doc_id) OVER (PARTITION BY run) AS copied FROM runs),
    covered AS (
        SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

SIMILARITY_COMPONENTS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, run FROM ({_ngrams_sql(_LOWERCASE_TEXT_SQL, 5)}) WHERE place = 1 OR place + 4 <= total),
    sizes AS (SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
    links AS (
        SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

EXACT_DEDUP_SQL = f"""
    SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
        doc_id = max(doc_id) OVER equals AS kept, sha256(normalised) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS normalised FROM documents)
    WINDOW equals AS (PARTITION BY normalised)"""

TOP_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.vector, found.vector)::BIGINT AS score
        FROM vectors asked JOIN vectors found ON asked.vec_id != found.vec_id WHERE asked.vec_id % 20 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 20"""
