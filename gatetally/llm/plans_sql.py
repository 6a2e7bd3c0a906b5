"""Brute-force DuckDB reference queries for the jobs in :mod:`gatetally.llm.plans` that can be expressed in SQL."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_BETWEEN_WHITE_SPACE = rf"regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+')"
_BETWEEN_PUNCTUATION = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _word_ngrams_sql(length: str) -> str:
    """Return a SQL expression that lists all n-grams of size ``length`` in the ``words`` column."""
    ngram_sql = f"list_aggregate(words[i:i + {length} - 1], 'string_agg', ' ')"
    return f"[{ngram_sql} FOR i IN range(1, len(words) - {length} + 2)]"


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_BETWEEN_WHITE_SPACE} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest({_word_ngrams_sql("least(len(words), 5)")}) AS shingle FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 75 * (a.n_shingles + b.n_shingles - overlap)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest) AS original FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original < page_id, 'revisit', 'response') AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH worded AS (
    SELECT doc_id, {_BETWEEN_PUNCTUATION} AS words FROM documents
), items AS (
    SELECT item_id, {_BETWEEN_PUNCTUATION} AS words, least(len(words), 13) AS size FROM benchmark
), windows AS (
    SELECT item_id::VARCHAR AS item, size, unnest({_word_ngrams_sql("size")}) AS phrase FROM items WHERE size > 0
), stretches AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start, unnest({_word_ngrams_sql("size")}) AS phrase
    FROM worded JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM stretches JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
