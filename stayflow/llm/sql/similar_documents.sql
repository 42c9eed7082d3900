WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    )) AS term
    FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY doc_id) AS doc_length
    FROM words GROUP BY doc_id, term
), weighted AS (
    SELECT doc_id, term,
           ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_length / mean)) AS weight
    FROM postings, (SELECT count(*) AS n, (SELECT count(*) FROM words) / count(*) AS mean FROM documents)
), scored AS (
    SELECT asked.doc_id AS query_id, weighted.doc_id, sum(ceil(weight * 2 ^ 30) / 2 ^ 30) AS score
    FROM postings asked JOIN weighted USING (term) WHERE asked.doc_id % 100 = 0 GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored QUALIFY rank <= 10
