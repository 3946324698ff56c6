-- BM25 scores between the relations "asked" (query_id, text) and "corpus" (document_id, text).
WITH tokenized AS (
    SELECT document_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS words,
        len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS total
    FROM corpus
), postings AS (
    SELECT document_id, token, relative_length, total, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT *, unnest(words) AS token FROM tokenized)
    GROUP BY document_id, token, relative_length, total
)
SELECT query_id, document_id,
    sum(ln(1 + (total - df + 0.5) / (df + 0.5)) * 2.5 * tf / (tf + 1.5 * (0.25 + 0.75 * relative_length))) AS score
FROM (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS token FROM asked)
JOIN postings USING (token)
GROUP BY query_id, document_id
