WITH asked AS (SELECT DISTINCT subject AS query_id, subject AS text FROM ticket_rows),
corpus AS (SELECT article_id AS document_id, concat(title, ' ', body) AS text FROM kb_articles)
SELECT row_no,
    row_number() OVER (PARTITION BY row_no ORDER BY round(score, 6) DESC, article_id)::int AS result_rank,
    article_id, score
FROM {{bm25_scores}} JOIN ticket_rows t ON subject = query_id JOIN kb_articles a ON article_id = document_id
WHERE a.product IS NULL OR a.product = t.product
QUALIFY result_rank <= 3
