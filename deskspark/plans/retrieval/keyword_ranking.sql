-- Every candidate ticket of every request, ranked by BM25.
WITH cases AS (FROM {{last_written_rows}}),
asked AS (SELECT request_id AS query_id, query_text AS text FROM search_requests),
corpus AS (SELECT ticket_id AS document_id, concat(subject, ' ', description) AS text FROM cases)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, ticket_id)::int AS result_rank,
    ticket_id, score
FROM {{bm25_scores}} JOIN search_requests r ON request_id = query_id JOIN cases t ON ticket_id = document_id
WHERE (r.product IS NULL OR r.product = t.product) AND (r.language IS NULL OR r.language = t.language)
