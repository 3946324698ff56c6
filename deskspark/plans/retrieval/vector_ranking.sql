-- Every candidate ticket of every request, ranked by cosine.
WITH scored AS (
    SELECT request_id, ticket_id, list_cosine_similarity(r.embedding::double[], v.embedding::double[]) AS score
    FROM (FROM ticket_vectors WHERE {{has_usable_embedding}}) v
    JOIN {{last_written_rows}} t USING (ticket_id)
    JOIN (FROM search_requests WHERE {{has_usable_embedding}}) r
        ON (r.product IS NULL OR r.product = t.product) AND (r.language IS NULL OR r.language = t.language)
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, ticket_id)::int AS result_rank,
    ticket_id, score
FROM scored
