WITH blended AS (
    SELECT request_id, ticket_id, score AS similarity,
        if(resolution_helpful, 0.5, 0) + if(satisfaction_score BETWEEN 1 AND 5, (satisfaction_score - 1) / 8, 0)
            AS success,
        0.7 * similarity + 0.3 * success AS blend
    FROM {{vector_ranking}} JOIN {{last_written_rows}} USING (ticket_id)
    WHERE result_rank <= 50
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(blend, 6) DESC, ticket_id)::int AS result_rank,
    ticket_id, similarity, success, blend AS score
FROM blended
QUALIFY result_rank <= 10
