WITH fused AS (
    SELECT request_id, ticket_id, k.result_rank AS keyword_rank, v.result_rank AS vector_rank,
        coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS fusion
    FROM (FROM {{keyword_ranking}} WHERE result_rank <= 50) k
    FULL JOIN (FROM {{vector_ranking}} WHERE result_rank <= 50) v USING (request_id, ticket_id)
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(fusion, 9) DESC, ticket_id)::int AS result_rank,
    ticket_id, keyword_rank, vector_rank, fusion AS score
FROM fused
QUALIFY result_rank <= 10
