WITH RECURSIVE edges AS (FROM {{mutual_links}}),
walks AS (
    SELECT request_id, ticket_id, 0 AS hops, score FROM {{vector_ranking}} WHERE result_rank <= 5 AND score > 0
    UNION
    SELECT request_id, target, hops + 1, score FROM walks JOIN edges ON source = ticket_id WHERE hops < 2
), reached AS (
    SELECT request_id, ticket_id, min(hops) AS hops, max(score * pow(0.8, hops)) AS score FROM walks GROUP BY ALL
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, ticket_id)::int AS result_rank,
    ticket_id, hops, score
FROM reached
QUALIFY result_rank <= 20
