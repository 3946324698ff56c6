WITH gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (
        PARTITION BY customer_id ORDER BY created_at
    ) AS gap
    FROM (SELECT DISTINCT customer_id, ticket_id, created_at FROM ticket_rows)
    WHERE customer_id IS NOT NULL AND ticket_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 24 * 3600000000) OVER (PARTITION BY customer_id ORDER BY created_at) AS burst
    FROM gaps
)
SELECT customer_id, min(created_at) AS burst_start, max(created_at) AS burst_end,
    count(DISTINCT ticket_id) AS ticket_count
FROM numbered
GROUP BY customer_id, burst
HAVING ticket_count >= 2
