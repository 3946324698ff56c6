WITH earlier AS (
    SELECT ticket_id FROM {{stored_winners}}
    WHERE created_at IS NOT NULL ORDER BY created_at DESC, ticket_id LIMIT 10000
), later AS (
    SELECT ticket_id, from_change, source_id FROM {{merged_winners}}
    WHERE created_at IS NOT NULL ORDER BY created_at DESC, ticket_id LIMIT 10000
)
SELECT coalesce(earlier.ticket_id, later.ticket_id) AS ticket_id,
    CASE WHEN earlier.ticket_id IS NULL THEN 'add' WHEN later.ticket_id IS NULL THEN 'evict'
        WHEN from_change THEN 'rewrite' END AS action,
    if(from_change, source_id, NULL) AS change_id
FROM earlier FULL JOIN later ON earlier.ticket_id = later.ticket_id
WHERE action IS NOT NULL
